"""Corpus operators against brute-force versions on small invented rows, odd ones included."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lodgeflow.llm import identifiers, line_quality, main_text, mixing, overlap, passages, simhash, token_counts, token_records, url_rules
from lodgeflow.session import new_run_dir

VISIBLE = re.compile(r"[^\x20\x09-\x0D]+")
DOCUMENTS = "doc_id long, text string, lang string, item_id string"


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Invented documents: random prose, copies, shared passages, a null, an empty and a long text."""
    pick = random.Random(5)
    vocabulary = ["".join(pick.choices("abcdeéü", k=pick.randint(1, 6))) for _ in range(300)]
    out: dict[int, str | None] = {i: " ".join(pick.choices(vocabulary, k=pick.randint(1, 90))) for i in range(60)}
    passage = " ".join(pick.choices(vocabulary, k=40))
    out |= {60 + i: f"{out[i]}\n{passage[i:]}\t{out[i + 1]}." for i in range(10)}
    out |= {70: out[5], 71: out[5] + " x", 72: None, 73: "", 74: " \n\t ", 75: "ha " * 60, 76: " ".join(pick.choices(vocabulary, k=20_000))}
    return out


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, None, "x") for i, t in texts.items()], DOCUMENTS).repartition(3)


def test_overlap_matches_brute_force(spark, documents, texts):
    items = {"1": texts[61], "2": texts[3], "3": "ha ha", "4": None, "5": ""}
    benchmark = spark.createDataFrame(list(items.items()), "item_id string, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows: dict[tuple, set] = {}
    for item, text in items.items():
        w = word.findall(text or "")
        for i in range(max(1, len(w) - 9)) if w else ():
            windows.setdefault(tuple(w[i : i + 10]), set()).add(item)
    for row in overlap.find_overlap(documents, benchmark).collect():
        w, hit, met = word.findall((texts[row.doc_id] or "").lower()), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if tuple(w[i : i + n]) in windows:
                    met |= windows[tuple(w[i : i + n])]
                    hit |= set(range(i, i + n))
        assert (row.n_words, row.n_hit, row["items"]) == (len(w), len(hit), sorted(met)), row.doc_id


@pytest.fixture(scope="module")
def common_lines(spark):
    """Invented documents that share a short line between other words, periodic texts of many lengths, and copies."""
    pick = random.Random(8)
    line = " ".join(f"w{i}" for i in range(12))
    out = {i: f"{' '.join(pick.choices('abcdefgh', k=9))} {line}\n{pick.choice('xyz')} {pick.choice('uvw')}" for i in range(120)}
    out |= {200 + i: "la " * (12 + 7 * i) for i in range(12)} | {300 + i: out[i] + "\n" + out[i + 1] for i in range(20)}
    return out


@pytest.mark.parametrize("source", ["texts", "common_lines"])
def test_repeated_passages_match_brute_force(spark, request, source):
    texts = request.getfixturevalue(source)
    documents = spark.createDataFrame([(i, t, None, "x") for i, t in texts.items()], DOCUMENTS).repartition(3)
    words = {i: VISIBLE.findall(t or "") for i, t in texts.items()}
    first: dict[tuple, int] = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][k : k + 13]), i)
    rows = passages.drop_repeated_passages(documents).collect()
    assert len(rows) == len(texts)
    for row in rows:
        w = words[row.doc_id]
        gone = {j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < row.doc_id for j in range(k, k + 13)}
        assert row.kept == " ".join(x for k, x in enumerate(w) if k not in gone), row.doc_id


@pytest.mark.parametrize(("crowded", "distance"), [(130, 2), (2, 2), (2, 3)])
def test_near_duplicate_groups_match_all_pairs(spark, monkeypatch, crowded, distance):
    """Also with every shared bucket taken for a crowded one."""
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    pick = random.Random(2)
    values = [pick.getrandbits(64) for _ in range(40)]
    values += [v ^ (1 << pick.randrange(64)) ^ (1 << pick.randrange(64)) for v in values for _ in range(3)]
    values += [v ^ 0b111 << pick.randrange(62) for v in values[:40]]
    signed = np.array(sorted(set(values)), np.uint64).view(np.int64).tolist()
    frame = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    root = {v: v for v in signed}

    def find(v: int) -> int:
        while root[v] != v:
            v = root[v]
        return v

    def groups(pairs) -> set[frozenset]:
        root.update({v: v for v in signed})
        for a, b in pairs:
            root[find(a)] = find(b)
        out: dict[int, set] = {}
        for v in signed:
            out.setdefault(find(v), set()).add(v)
        return {frozenset(g) for g in out.values()}

    near = [(a, b) for i, a in enumerate(signed) for b in signed[:i] if ((a ^ b) & (2**64 - 1)).bit_count() <= distance]
    assert groups((r.a, r.b) for r in simhash.fingerprint_links(frame, distance).collect()) == groups(near)


def test_token_counts_and_records_match_the_tokenizer(spark, documents, texts):
    folder = os.environ["TOKENIZER_DIR"]
    words = Tokenizer.from_file(os.path.join(folder, "word_bpe_49k.json"))
    for row in token_counts.count_tokens(documents, os.path.join(folder, "word_bpe_49k.json")).collect():
        assert row.n_tokens == len(words.encode(texts[row.doc_id] or "", add_special_tokens=False).ids)
    path, file = new_run_dir(spark, "test_records"), os.path.join(folder, "byte_bpe_50k.json")
    tokenizer, start = Tokenizer.from_file(file), 0
    index = token_records.write_token_records(documents, path, file)
    for row in sorted(token_records.read_token_records(index, path).collect(), key=lambda r: r.doc_id):
        ids = [*tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 0]
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (start, ids)
        start += len(ids)
    with pytest.raises(ValueError):
        token_records.unframe(token_records.frame(b"abcd")[:-1] + b"!")


def test_quality_figures_match_brute_force(documents, texts):
    for row in line_quality.line_figures(documents).collect():
        text, q = texts[row.doc_id] or "", row.line_quality
        w = VISIBLE.findall(text)
        seen: dict[tuple, list] = {}
        for k in range(len(w) - 7):
            seen.setdefault(tuple(w[k : k + 8]), []).append(k)
        repeats = {j for at in seen.values() if len(at) > 1 for k in at for j in range(k, k + 8)}
        assert (q.n_words, q.word_chars, q.n_repeat_words) == (len(w), sum(map(len, w)), len(repeats)), row.doc_id
        assert q.base_failed == (len(w) < 20 or 100 * len(repeats) > 30 * len(w))


def test_disguised_identifiers_map_back_to_the_source():
    # Invented contact details.
    text = "Mail jo.doe (at) mail (dot) example (dot) org, or plus four nine one five one two three four five six."
    plain, more = identifiers.all_spans(text)
    assert plain == []
    assert [(k, text[s:e]) for k, s, e in more] == [
        ("email", "jo.doe (at) mail (dot) example (dot) org"),
        ("phone", "plus four nine one five one two three four five six"),
    ]
    assert identifiers.all_spans("look at the dot on it, no one, two") == ([], [])


@pytest.mark.parametrize(
    ("text", "plain", "more"),
    [  # Invented numbers.
        ("Ring plus 44 20 7946 0958 today", [], [("phone", "plus 44 20 7946 0958")]),
        ("Paid by 4111 1111 1111 111 one.", [], [("card", "4111 1111 1111 111 one")]),
        ("From 192.0.two.17 again", [], [("ip", "192.0.two.17")]),
        ("Ring +49 151 2345 6 seven eight nine", [("phone", "+49 151 2345 6")], [("phone", "+49 151 2345 6 seven eight nine")]),
    ],
)
def test_partly_spelled_numbers_are_found_whole(text, plain, more):
    assert tuple([(k, text[s:e]) for k, s, e in found] for found in identifiers.all_spans(text)) == (plain, more)


def test_url_rules(spark):
    urls = {
        1: "https://WWW.Example.com/en/a?b", 2: "http://m.example.com/en/", 3: "https://a.net/es/x#y", 4: "https://a.net/de/", 5: None,
        6: "nonsense", 7: "https://shop.com/", 8: "https://shop.com",
    }
    rules = spark.createDataFrame(url_rules.HOST_RULES, "verdict string, host string, path string")
    got = {r.id: (r.rule, r.verdict) for r in url_rules.judge_urls(spark.createDataFrame(list(urls.items()), "id int, url string"), rules, ["id"]).collect()}
    assert got == {
        1: ("www.example.com/en/", "allow"), 2: ("example.com/en/", "block"), 3: ("net/es/", "block"), 4: (None, "allow"),
        5: (None, "allow"), 6: (None, "allow"), 7: ("com/", "allow"), 8: (None, "allow"),
    }


def test_article_without_furniture():
    page = (
        "<body><nav><a href=/>Home</a></nav><div class='cookie-notice'>We use cookies</div><div class=post-12><h1>A &amp; B</h1><p>One\n two"
        "<p>Three<br>four</p><div class=comments><p>First!</p></div></div><footer>(c)</footer>"
    )
    assert main_text.article(page, []) == "A & B\n\nOne two\n\nThree four"
    assert main_text.article("", []) == ""


def test_article_keeps_what_stands_around_its_body():
    body = "word " * 200
    page = f"<body><article><h1>Title</h1><p>Lead</p><div class=body><p>{body}</p></div></article></body>"
    whole = f"Title\n\nLead\n\n{body.strip()}"
    assert main_text.article(page, []) == whole
    assert main_text.article(page, [">body>article>div.body"]) == whole
    # A page of another template has only a teaser under the path that its host's other pages use.
    other = f"<body><div class=teaser><p>More soon</p></div><div class=story><p>{body}</p></div></body>"
    assert main_text.article(other, [">body>div.teaser"]) == f"More soon\n\n{body.strip()}"
    # Stray lines around the host's usual container are left out.
    stray = f"<body><div class=story><p>{body}</p></div><div>Page 3</div></body>"
    assert main_text.article(stray, [">body>div.story"]) == body.strip()


def test_filters_tell_texts_apart_that_share_an_id(spark, texts):
    prose = [" ".join(texts[76].split()[i : i + 40]) for i in range(0, 200, 40)]
    rows = [(1, prose[0]), (1, prose[0]), (2, prose[0]), (2, prose[1]), (3, prose[2]), (3, prose[3]), (None, prose[0]), (4, None), (5, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumn("key_id", F.lit(1))
    unique = simhash.drop_near_duplicates(documents)
    assert unique.columns == documents.columns
    order = lambda pairs: sorted(pairs, key=str)
    assert order((r.doc_id, r.text) for r in unique.collect()) == order(
        [(1, prose[0]), (2, prose[1]), (3, prose[2]), (3, prose[3]), (None, prose[0]), (4, None)]
    )
    benchmark = spark.createDataFrame([("a", prose[2]), ("b", prose[0])], "item_id string, text string")
    left = overlap.drop_contaminated(documents, benchmark)
    assert order((r.doc_id, r.text) for r in left.collect()) == order([(2, prose[1]), (3, prose[3]), (4, None), (5, "")])


def test_rates_reach_their_targets(spark):
    rows = [(100, [0.9, 0.1])] * 50 + [(100, [0.1, 0.9])] * 50
    spread = spark.createDataFrame(rows, "tokens long, posterior array<double>")
    rated = spread.withColumn("rate", mixing.fit_rates(spread, (0.75, 0.25), total=8000.0)).collect()
    assert all(r.rate >= 0 for r in rated)
    assert sum(r.tokens * r.rate * r.posterior[0] for r in rated) == pytest.approx(6000, rel=0.01)
    assert sum(r.tokens * r.rate * r.posterior[1] for r in rated) == pytest.approx(2000, rel=0.01)


def test_rates_above_a_half_reduce_small_domains(spark):
    posterior = F.when(F.col("id") < 2000, F.array(F.lit(0.1), F.lit(0.9))).otherwise(F.array(F.lit(0.9), F.lit(0.1)))
    times = mixing.copies(F.col("id"), F.lit(0.6), posterior, (0.9, 0.1))
    written = spark.range(4000).groupBy((F.col("id") < 2000).alias("small")).agg(F.sum(times).alias("n")).collect()
    assert {r.small: r.n for r in written} == {True: pytest.approx(1200, rel=0.1), False: 2000}


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCUMENTS)
    items = spark.createDataFrame([], "item_id long, text string")
    assert overlap.find_overlap(none, items).count() == 0
    assert passages.drop_repeated_passages(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert line_quality.clean_documents(none).count() == 0
    assert identifiers.find_identifiers(none).count() == 0
