"""Personal identifiers in whole texts, disguised ones included, with their places in the source.

Plain identifiers are found in the text as it stands. For disguised ones, transducers rewrite the text and
remember where each rewritten character came from:

- homoglyphs (Cyrillic, Greek, full-width and mathematical letters and digits) become ASCII;
- spelled digits become digits, ``plus`` before them becomes ``+``;
- ``(at)``, ``[dot]``, ``name at host dot org`` and the like become ``@`` and ``.``.

The same detectors run on the rewritten text, and a find that holds rewritten characters is mapped back to the
source characters it came from. Finds only add to the plain ones. Only texts with signs of a disguise are rewritten.

A null text counts as empty; an empty text has no finds. Repeated rows are searched alike, each on its own.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
BATCH_TEXTS = 256

Span = tuple[str, int, int]

_domain = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_local = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_ip = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_card = re.compile(r"[0-9](?:[ -]?[0-9])+")
_phone = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_not_digit = re.compile(r"[^0-9]+")

# Cyrillic and Greek letters that look like Latin ones.
HOMOGLYPHS = dict(
    zip(
        "авеікмнорсстухѕјԁһԛԝАВЕІКМНОРСТУХЅЈαεικνορτυχΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
        "abeikmhopcctyxsjdhqwABEIKMHOPCTYXSJaeikvoptuxABEZHIKMNOPTYX",
    )
)
DIGIT_WORDS = {
    "zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4",
    "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9",
}
_digit = "(?:" + "|".join(DIGIT_WORDS) + ")"
_glyph = re.compile("[" + "".join(HOMOGLYPHS) + "！-～\U0001d400-\U0001d7ff]")
# Endings that make ``name at host dot ending`` an address rather than a sentence.
_ending = "(?:com|org|net|edu|gov|mil|info|biz|dev|app|io|co|eu|uk|de|fr|es|it|nl|ch|at|be|pl|se|ca|us|au|jp|cn|in|br|ru)"
_open, _close = r"[(\[{<]", r"[)\]}>]"
# Every identifier has four digits or more, so a spelled one in it stands beside a written one or among three spelled ones.
_between = r"[\s().-]"
_signs = re.compile(
    rf"{_open}\s*(?:at|dot)\s*{_close}|(?<![a-z0-9])dot(?![a-z0-9])|(?<![a-z])plus[\s-]+(?:[0-9]|{_digit}(?![a-z]))"
    rf"|(?<![a-z]){_digit}(?:{_between}*[0-9]|{_between}+{_digit}{_between}+(?:[0-9]|{_digit}(?![a-z])))|[0-9]{_between}*{_digit}(?![a-z])",
    re.IGNORECASE,
)
_disguise = re.compile(
    rf"(?P<at>\s*{_open}\s*at\s*{_close}\s*|(?<=[A-Za-z0-9])[\s_]+at[\s_]+(?=[A-Za-z0-9-]+(?:[\s_]+dot[\s_]+[A-Za-z0-9-]+)*[\s_]+dot[\s_]+{_ending}(?![A-Za-z0-9-])))"
    rf"|(?P<dot>\s*{_open}\s*dot\s*{_close}\s*|(?<=[A-Za-z0-9])[\s_]+dot[\s_]+(?=[A-Za-z0-9]))"
    rf"|(?P<plus>(?<![a-z])plus[\s-]+(?={_digit}(?![a-z])|[0-9]))"
    rf"|(?P<digit>(?<![a-z]){_digit}(?![a-z])(?:[\s-]+(?={_digit}(?![a-z])))?)",
    re.IGNORECASE,
)


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(d * 2 - 9 * (d > 4) for d in values[1::2])) % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """Identifiers written plainly, by kind and then by place."""
    spans: list[Span] = []
    last = 0
    if "@" in text:
        for found in _domain.finditer(text):
            start = found.start()
            while start > last and text[start - 1] in _local:
                start -= 1
            if start < found.start():
                last = found.end()
                spans.append(("email", start, last))
    for found in _ip.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in found[0].split(".")):
            spans.append(("ip", *found.span()))
    for found in _card.finditer(text):
        if found.end() - found.start() >= 13:
            digits = _not_digit.sub("", found[0])
            if 13 <= len(digits) <= 19 and luhn(digits):
                spans.append(("card", *found.span()))
    if "+" in text:
        for found in _phone.finditer(text):
            if 9 <= len(_not_digit.sub("", found[0])) <= 15:
                spans.append(("phone", *found.span()))
    return spans


def disguised_spans(text: str) -> list[Span]:
    """Identifiers that only the rewritten text shows, as places in ``text``."""
    ascii_like = text.isascii() or not _glyph.search(text)
    if ascii_like and not _signs.search(text):
        return []
    plain = text
    if not ascii_like:  # one character for one, so places stay the same

        def latin(found: re.Match) -> str:
            c = HOMOGLYPHS.get(found[0]) or unicodedata.normalize("NFKC", found[0])
            return c if len(c) == 1 else found[0]

        plain = _glyph.sub(latin, text)
    out: list[str] = []
    runs: list[tuple[int, int, int, int, bool]] = []  # rewritten start and end, source start and end, rewritten or copied
    at = size = 0
    for found in _disguise.finditer(plain):
        if found.start() > at:
            runs.append((size, size + found.start() - at, at, found.start(), False))
            size += found.start() - at
            out.append(plain[at : found.start()])
        kind = found.lastgroup
        end = found.end()
        if kind == "digit":
            word = re.match("[a-z]+", found[0].lower())[0]
            sign, end = DIGIT_WORDS[word], found.start() + len(word)
        else:
            sign = {"at": "@", "dot": ".", "plus": "+"}[kind]
        runs.append((size, size + 1, found.start(), end, True))
        out.append(sign)
        size, at = size + 1, found.end()
    runs.append((size, size + len(plain) - at, at, len(plain), False))
    out.append(plain[at:])

    spans, k = [], 0
    for kind in KINDS:
        k = 0
        for _, start, end in (s for s in plain_spans("".join(out)) if s[0] == kind):
            while runs[k][1] <= start:
                k += 1
            first, j = runs[k], k
            while runs[j][1] < end:
                j += 1
            last = runs[j]
            source = (
                first[2] if first[4] else first[2] + start - first[0],
                last[3] if last[4] else last[2] + end - last[0],
            )
            changed = any(r[4] for r in runs[k : j + 1]) or plain[slice(*source)] != text[slice(*source)]
            if changed:
                spans.append((kind, *source))
    return spans


def all_spans(text: str) -> tuple[list[Span], list[Span]]:
    """(plain finds, further disguised finds).

    A disguised find that overlaps a plain one of its kind is left out, unless the plain find is only a part of it.
    """
    plain = plain_spans(text)
    more = []
    for kind, start, end in disguised_spans(text):
        beside = [(s, e) for k, s, e in plain if k == kind and s < end and start < e]
        if all(start <= s and e <= end for s, e in beside) and (start, end) not in beside:
            more.append((kind, start, end))
    return plain, more


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{k}:{s}:{e}" for k, s, e in sorted(spans, key=lambda x: (KINDS.index(x[0]), x[1], x[2])))


def find_identifiers(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, counts of plain finds per kind, their digest, all spans, n_disguised) of every document.

    Spans read ``kind:start:end`` in code points, end exclusive, by kind and place.
    """
    id_type = documents.schema[doc_id].dataType.simpleString()
    counts = [f"n_{k}" for k in KINDS]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_TEXTS):
                rows = batch.slice(at, BATCH_TEXTS)
                found = [all_spans(t or "") for t in rows[1].to_pylist()]
                columns = [rows[0]]
                columns += [pa.array([sum(s[0] == k for s in plain) for plain, _ in found], pa.int64()) for k in KINDS]
                columns.append(pa.array([hashlib.sha256(_joined(plain).encode()).hexdigest() for plain, _ in found]))
                columns.append(pa.array([_joined(plain + more) for plain, more in found], pa.string()))
                columns.append(pa.array([len(more) for _, more in found], pa.int64()))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", *counts, "base_sha256", "spans", "n_disguised"])

    schema = f"doc_id {id_type}, {', '.join(f'{c} bigint' for c in counts)}, base_sha256 string, spans string, n_disguised bigint"
    return documents.select(doc_id, text).mapInArrow(search, schema)


def document_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Personal identifiers of every document, to be masked before training."""
    return find_identifiers(read_table(spark, folder, "documents"))
