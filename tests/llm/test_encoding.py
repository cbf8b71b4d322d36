"""Token counts of words that end in a full stop or comma, against the library's own."""

from __future__ import annotations

import os

from lodgeflow.llm.encoding import TextEncoder


def test_marks_after_letters_that_change_in_lower_case():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder = TextEncoder(path, lead=False, lengths_only=True)
    texts = [f"see {chr(c)}. and a{chr(c)}, too" for c in (*range(0xC0, 0xD7), *range(0xD8, 0xF7), *range(0xF8, 0x180))]
    want = [len(encoder.tokenizer.encode(t, add_special_tokens=False)) for t in texts]
    assert [sum(v) for v in encoder.values(texts)] == want
