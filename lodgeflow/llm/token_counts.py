"""Token counts of whole texts, for budgeting and for finding documents beyond a context length.

Arrow batches go to Python workers, which encode the distinct pieces of the texts in batches of about
equal bytes and return lengths only. A long text is cut at safe places, so no text is truncated and none
needs memory beyond a multiple of its own size. A null or empty text has no tokens. Repeated rows are counted alike.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import read_table
from .encoding import text_encoder

CONTEXT_TOKENS = 2048
BATCH_TEXTS = 1024


def count_tokens(
    documents: DataFrame, tokenizer: str, limit: int = CONTEXT_TOKENS, lead: bool = False, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) of every document under the tokenizer file.

    ``lead``: the vocabulary joins a word with the space before it. Added special tokens are not counted.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer, lead, lengths_only=True)
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_TEXTS):
                rows = batch.slice(at, BATCH_TEXTS)
                texts = [t or "" for t in rows[1].to_pylist()]
                n_tokens = [sum(v) for v in encoder.values(texts)]
                n_bytes = [len(t.encode()) for t in texts]
                over = [n > limit for n in n_tokens]
                columns = [rows[0], pa.array(n_bytes, pa.int64()), pa.array(n_tokens, pa.int64()), pa.array(over, pa.bool_())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    id_type = documents.schema[doc_id].dataType.simpleString()
    schema = f"doc_id {id_type}, n_bytes bigint, n_tokens bigint, over_limit boolean"
    return documents.select(doc_id, text).mapInArrow(count, schema)


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every document under the lower-case word vocabulary.

    ``tokenizers``: the folder of tokenizer files, by default the one that ``TOKENIZER_DIR`` names.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(read_table(spark, folder, "documents"), path)
