"""From raw documents to token records: the stages that prepare a training corpus, one after the other.

Every stage takes (spark, docs, folder), works on all documents that the stage before it kept and returns the ones it keeps in
the same columns; the last stage returns the index of the records it wrote. ``folder`` holds the tables ``documents``,
``benchmark`` and ``labels``. Between stages the documents are written as Parquet to the shared work folder.
Null texts count as empty, documents without an id are never dropped as copies of others, and empty tables pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgeflow.llm.common import stored
from lodgeflow.llm.line_quality import clean_documents
from lodgeflow.llm.mixing import mix
from lodgeflow.llm.overlap import drop_contaminated
from lodgeflow.llm.simhash import drop_near_duplicates
from lodgeflow.llm.token_records import record_digest
from lodgeflow.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop bad lines, then documents of low quality or with too little left."""
    return clean_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or drop documents so that the domains have their target weights."""
    return mix(docs, read_table(spark, folder, "labels"))


def token_output(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the token records that training reads."""
    return record_digest(docs)


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixture", mixture),
    ("token_output", token_output),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, folder), f"corpus_{name}")
    return docs
