"""Token ids of a corpus as binary record files with an index for reads in any order.

A record file is a row of frames, one for each document:

    length    8 bytes, unsigned, little-endian: bytes of the ids
    check     4 bytes: masked CRC-32 of the length field
    ids       2 or 4 bytes each, little-endian; the end token last
    check     4 bytes: masked CRC-32 of the ids

A masked checksum is the CRC rotated right by 15 bits plus 0xa282ead8, so that checksums of data that
itself holds checksums stay useful. The index is a table with one row per document: its file, the
frame's offset and length, and where its ids begin in the whole corpus.

Documents are range-partitioned by id and each task writes one file, so files and frames follow the
order of ids. Files have names of their own per attempt and count only once the index names them: a task
that is repeated after the loss of an executor leaves an unused file, never a wrong one.

A null or empty text gives the end token alone. Rows with a null id come first; rows that repeat an id
are written one after the other. An empty table gives an empty index.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import new_run_dir
from ..sources.tables import read_table
from .encoding import text_encoder

BATCH_TEXTS = 1024
HEAD, CHECK = struct.Struct("<QI"), struct.Struct("<I")


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(ids: bytes) -> bytes:
    """One record: the framed ids."""
    length = struct.pack("<Q", len(ids))
    return b"".join((length, CHECK.pack(masked_crc(length)), ids, CHECK.pack(masked_crc(ids))))


def unframe(record: bytes) -> bytes:
    """The ids of one record; raises if it is damaged."""
    length, check = HEAD.unpack_from(record)
    ids = record[HEAD.size : -CHECK.size]
    if masked_crc(record[:8]) != check or length != len(ids) or CHECK.unpack(record[-CHECK.size :])[0] != masked_crc(ids):
        raise ValueError("damaged token record")
    return ids


def write_token_records(
    documents: DataFrame, path: str, tokenizer: str, end_id: int = 0, id_bytes: int = 2, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Write record files to ``path``/data and return their index, stored in ``path``/index.

    Index columns: doc_id, file, offset, length (of the frame, in bytes), n_tokens, start (ids of all
    documents before it). ``id_bytes`` is 2 for vocabularies of up to 65,536 ids, else 4.
    """
    spark = documents.sparkSession
    kind = np.dtype(f"<u{id_bytes}")
    end = np.array([end_id], kind).tobytes()
    data = f"{path}/data"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer, True, lengths_only=False)
        part = TaskContext.get().partitionId()
        store, folder = fs.FileSystem.from_uri(data)
        store.create_dir(folder, recursive=True)
        name = f"{part:06d}-{uuid.uuid4().hex}.tokens"
        offset = tokens = 0
        with store.open_output_stream(f"{folder}/{name}") as out:
            for batch in batches:
                for at in range(0, batch.num_rows, BATCH_TEXTS):
                    rows = batch.slice(at, BATCH_TEXTS)
                    places = []
                    for values in encoder.values([t or "" for t in rows[1].to_pylist()]):
                        wide = np.frombuffer(b"".join(values), "<u4")
                        if len(wide) and int(wide.max()) > np.iinfo(kind).max:
                            raise ValueError(f"a token id does not fit {id_bytes} bytes")
                        record = frame(wide.astype(kind).tobytes() + end)
                        out.write(record)
                        places.append((offset, len(record), len(wide) + 1, tokens))
                        offset += len(record)
                        tokens += len(wide) + 1
                    numbers = [pa.array(x, pa.int64()) for x in zip(*places)]
                    fixed = [pa.array([part] * len(places), pa.int32()), pa.array([name] * len(places))]
                    yield pa.RecordBatch.from_arrays(
                        [rows[0], *fixed, *numbers], ["doc_id", "part", "file", "offset", "length", "n_tokens", "before"]
                    )

    id_type = documents.schema[doc_id].dataType.simpleString()
    schema = f"doc_id {id_type}, part int, file string, offset bigint, length bigint, n_tokens bigint, before bigint"
    ordered = documents.select(doc_id, text).repartitionByRange(doc_id).sortWithinPartitions(doc_id)
    ordered.mapInArrow(write, schema).write.parquet(f"{path}/parts")
    parts = spark.read.schema(schema).parquet(f"{path}/parts")
    # One row per file: its first id's place in the corpus.
    totals = parts.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    first = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    bases = totals.select("part", F.coalesce(first, F.lit(0)).alias("base"))
    index = parts.join(bases, "part").select(
        "doc_id", "file", "offset", "length", "n_tokens", (F.col("base") + F.col("before")).alias("start")
    )
    index.write.parquet(f"{path}/index")
    return spark.read.schema(index.schema).parquet(f"{path}/index")


def read_token_records(index: DataFrame, path: str, id_bytes: int = 2) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of the documents in ``index``, ids as little-endian 32-bit integers.

    Any part of an index, in any order, reads its own frames only. Damaged frames raise.
    """
    kind, data = np.dtype(f"<u{id_bytes}"), f"{path}/data"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(data)
        name, file = None, None
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_TEXTS):
                rows = batch.slice(at, BATCH_TEXTS)
                ids = []
                for wanted, offset, length in zip(*(rows[c].to_pylist() for c in ("file", "offset", "length"))):
                    if wanted != name:
                        if file:
                            file.close()
                        name, file = wanted, store.open_input_file(f"{folder}/{wanted}")
                    file.seek(offset)
                    ids.append(np.frombuffer(unframe(file.read(length)), kind).astype("<u4").tobytes())
                columns = [rows["doc_id"], rows["start"], pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])
        if file:
            file.close()

    id_type = index.schema["doc_id"].dataType.simpleString()
    return index.mapInArrow(read, f"doc_id {id_type}, start bigint, n_tokens bigint, ids binary")


def record_digest(documents: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Write ``documents`` as token records and describe each from the files: doc_id, start, n_tokens, ids_crc32."""
    tokenizer = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = new_run_dir(documents.sparkSession, "token_records")
    index = write_token_records(documents, path, tokenizer)
    records = read_token_records(index, path)
    return records.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_token_records(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """The corpus as token records under the byte-level vocabulary, read back and described per document."""
    return record_digest(read_table(spark, folder, "documents"), tokenizers)
