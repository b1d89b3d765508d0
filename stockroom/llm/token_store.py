"""Token ids stored as ORC, in ascending document order.

ORC writes the ids with integer run-length encoding, in stripes that tasks read in parallel,
and keeps row indexes and Bloom filters on the document id, so a read of a few documents
skips the rest from metadata alone.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.llm.common import table
from stockroom.llm.token_ids import encoder, tokenizer_definition
from stockroom.operators.components import materialized, shared_folder

END_ID = b"\0\0\0\0"


def write_tokens(docs: DataFrame, tokenizer_path: str, path: str,
                 id_col: str = "doc_id", text_col: str = "text") -> None:
    """Writes (id, part, row, ids) to a new folder ``path``; an end id closes each document.

    ``part`` and ``row`` give the order over all files. A null or empty text is the end id
    alone, repeated document ids all stay, and other columns are ignored.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_definition(tokenizer_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, part, rows = encoder(definition.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            blobs = [ids_of(text or "") + END_ID for text in batch.column(1).to_pylist()]
            ends = [0]
            for blob in blobs:
                ends.append(ends[-1] + len(blob) // 4)
            values = pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(b"".join(blobs))])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([part] * len(blobs), pa.int32()),
                 pa.array(range(rows, rows + len(blobs)), pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)],
                [id_col, "part", "row", "ids"])
            rows += len(blobs)

    kind = docs.schema[id_col].dataType.simpleString()
    (docs.select(id_col, text_col)
     .repartitionByRange(id_col).sortWithinPartitions(id_col, text_col)
     .mapInArrow(encode, f"{id_col} {kind}, part int, row long, ids array<int>")
     .write.option("orc.bloom.filter.columns", id_col).option("orc.create.index", "true").orc(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Stored documents; filters on the document id prune stripes and row groups."""
    return spark.read.orc(path)


def token_digests(stored: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per stored document: id, start (ids of all documents before it), n_tokens and the
    CRC-32 of its ids as little-endian unsigned 32-bit integers."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(3)
            ends = ids.offsets.to_pylist()
            blob = memoryview(ids.values.to_numpy().astype("<u4", copy=False)).cast("B")
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array([b - a for a, b in zip(ends, ends[1:])], pa.int64()),
                 pa.array([zlib.crc32(blob[4 * a:4 * b]) for a, b in zip(ends, ends[1:])], pa.int64())],
                [id_col, "part", "row", "n_tokens", "ids_crc32"])

    kind = stored.schema[id_col].dataType.simpleString()
    digests = materialized(stored.select(id_col, "part", "row", "ids").mapInArrow(
        digest, f"{id_col} {kind}, part int, row long, n_tokens long, ids_crc32 long"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (digests.groupBy("part").agg(F.sum("n_tokens").alias("n"))  # a row for each file
             .select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    within = Window.partitionBy("part").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("before") + F.coalesce(F.sum("n_tokens").over(within), F.lit(0))
    return digests.join(parts, "part").select(id_col, start.alias("start"), "n_tokens", "ids_crc32")


def stored_document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encodes every whole text of ``documents``, stores the ids and reads them back."""
    docs = table(spark, source_dir, "documents")
    path = f"{shared_folder(spark)}/tokens-{uuid.uuid4().hex}"
    write_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), path)
    return token_digests(read_tokens(spark, path))
