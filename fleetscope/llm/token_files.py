"""Token ids as Parquet files that can be read in part.

A row holds one document: its id, its number of tokens, where its ids start and the ids
themselves as a list column.  The ids are dictionary-encoded (a vocabulary fits into one
dictionary page), the counters delta-encoded.  Small row groups and pages, with the page
index that the writer adds, let a reader fetch the counters or a range of documents
without touching the other ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from fleetscope.llm.tokens import default_tokenizer, library_encoder, slices
from fleetscope.session import read_table, run_folder

END_ID = 2
COUNTERS = ["doc_id", "file_no", "before", "n_tokens"]
ROWS = "doc_id long, file_no int, before long, n_tokens long, ids array<int>"
WRITER = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "5000",
    "parquet.enable.dictionary": "true",
    **{f"parquet.enable.dictionary#{name}": "false" for name in COUNTERS},
}


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode ``docs`` (doc_id, text) and write them to ``path`` in ascending doc_id order.

    ``end_id`` follows every document, so a null or empty text is one id long.  Rows
    without a doc_id come first, repeated rows are written each.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, file_no, before = library_encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in slices(batches):
            found, bounds = encoder.column(batch.column("text"))
            ids = np.insert(found.astype(np.int32), bounds[1:], end_id)
            ends = bounds + np.arange(len(bounds))
            many = batch.num_rows
            yield pa.record_batch(
                [
                    batch.column("doc_id"), pa.array(np.full(many, file_no, np.int32)),
                    pa.array(before + ends[:-1]), pa.array(np.diff(ends)),
                    pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(ids)),
                ],
                names=[*COUNTERS, "ids"],
            )
            before += int(ends[-1])

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    placed = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    placed.mapInArrow(encode, ROWS).write.options(**WRITER).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of ``path`` with ``start``, the number of ids before each in all files."""
    rows = spark.read.schema(ROWS).parquet(path)
    files = rows.groupBy("file_no").agg(F.sum("n_tokens").alias("held"))  # one row per file
    earlier = F.sum("held").over(W.orderBy("file_no")) - F.col("held")
    starts = files.select("file_no", earlier.alias("earlier"))
    return rows.join(F.broadcast(starts), "file_no").select(
        "doc_id", (F.col("earlier") + F.col("before")).alias("start"), "n_tokens", "ids"
    )


def with_checksum(documents: DataFrame) -> DataFrame:
    """The crc32 of each document's ids as little-endian 32-bit integers, in place of the ids."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            ids, at = memoryview(lists.values.to_numpy().astype("<u4")), lists.offsets.to_numpy()
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(at, at[1:])]
            yield pa.record_batch(
                [*batch.columns[:3], pa.array(sums, pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    return documents.mapInArrow(add, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_digest(spark: SparkSession, root: str) -> DataFrame:
    """Every document written as token files and read back: position, size and checksum."""
    path = run_folder(spark, "tokens")
    write_token_files(read_table(spark, root, "documents"), path, default_tokenizer())
    return with_checksum(read_token_files(spark, path))
