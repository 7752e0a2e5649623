"""Best-fit packing of tokenized documents into training sequences of a fixed length.

Documents of equal length are interchangeable, and so are gaps of equal size.  The
best-fit rounds therefore run over length classes, of which there are at most as many
as a sequence has tokens: each round takes the longest unplaced class, finds the
smallest gaps that hold it, fills them and files what is left of them as new gaps.
Which document goes where follows from its rank within its class, which the tasks
count themselves; no class is ever gathered in one task.
"""

from __future__ import annotations

import math
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from fleetscope.llm.tokens import default_tokenizer, library_encoder, slices
from fleetscope.session import materialize, read_table

CAPACITY = 4096
END_ID = 1

PIECES = """doc_id long, piece int, start long, length long, ids_crc32 long,
            task int, place long"""
STEPS = "length long, low long, high long, each long, first long, base long"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, with_ids: bool = False) -> DataFrame:
    """One row per piece; ``place`` counts the pieces of that length within the task."""
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = library_encoder(tokenizer), TaskContext.get().partitionId()
        seen: dict[int, int] = defaultdict(int)
        for batch in slices(batches):
            ids, bounds = encoder.column(batch.column("text"))
            rows, parts = [], []
            for doc_id, low, high in zip(batch.column("doc_id").to_pylist(), bounds, bounds[1:]):
                own = ids[low:high].tobytes() + end
                for piece, start in enumerate(range(0, len(own) // 4, capacity)):
                    part = own[4 * start : 4 * (start + capacity)]
                    length = len(part) // 4
                    rows.append((doc_id, piece, start, length, zlib.crc32(part), task, seen[length]))
                    seen[length] += 1
                    if with_ids:
                        parts.append(part)
            found = _batch(rows)
            if with_ids:
                ends = np.cumsum([0, *(len(p) // 4 for p in parts)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(parts), "<i4")))
                found = pa.record_batch([*found.columns, lists], names=[*found.schema.names, "ids"])
            yield found

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES + (", ids array<int>" if with_ids else ""))


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "place"]
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple]:
    """The rounds of best fit over length classes, longest first.

    Each step ``(length, low, high, each, first, base)`` puts the pieces of ``length``
    with ranks from ``low`` to ``high`` into the sequences from ``first`` on, ``each``
    of them side by side in one sequence, from offset ``base``.
    """
    steps: list[tuple] = []
    sizes: list[int] = []  # of open gaps, ascending
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # size: (first sequence, how many)
    sequences = 0

    def file(size: int, first: int, many: int) -> None:
        if size and many:
            if not gaps[size]:
                insort(sizes, size)
            gaps[size].append((first, many))

    for length in sorted(counts, reverse=True):
        done, total = 0, counts[length]
        while done < total:
            at = bisect_left(sizes, length)
            if at < len(sizes):
                gap = sizes[at]
                first, many = gaps[gap].pop()
                if not gaps[gap]:
                    sizes.pop(at)
            else:
                gap, first = capacity, sequences
                many = math.ceil((total - done) / (capacity // length))
                sequences += many
            each = gap // length
            full = min(many, (total - done) // each)
            if full:
                steps.append((length, done, done + full * each, each, first, capacity - gap))
                file(gap - each * length, first, full)
                done += full * each
            if full < many and done < total:
                rest = total - done
                steps.append((length, done, total, rest, first + full, capacity - gap))
                file(gap - rest * length, first + full, 1)
                done, full = total, full + 1
            file(gap, first + full, many - full)
    return steps


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """Pack the token ids of ``docs`` (doc_id, text) into sequences of ``capacity`` ids.

    Every document gets ``end_id`` after its own ids, so an empty or null text is one
    id long.  Longer documents are cut into pieces of ``capacity``.  Repeated rows and
    rows without a doc_id are packed as documents of their own; an empty table gives no
    rows; other columns are ignored.  Returns a row per piece: doc_id, piece, start,
    length, ids_crc32, sequence_id, offset; and its ``ids`` if ``with_ids``, so that the
    pieces of a sequence in order of their offsets are its tokens.
    """
    spark = docs.sparkSession
    pieces = materialize(token_pieces(docs, tokenizer, capacity, end_id, with_ids))
    held = pieces.groupBy("length", "task").agg(F.count("*").alias("held"))
    earlier = F.sum("held").over(W.partitionBy("length").orderBy("task")) - F.col("held")
    classes = materialize(held.withColumn("earlier", earlier))
    counts = {r["length"]: r["n"] for r in classes.groupBy("length").agg(F.sum("held").alias("n")).collect()}
    steps = spark.createDataFrame(best_fit(counts, capacity), STEPS)  # a few rows for each length
    ranked = pieces.join(classes, ["length", "task"]).withColumn("rank", F.col("earlier") + F.col("place"))
    nth = F.col("rank") - F.col("low")
    fits = (F.col("p.length") == F.col("s.length")) & F.col("rank").between(F.col("low"), F.col("high") - 1)
    return ranked.alias("p").join(F.broadcast(steps).alias("s"), fits).select(
        "doc_id", "piece", "start", "p.length", "ids_crc32",
        (F.col("first") + F.floor(nth / F.col("each"))).alias("sequence_id"),
        (F.col("base") + nth % F.col("each") * F.col("p.length")).alias("offset"), *(["ids"] if with_ids else []),
    )


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document packed into sequences of 4096 tokens."""
    return pack(read_table(spark, root, "documents"), default_tokenizer())
