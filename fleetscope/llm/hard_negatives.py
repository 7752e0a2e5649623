"""Hard negatives for contrastive training, found by a vertical scan of the vectors.

Vectors are compared dimension by dimension, in the order in which the anchor's components
weigh most.  After every few dimensions the smallest and largest contribution that the
rest can still make bounds each candidate's score, and candidates that can no longer be
among the wanted ones are dropped; only survivors are scored in full.

A first pass finds the positives of every anchor, its nearest vectors of the same label.
Each of them opens a window of scores, and a second pass finds the vectors of other
labels whose scores lie highest in these windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from fleetscope.session import materialize, read_table

POSITIVES = 5
NEGATIVES = 5
LEAST_PERCENT = 80  # of the positive's score that a negative must have
SCALE = 256
ROWS = 8192  # vectors in one block
ANCHORS = 8192  # anchors that meet a block in one task
STEP = 8  # dimensions read between two looks at the bounds
EXACT = 2**53  # whole numbers up to here are exact in double precision

FOUND = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


def scan(columns: np.ndarray, lows: np.ndarray, highs: np.ndarray, anchor: np.ndarray, allowed: np.ndarray, windows: list[tuple], most: int) -> tuple[np.ndarray, np.ndarray]:
    """Candidates that can be among the ``most`` highest scores of a window, with their exact scores.

    ``columns`` holds a block of vectors by dimension, ``lows`` and ``highs`` the least and
    greatest value of each dimension in it.  ``windows`` are (least, greatest) scores.
    """
    alive = np.flatnonzero(allowed)
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = [anchor[order].astype(float) * side[order] for side in (lows, highs)]
    rounding = 1e-12 * np.abs(ends).sum()
    least = np.append(np.cumsum(np.minimum(*ends)[::-1])[::-1], 0) - rounding  # what dimensions from here on add at least
    greatest = np.append(np.cumsum(np.maximum(*ends)[::-1])[::-1], 0) + rounding
    scores = np.zeros(len(alive), columns.dtype)
    for start in range(0, len(order), STEP):
        if not len(alive):
            break
        for d in order[start : start + STEP]:
            if anchor[d]:
                scores += anchor[d] * columns[d, alive]
        after = min(start + STEP, len(order))
        keep = np.zeros(len(alive), bool)
        lower, upper = scores + least[after], scores + greatest[after]
        for low, high in windows:
            sure = lower[(lower >= low) & (upper <= high)]
            if len(sure) > most:
                low = max(low, np.partition(sure, -most)[-most])
            keep |= (upper >= low) & (lower <= high)
        if not keep.all():
            alive, scores = alive[keep], scores[keep]
    return alive, scores


def _top(ids: np.ndarray, scores: np.ndarray, low, high, most: int) -> np.ndarray:
    """Places of the ``most`` highest scores within a window, equal ones by smaller id."""
    inside = np.flatnonzero((scores >= low) & (scores <= high))
    return inside[np.lexsort((ids[inside], -scores[inside]))][:most]


def _matrix(table: pa.Table) -> np.ndarray:
    flat = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(table.num_rows, -1)


def _blocks(rows: pa.Table, anchors: pa.Table) -> Iterator[tuple]:
    """Each anchor's row with its vector and the block's ids, labels and columns, in a type that keeps sums exact."""
    ours, theirs = _matrix(anchors), _matrix(rows)
    if float(np.abs(ours).max()) * float(np.abs(theirs).max()) * theirs.shape[1] < EXACT:
        ours, theirs = ours.astype(np.float64), theirs.astype(np.float64)
    columns = np.ascontiguousarray(theirs.T)
    block = rows.column("vec_id").to_numpy(), rows.column("label").to_numpy(), columns, columns.min(1), columns.max(1)
    for anchor, vector in zip(anchors.drop_columns(["vector"]).to_pylist(), ours):
        yield anchor, vector, *block


def nearest_alike(rows: pa.Table, anchors: pa.Table) -> pa.Table:
    """The best positives of each anchor in one block of its label."""
    out = []
    if rows.num_rows and anchors.num_rows:
        for a, vector, ids, labels, columns, lows, highs in _blocks(rows, anchors):
            everything = [(-np.inf, np.inf)]
            at, scores = scan(columns, lows, highs, vector, (labels == a["label"]) & (ids != a["vec_id"]), everything, POSITIVES)
            for i in _top(ids[at], scores, *everything[0], POSITIVES):
                out.append((a["vec_id"], None, None, int(ids[at][i]), int(scores[i])))
    return _found(out)


def best_unlike(rows: pa.Table, anchors: pa.Table) -> pa.Table:
    """The best negatives of each anchor and positive in one block."""
    out = []
    if rows.num_rows and anchors.num_rows:
        for a, vector, ids, labels, columns, lows, highs in _blocks(rows, anchors):
            windows = [(-(-LEAST_PERCENT * p["score"] // 100), p["score"]) for p in a["positives"]]
            at, scores = scan(columns, lows, highs, vector, labels != a["label"], windows, NEGATIVES)
            for p, window in zip(a["positives"], windows):
                for i in _top(ids[at], scores, *window, NEGATIVES):
                    out.append((a["vec_id"], p["vec_id"], p["score"], int(ids[at][i]), int(scores[i])))
    return _found(out)


def _found(rows: list[tuple]) -> pa.Table:
    names = [f.split()[0] for f in FOUND.split(", ")]
    return pa.table({n: pa.array([r[i] for r in rows], pa.int64()) for i, n in enumerate(names)})


def against_all(rows: DataFrame, anchors: DataFrame, keys: list[str], compare) -> DataFrame:
    """``compare`` every block of ``rows`` with every block of ``anchors`` that agrees in ``keys``.

    Blocks have about ROWS and ANCHORS rows, so no key is too large for a task.
    """
    # One row for each key that occurs among the anchors.
    sizes = lambda t, n, name: t.groupBy(*keys).agg(F.ceil(F.count("*") / n).cast("int").alias(name))
    many = materialize(sizes(anchors, ANCHORS, "anchor_blocks").join(sizes(rows, ROWS, "row_blocks"), keys))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = rows.join(many, keys).withColumn("r", own("row_blocks")).withColumn("a", every("anchor_blocks"))
    right = anchors.join(many, keys).withColumn("a", own("anchor_blocks")).withColumn("r", every("row_blocks"))
    # Both sides may come from one table; toDF gives their columns identities of their own.
    sides = [t.drop("anchor_blocks", "row_blocks") for t in (left, right)]
    sides = [t.toDF(*t.columns).groupBy(*keys, "a", "r") for t in sides]
    return sides[0].cogroup(sides[1]).applyInArrow(compare, FOUND)


def hard_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """Hard negatives among ``vectors`` (vec_id, label, embedding) for the rows where ``is_anchor``.

    Components are scaled by SCALE and rounded down; a score is the whole-number inner
    product with the anchor, higher scores come first, equal ones by smaller vec_id.  An
    anchor's positives are its first POSITIVES other rows of the same label.  For each of
    them come the first NEGATIVES rows of other labels whose scores are at least
    LEAST_PERCENT of the positive's and not above it; ``rank`` counts them from 1.

    Rows without a vec_id or label, without a vector, or with a null or non-finite
    component take no part; vectors are compared only with those of their length.  Rows
    that repeat are candidates each, but never positives of their own vec_id, which is one
    anchor.  Other columns are ignored; an empty table gives no rows.  Scores must fit 64
    bits.
    """
    e = F.col("embedding")
    sound = F.forall(e, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size(e) > 0)
    usable = vectors.where(sound & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    vector = F.transform(e, lambda x: F.floor(x.cast("double") * SCALE))
    rows = materialize(usable.select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), vector.alias("vector"), F.size(e).alias("width"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
    ))
    anchors, rows = rows.where("anchor").drop("anchor").dropDuplicates(["vec_id"]), rows.drop("anchor")

    best = W.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    alike = against_all(rows, anchors, ["width", "label"], nearest_alike)
    positives = alike.withColumn("place", F.row_number().over(best)).where(F.col("place") <= POSITIVES)
    # At most POSITIVES for each anchor, so the lists stay short.
    listed = positives.groupBy("anchor_id").agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    seeking = materialize(anchors.join(listed.withColumnRenamed("anchor_id", "vec_id"), "vec_id"))

    best = W.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    ranked = against_all(rows, seeking, ["width"], best_unlike).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= NEGATIVES).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"),
    )


def mined_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives for every hundredth vector, with every seventh vector's label moved on by one."""
    vectors = read_table(spark, root, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(vectors.withColumn("label", moved), F.col("vec_id") % 100 == 0)
