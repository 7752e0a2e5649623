"""Near-duplicate vectors of one label by product quantisation.

Unit vectors are filed under their nearest coarse centroid, with codes for what remains
in each subspace.  A vector looks into every list whose cell lies within the search
radius, so no near neighbour can be missed; there it is compared with the coded vectors,
and all pairs that may be near enough are compared exactly.  Large labels are dealt out in
blocks, so a vector is sent once for each block of its label, not for each list it looks into.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm.components import components
from fleetscope.session import materialize, read_table

LEAST_COSINE = 0.98
SAMPLE = 20_000  # vectors that the index is fitted to
MOST_LISTS = 1024
SUBSPACES = 8
CODES = 64
BLOCK = 16_384  # vectors of a label in one block; a task compares two blocks at a time
TILE = 2048  # vectors compared at once
SLACK = 1e-4  # for rounding in single precision

PLACED = "vec_id long, label string, list int, codes binary, vector binary"
LINKS = "vec_id long, n_links long, root long"


@dataclass
class Index:
    """Coarse centroids and, for each subspace, the centroids of the residuals."""

    lists: np.ndarray
    books: np.ndarray  # subspace, code, component

    def parts(self, residuals: np.ndarray) -> np.ndarray:
        width = self.books.shape[2]
        padded = np.pad(residuals, ((0, 0), (0, len(self.books) * width - residuals.shape[1])))
        return padded.reshape(len(residuals), len(self.books), width)


def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(1) - 2 * rows @ centres.T, axis=1)


def _centroids(rows: np.ndarray, many: int, rounds: int = 8) -> np.ndarray:
    """k-means from evenly spaced rows; empty clusters keep their centre."""
    centres = rows[np.linspace(0, len(rows) - 1, min(many, len(rows))).astype(int)].copy()
    for _ in range(rounds):
        own = _nearest(rows, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, rows)
        held = np.bincount(own, minlength=len(centres))
        centres[held > 0] = sums[held > 0] / held[held > 0, None]
    return centres


def fit(sample: np.ndarray, lists: int) -> Index:
    """An index with ``lists`` lists from a sample of unit vectors."""
    coarse = _centroids(sample, lists)
    index = Index(coarse, np.zeros((SUBSPACES, 1, math.ceil(sample.shape[1] / SUBSPACES)), np.float32))
    parts = index.parts(sample - coarse[_nearest(sample, coarse)])
    index.books = np.stack([_centroids(parts[:, m], CODES) for m in range(SUBSPACES)])
    return index


def _matrix(lists: pa.Array) -> np.ndarray:
    flat = lists.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(lists), -1)


def _units(rows: np.ndarray) -> np.ndarray:
    wide = rows.astype(np.float64)
    wide /= np.abs(wide).max(axis=1, keepdims=True)  # squares of tiny or huge components would be lost
    return wide / np.linalg.norm(wide, axis=1, keepdims=True)


def place(vectors: DataFrame, index: Index) -> DataFrame:
    """Each vector once, scaled to length 1, with the list it is filed in and its codes."""
    # In double precision: between nearly equal centroids, rounding would outgrow the distance to their plane.
    lists = index.lists.astype(np.float64)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, TILE):
                batch = whole.slice(start, TILE)
                units = _units(_matrix(batch.column("embedding")))
                home = _nearest(units, lists)
                parts = index.parts((units - lists[home]).astype(np.float32))
                codes = np.stack([_nearest(parts[:, m], index.books[m]) for m in range(SUBSPACES)], 1).astype(np.uint8)
                yield pa.record_batch(
                    [
                        batch.column("vec_id"), batch.column("label"), pa.array(home.astype(np.int32)),
                        pa.array([c.tobytes() for c in codes], pa.binary()), pa.array([u.tobytes() for u in units], pa.binary()),
                    ],
                    names=["vec_id", "label", "list", "codes", "vector"],
                )

    return vectors.mapInArrow(file, PLACED)


def in_blocks(placed: DataFrame) -> DataFrame:
    """Deal each label's vectors into blocks (``own``), and every two blocks of a label (``f`` <= ``s``) to one group."""
    many = placed.groupBy("label").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks")).where("blocks > 1")
    rows = placed.join(F.broadcast(many), "label", "left").fillna(1, ["blocks"])  # few labels fill more than one
    rows = rows.withColumn("own", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return rows.withColumns({"f": F.least("own", "other"), "s": F.greatest("own", "other")}).drop("blocks", "other")


def compare(placed: DataFrame, index: Index, least_cosine: float) -> DataFrame:
    """Links of each vector, and for all linked ones the smallest id they reach here."""
    radius = math.sqrt(max(2 - 2 * least_cosine, 0))
    lists = index.lists.astype(np.float64)
    apart = np.stack([np.linalg.norm(lists - own, axis=1) for own in lists])

    def block(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, home, own = (table.column(c).to_numpy() for c in ("vec_id", "list", "own"))
        f, s = (table.column(c)[0].as_py() for c in ("f", "s"))
        vectors = np.frombuffer(b"".join(table.column("vector").to_pylist())).reshape(len(ids), -1)
        codes = np.frombuffer(b"".join(table.column("codes").to_pylist()), np.uint8).reshape(len(ids), -1)
        coded = lists[home] + np.concatenate([index.books[m][codes[:, m]] for m in range(SUBSPACES)], 1)[:, : lists.shape[1]]
        wrong = np.linalg.norm(vectors - coded, axis=1)  # how far each code is off
        # A vector within the radius of a filed one has at least this product with its coded form.
        least = (1 + (coded**2).sum(1) - (radius + wrong + SLACK) ** 2) / 2
        links, roots, joined = np.zeros(len(ids), np.int64), ids.copy(), set()

        def link(ours: np.ndarray, theirs: np.ndarray) -> None:
            near = vectors[ours] @ coded[theirs].T >= least[theirs]
            rows, columns = near.any(1), near.any(0)
            if not rows.any():
                return
            ours, theirs, near = ours[rows], theirs[columns], near[np.ix_(rows, columns)]
            near &= ids[ours][:, None] != ids[theirs]
            near &= vectors[ours] @ vectors[theirs].T >= least_cosine
            rows, columns = near.any(1), near.any(0)
            ours, theirs, near = ours[rows], theirs[columns], near[np.ix_(rows, columns)]
            if not len(ours):
                return
            links[ours] += near.sum(1)
            if f != s:  # within one block, each of the two searches for the other
                links[theirs] += near.sum(0)
            up, down = _least_reached(near, roots[ours], roots[theirs])
            for at, reached in ((ours, up), (theirs, down)):
                changed = roots[at] != reached
                joined.update(zip(roots[at][changed].tolist(), reached[changed].tolist()))
            roots[ours] = up
            roots[theirs] = np.minimum(roots[theirs], down)

        searches, files = np.flatnonzero(own == s), np.flatnonzero(own == f)
        if not (len(searches) and len(files)):
            return _links([], [], [])
        files = files[np.argsort(home[files], kind="stable")]
        filled, starts = np.unique(home[files], return_index=True)
        cells = np.split(files, starts[1:])
        for start in range(0, len(searches), TILE):
            ours = searches[start : start + TILE]
            squares = (lists[filled] ** 2).sum(1) - 2 * vectors[ours] @ lists[filled].T
            nearest = (lists[home[ours]] ** 2).sum(1) - 2 * (vectors[ours] * lists[home[ours]]).sum(1)
            # Distance from the vector to the plane between its own cell and each other one.
            beyond = (squares - nearest[:, None]) / np.maximum(2 * apart[np.ix_(home[ours], filled)], 1e-9)
            for cell, looks in zip(cells, (beyond <= radius + SLACK).T):
                for first in range(0, len(cell), TILE):
                    link(ours[looks], cell[first : first + TILE])
        linked = np.flatnonzero(links)
        old, new = zip(*joined) if joined else ((), ())
        return _links(np.append(ids[linked], np.array(old, np.int64)), np.append(links[linked], np.zeros(len(old), np.int64)), np.append(roots[linked], np.array(new, np.int64)))

    return in_blocks(placed).groupBy("label", "f", "s").applyInArrow(block, LINKS)


def _least_reached(near: np.ndarray, roots: np.ndarray, theirs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows and columns of ``near``, the smallest of the given roots that its links lead to."""
    most = np.iinfo(np.int64).max
    while True:
        down = np.minimum(theirs, np.where(near, roots[:, None], most).min(0))
        up = np.minimum(roots, np.where(near, down[None], most).min(1))
        if (down == theirs).all() and (up == roots).all():
            return up, down
        roots, theirs = up, down


def _links(ids, links, roots) -> pa.Table:
    return pa.table({"vec_id": pa.array(ids, pa.int64()), "n_links": pa.array(links, pa.int64()), "root": pa.array(roots, pa.int64())})


def near_duplicates(vectors: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """Group the rows of ``vectors`` (vec_id, label, embedding) by near-equal direction.

    Two vectors of one label and length are linked from a cosine of ``least_cosine`` on.
    Null and zero vectors, those with null or non-finite components, and rows without a
    label or vec_id link with nothing.  Rows that share a vec_id count as one vector.
    Other columns are ignored.  Returns vec_id, n_links, component_id, kept per row.
    """
    e = F.col("embedding")
    sound = F.forall(e, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(e, lambda x: x != 0)
    usable = vectors.where(sound & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    rows = usable.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), e.cast("array<double>").alias("embedding"))
    found = None
    for width, many in rows.groupBy(F.size("embedding")).count().collect():  # one index for each length of vectors
        own = rows.where(F.size("embedding") == width)
        sample = own.orderBy(F.xxhash64("vec_id")).select("embedding").limit(SAMPLE).toArrow().column(0).combine_chunks()
        lists = min(max(round(math.sqrt(many)), 1), MOST_LISTS)
        index = fit(_units(_matrix(sample)).astype(np.float32), lists)
        placed = materialize(place(own, index))
        part = compare(placed, index, least_cosine)
        found = part if found is None else found.union(part)
    if found is None:
        found = vectors.sparkSession.createDataFrame([], LINKS)
    found = materialize(found)
    counts = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    groups = components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("id", "vec_id")
    every = vectors.select("vec_id").join(counts, "vec_id", "left").join(groups, "vec_id", "left")
    first = F.coalesce("component", "vec_id")
    return every.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), first.alias("component_id"), (F.col("vec_id") == first).alias("kept"))


def vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-equal vectors among all embeddings."""
    return near_duplicates(read_table(spark, root, "embeddings"))
