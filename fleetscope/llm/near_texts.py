"""Near-duplicate documents by SetSketch registers over word shingles.

Each element of a set sends out points at exponentially spaced times to random registers;
a register keeps its first arrival on a logarithmic scale.  Such registers can be merged,
and two sets agree in a register about as often as they are similar.  Bands of registers
file documents into buckets, and each document meets the first one of its buckets.  Buckets
that still hold several groups, such as texts around one common passage, are dealt anew
by the rarest shingles of their documents.  There, a few documents at a time are paired
with the rest until all that could still join two groups are compared.  Pairs are judged
by the likelihood of the similarity given both sketches, and then on the full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from fleetscope.llm.components import components
from fleetscope.llm.tokens import slices
from fleetscope.operators.joins import salted_lookup
from fleetscope.operators.loading import hot_keys
from fleetscope.session import materialize, read_table

SHINGLE = 5
LEAST_PERCENT = 85
BANDS, ROWS = 24, 5  # all bands miss once in a million pairs at a similarity of 0.85, once in 14,000 at 0.8
REGISTERS = BANDS * ROWS
BASE, RATE, TOP = 1.001, 20.0, 65_535  # register value k stands for arrivals down to BASE ** -k
SPREAD = 6  # standard errors by which an estimate may fall short before the pair is dropped
PIVOTS = 16  # documents of a bucket paired with the rest in the second pass; 16 times more in each later one

MIX = np.uint64(0x9E3779B97F4A7C15)
SKETCHES = "doc_id long, n_shingles long, content binary, sketch binary, bands array<long>"


def _scramble(x: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit hash of each 64-bit number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The distinct shingle hashes of each text, in order; empty without words.

    Words are runs without ASCII white space, A-Z lower-cased; a text of fewer than five
    words is one shingle.
    """
    words = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    coded = words.flatten().dictionary_encode()
    distinct = pc.ascii_lower(coded.dictionary).to_numpy(zero_copy_only=False)
    known = np.where(distinct == "", np.uint64(0), hash_array(distinct, categorize=False))
    codes = known[coded.indices.to_numpy(zero_copy_only=False)] if len(coded) else np.zeros(0, np.uint64)
    real = codes != 0  # white space at either end leaves an empty word
    bounds = np.append(0, np.cumsum(real))[words.offsets.to_numpy() - words.offsets[0].as_py()]
    codes = codes[real]
    full = _windows(codes, SHINGLE)
    sets = []
    for low, high in zip(bounds, bounds[1:]):
        few = high - low < SHINGLE
        sets.append(np.unique(_windows(codes[low:high], high - low) if few else full[low : high - SHINGLE + 1]))
    return sets


def _windows(codes: np.ndarray, wide: int) -> np.ndarray:
    """A hash of every ``wide`` neighbouring codes."""
    many = max(len(codes) - wide + 1, 0) if wide else 0
    mixed = np.full(many, wide, np.uint64)
    for i in range(wide):
        mixed = _scramble(mixed * MIX + codes[i : many + i])
    return mixed


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """SetSketch registers of each set of hashes, a row per set."""
    first = np.full((len(sets), REGISTERS), np.inf)
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    state = np.concatenate([*sets, np.zeros(0, np.uint64)])
    owner, time = np.repeat(np.arange(len(sets)), sizes), np.zeros(len(state))
    while len(state):
        state = _scramble(state + MIX)
        time = time - np.log(((state >> np.uint64(12)).astype(np.float64) + 0.5) / 2.0**52) / REGISTERS
        state = _scramble(state + MIX)
        np.minimum.at(first.reshape(-1), owner * REGISTERS + (state % np.uint64(REGISTERS)).astype(np.int64), time)
        early = time < first.max(1)[owner]  # a later point can change no register
        state, time, owner = state[early], time[early], owner[early]
    first[sizes == 0] = 1
    levels = np.floor(1 - np.log(first * RATE) / np.log(BASE))
    return np.clip(levels + TOP // 2, 0, TOP).astype("<u2")


def sketch(docs: DataFrame) -> DataFrame:
    """Set size, digest of the set, registers and band hashes of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = shingle_sets(batch.column("text"))
            own = registers(sets)
            bands = np.tile(np.arange(BANDS, dtype=np.uint64), (len(sets), 1))
            for i in range(ROWS):
                bands = _scramble(bands * MIX + own.reshape(-1, BANDS, ROWS)[:, :, i].astype(np.uint64))
            contents = [hashlib.blake2b(x.tobytes(), digest_size=16).digest() for x in sets]
            sketches = [x.tobytes() for x in own]
            ends = pa.array(np.arange(len(sets) + 1, dtype=np.int32) * BANDS)
            yield pa.record_batch(
                [
                    batch.column("doc_id"), pa.array(map(len, sets), pa.int64()), pa.array(contents, pa.binary()),
                    pa.array(sketches, pa.binary()), pa.ListArray.from_arrays(ends, pa.array(bands.reshape(-1).view(np.int64))),
                ],
                names=["doc_id", "n_shingles", "content", "sketch", "bands"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SKETCHES)


def similarity(ours: np.ndarray, theirs: np.ndarray, sizes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The most likely Jaccard similarity of each pair, from both sketches and set sizes."""
    above, below = (ours > theirs).sum(1)[:, None], (ours < theirs).sum(1)[:, None]
    u = (sizes / (sizes + others))[:, None]
    tried = np.linspace(0, 1, 101)[None] * np.minimum(u / (1 - u), (1 - u) / u)
    more, less = _chance(u - (1 - u) * tried), _chance((1 - u) - u * tried)
    same = np.maximum(1 - more - less, 1e-12)
    fit = above * np.log(more) + below * np.log(less) + (REGISTERS - above - below) * np.log(same)
    return np.take_along_axis(tried, fit.argmax(1)[:, None], 1)[:, 0]


def _chance(x: np.ndarray) -> np.ndarray:
    """How likely a register is the larger one, where a share ``x`` of all elements speaks for it."""
    return -np.log1p(-np.clip(x, 1e-12, 1) * (BASE - 1) / BASE) / np.log(BASE)


def with_both(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with the columns of both documents, ending in _a and _b."""
    for x in ("a", "b"):
        pairs = pairs.join(rows.select(F.col("doc_id").alias(x), *(F.col(c).alias(f"{c}_{x}") for c in rows.columns[1:])), x)
    return pairs


def likely(pairs: DataFrame, sketches: DataFrame, least_percent: int) -> DataFrame:
    """The pairs (a, b) whose sketches don't rule out the similarity asked for."""
    share = least_percent / 100
    floor = share - SPREAD * np.sqrt(share * (1 - share) / REGISTERS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                ours, theirs = (np.frombuffer(b"".join(batch.column(c).to_pylist()), "<u2").reshape(-1, REGISTERS) for c in ("sketch_a", "sketch_b"))
                sizes = (batch.column(c).to_numpy().astype(float) for c in ("size_a", "size_b"))
                yield batch.select(["a", "b"]).filter(pa.array(similarity(ours, theirs, *sizes) >= floor))

    known = sketches.select("doc_id", "sketch", F.col("n_shingles").alias("size"))
    both = with_both(pairs, known)
    close = F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * least_percent
    return both.where(close).mapInArrow(run, "a long, b long")


def confirmed(pairs: DataFrame, docs: DataFrame, least_percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            linked = []
            for ours, theirs in zip(shingle_sets(batch.column("text_a")), shingle_sets(batch.column("text_b"))):
                common = len(np.intersect1d(ours, theirs, assume_unique=True))
                linked.append(100 * common >= least_percent * (len(ours) + len(theirs) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return with_both(pairs, docs.select(F.col("doc_id").cast("long"), "text")).mapInArrow(run, "a long, b long")


def by_rare_shingles(docs: DataFrame, least_percent: int) -> DataFrame:
    """(bucket, id, size, nth) for ``docs`` (doc_id, text), with a bucket for each rare shingle.

    Ordered by frequency, the first shingles of two similar sets have one in common: as
    many as a set can lose and still be similar, and one more.  A passage that many
    documents share is not among them.  ``nth`` is the shingle's place in that order: two
    sets whose first common shingle this is have at most the ones from there on in common.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = shingle_sets(batch.column("text"))
            ends = np.append(0, np.cumsum([len(x) for x in sets])).astype(np.int32)
            values = np.concatenate([*sets, np.zeros(0, np.uint64)]).view(np.int64)
            yield pa.record_batch([*batch.columns[:2], pa.ListArray.from_arrays(pa.array(ends), pa.array(values))], names=["id", "copy", "shingles"])

    texts = docs.select("doc_id", F.xxhash64("text").alias("copy"), "text")
    sets = materialize(texts.mapInArrow(run, "id long, copy long, shingles array<long>"))
    each = sets.select("id", "copy", F.size("shingles").alias("size"), F.explode("shingles").alias("bucket"))
    often = each.groupBy("bucket").agg(F.count("*").alias("n"))
    nth = F.dense_rank().over(W.partitionBy("id", "copy").orderBy("n", "bucket"))  # repeated rows share their places
    early = (F.col("size") - F.col("nth") + 1) * 100 >= F.col("size") * least_percent
    return each.join(often, "bucket").withColumn("nth", nth).where(early & (F.col("n") > 1)).select("bucket", "id", "size", "nth")


def unsettled(members: DataFrame, groups: DataFrame) -> DataFrame:
    """``members`` (bucket, id) of buckets with several groups: their own one, and the bucket's smallest as main."""
    now = members.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    split = now.groupBy("bucket").agg(F.min("component").alias("main"), F.max("component").alias("last")).where("main < last")
    return materialize(now.join(split.drop("last"), "bucket"))


def could_link(members: DataFrame, pivots: DataFrame, least_percent: int) -> DataFrame:
    """Pairs (a, b) of a pivot and a member of its bucket, in different groups and with enough shingles left to share."""
    m, p = members.alias("m"), pivots.alias("p")
    common = F.least(F.col("m.size") - F.col("m.nth"), F.col("p.size") - F.col("p.nth")) + 1
    enough = common * (100 + least_percent) >= (F.col("m.size") + F.col("p.size")) * least_percent
    met = m.join(p, (F.col("m.bucket") == F.col("p.bucket")) & (F.col("m.component") != F.col("p.component")) & enough)
    return met.select(F.least("m.id", "p.id").alias("a"), F.greatest("m.id", "p.id").alias("b")).distinct()


def link(sketches: DataFrame, docs: DataFrame, least_percent: int) -> DataFrame:
    """(id, component) of all documents linked to another; ``sketches`` has one row per set."""
    filed = sketches.select(F.col("doc_id").alias("id"), F.explode("bands").alias("bucket"))
    shared = filed.groupBy("bucket").agg(F.min("id").alias("pivot"), F.count("*").alias("n")).where("n > 1").drop("n")
    members = materialize(filed.join(shared, "bucket"))
    pairs = members.where("id > pivot").select(F.col("pivot").alias("a"), F.col("id").alias("b")).distinct()
    links = materialize(confirmed(likely(pairs, sketches, least_percent), docs, least_percent))
    groups, many = components(links), PIVOTS
    apart = unsettled(members.select("bucket", "id"), groups).select(F.col("id").alias("doc_id")).distinct()
    members = by_rare_shingles(docs.withColumn("doc_id", F.col("doc_id").cast("long")).join(apart, "doc_id"), least_percent)
    members = unsettled(members, groups)
    while not members.isEmpty():
        # Pairs within a group need no test, and earlier pivots have met all others.
        turn = F.row_number().over(W.partitionBy("bucket").orderBy("id"))
        pivots = members.where("component != main").withColumn("turn", turn).where(F.col("turn") <= many).drop("main", "turn")
        pairs = materialize(could_link(members, pivots, least_percent))
        found = materialize(confirmed(likely(pairs, sketches, least_percent), docs, least_percent))
        if not found.isEmpty():
            links = links.union(found)
            groups = components(links)
        rest = members.drop("component", "main").join(pivots.select("bucket", "id"), ["bucket", "id"], "left_anti")
        members, many = unsettled(rest, groups), many * PIVOTS
    return groups


def near_duplicates(docs: DataFrame, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """Group ``docs`` (doc_id, text) whose shingle sets are at least ``least_percent`` alike.

    Texts without words, null ones too, are linked with nothing.  Rows without a doc_id
    get no component and are kept; rows that share a doc_id are one document, linked by
    any of their texts.  Other columns are ignored.  Returns doc_id, n_shingles,
    component_id (the smallest linked doc_id), kept.
    """
    every = materialize(sketch(docs))
    usable = every.where("n_shingles > 0 and doc_id is not null")
    copies = usable.groupBy("content").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("rows"))
    distinct = materialize(usable.join(copies.drop("rows"), ["doc_id", "content"]).dropDuplicates(["doc_id", "content"]))
    groups = link(distinct, docs, least_percent).withColumnRenamed("id", "doc_id")
    known = distinct.select("doc_id", "content").join(groups, "doc_id", "left")
    known = known.select("content", F.coalesce("component", "doc_id").alias("component_id"))
    # Many documents may be copies of one text, so the rows of such texts are dealt over several tasks.
    own = salted_lookup(usable.select("doc_id", "content"), known, "content", hot_keys(copies, "content"))
    own = own.groupBy("doc_id").agg(F.min("component_id").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return every.select("doc_id", "n_shingles").join(own, "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")
    )


def without_near_duplicates(docs: DataFrame, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest doc_id."""
    dropped = near_duplicates(docs, least_percent).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-equal texts among all documents."""
    return near_duplicates(read_table(spark, root, "documents"))
