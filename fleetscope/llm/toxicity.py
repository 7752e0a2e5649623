"""Toxic spans by a linear-chain conditional random field, and document scores from them.

Labels say only whether a whole document is toxic.  Word starts that are typical of toxic
documents label single words in a bounded sample of them; the field learns from these how
much each word start tells and how toxic words follow each other.  Its forward-backward
marginals give the probability that a word is toxic in its context.  They are added up to
a score for the document, and mark the offending words.

Words are runs of letters and digits, compared by their first bytes after lower-casing, so
that unseen forms of a known word count too.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm.tokens import sized_slices
from fleetscope.session import read_table

LABELLED = 6_000  # labelled documents that the model is fitted to, drawn by a hash of doc_id
LONGEST = 10_000  # bytes; longer documents are scored, but not fitted to
BATCH_BYTES = 4 << 20

STARTS = (3, 4, 5, 6, 8)  # lengths of word starts in bytes
WHOLE = 12  # bytes by which whole words are told apart
BUCKETS = 1 << 18
EVIDENCE = 14.0  # log likelihood ratio from which on a word start is typical of toxic documents
LIFT = 3.5  # and how many times more of the documents that hold it must be toxic than of all
ROUNDS, PARTS, RATE = 4, 10, 0.5
UNKNOWN = -6.0  # log odds of a word that was never seen
TOXIC = 0.5
DOUBTFUL = 0.1
SETTLED = 1e-6  # change of log odds below which a message counts as final

RESULT = "doc_id long, score double, spans array<struct<start:int,end:int>>"


@dataclass
class Words:
    """The words of several texts: where each starts and ends in code points, and its features."""

    bounds: np.ndarray  # of each text's words
    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray  # word, feature; bucket 0 is none

    def first(self) -> np.ndarray:
        """Whether each word is the first of its text."""
        flags = np.zeros(len(self.starts) + 1, bool)
        flags[self.bounds] = True
        return flags[:-1]


# Bytes inside words: letters, digits, and all parts of longer characters.
WORD_BYTE = np.array([chr(b).isalnum() or b >= 0x80 for b in range(128)] + [True] * 128)


def words_of(texts: pa.Array) -> Words:
    """The words of a column of text; null and empty texts have none."""
    lower = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    bounds = np.frombuffer(lower.buffers()[1], np.int64)[lower.offset : lower.offset + len(lower) + 1]
    body = lower.buffers()[2]
    data = np.frombuffer(body, np.uint8)[bounds[0] : bounds[-1]] if body is not None else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    inside = WORD_BYTE[data]
    # Signs and quotes beyond ASCII: U+0080 to U+00BF, and U+2000 to U+207F.
    two = np.flatnonzero(data == 0xC2)
    three = np.flatnonzero(data == 0xE2)
    three = three[(data[three + 1] == 0x80) | (data[three + 1] == 0x81)]
    for at in (two, two + 1, three, three + 1, three + 2):
        inside[at] = False
    padded = np.zeros(len(data) + 1, bool)
    padded[:-1] = inside
    before = np.append(False, inside)
    before[bounds] = False  # a word ends with its text
    starts = np.flatnonzero(padded & ~before)
    last = np.append(inside, False)
    after = np.append(inside[1:], [False, False])[: len(last)]
    after[bounds[1:][bounds[1:] > 0] - 1] = False
    ends = np.flatnonzero(last & ~after) + 1
    points = np.append(0, np.cumsum((data & 0xC0) != 0x80))  # code points before each byte
    by_text = np.searchsorted(starts, bounds)
    origin = np.repeat(points[bounds[:-1]], np.diff(by_text))
    return Words(by_text, points[starts] - origin, points[ends] - origin, _features(data, starts, ends - starts))


def _features(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Buckets of each word's starts and of the whole word."""
    out = np.zeros((len(starts), len(STARTS) + 1), np.int32)
    padded = np.append(data, np.zeros(WHOLE, np.uint8))
    state = np.zeros(len(starts), np.uint64)
    mix = lambda h: (((h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(40)).astype(np.int64) % (BUCKETS - 1) + 1
    for k in range(WHOLE):
        state = state * np.uint64(0x100000001B3) + np.where(k < sizes, padded[starts + k], 0).astype(np.uint64) + np.uint64(1)
        if k + 1 in STARTS:
            out[:, STARTS.index(k + 1)] = np.where(sizes > k, mix(state), 0)
    out[:, -1] = mix(state + np.uint64(7))
    return out


@dataclass
class Model:
    """Weights of the features, of the steps between clean and toxic words, and of the document score."""

    weights: np.ndarray
    steps: np.ndarray  # clean to toxic, toxic to clean, toxic to toxic
    score: np.ndarray  # weights of what a document's marginals add up to

    def signals(self, words: Words) -> np.ndarray:
        """Log odds of each word alone."""
        return np.clip(self.weights[words.features].sum(1) + UNKNOWN, -30, 30).astype(float)

    def marginals(self, words: Words) -> np.ndarray:
        """Probability that each word is toxic in its context."""
        forward, backward = messages(self.signals(words), words.first(), self.steps)
        return 1 / (1 + np.exp(-(forward + backward)))

    def scores(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Document scores and the marginals they come from."""
        each = self.marginals(words)
        odds = _summary(each, words.bounds) @ self.score
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30))), each


def messages(signals: np.ndarray, first: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward log odds of chains that lie one after the other.

    A word's message depends on its neighbour's.  All are computed at once and then again
    where the neighbour's changed, until none does; that gives what going from word to
    word would, in few steps, as the influence fades along the chain.
    """
    up, down, stay = steps
    last = np.append(first[1:], True)[: len(first)]

    def ahead(at: np.ndarray) -> np.ndarray:
        before = forward[at - 1]
        return signals[at] + np.where(first[at], up, np.logaddexp(up, stay + before) - np.logaddexp(0, down + before))

    def back(at: np.ndarray) -> np.ndarray:
        following = np.where(last[at], at, at + 1)
        after = signals[following] + backward[following]
        return np.where(last[at], 0, np.logaddexp(down, stay + after) - np.logaddexp(0, up + after))

    forward, backward = signals + up, np.zeros(len(signals))
    for message, rule, move, ends in ((forward, ahead, 1, last), (backward, back, -1, first)):
        at = np.arange(len(signals))
        while len(at):
            new = rule(at)
            changed = np.abs(new - message[at]) > SETTLED
            message[at] = new
            at = at[changed & ~ends[at]] + move
    return forward, backward


def _summary(each: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """What a document's score is made from: its expected toxic words, and how sure it is that there are any.

    Words below DOUBTFUL add nothing, or many of them would make a long text toxic.
    """
    each = np.maximum(each - DOUBTFUL, 0)
    sums = [np.diff(np.append(0, np.cumsum(x))[bounds]) for x in (each, -np.log1p(-np.minimum(each, 1 - 1e-6)))]
    return np.stack([np.ones(len(bounds) - 1), *(np.log1p(np.maximum(x, 0)) for x in sums)], 1)


def typical_features(words: Words, toxic: np.ndarray) -> np.ndarray:
    """Which buckets are typical of toxic documents.

    Near copies count as one document: each weighs one over the number of those that share
    its smallest word hash.
    """
    some = np.diff(words.bounds) > 0
    least = np.zeros(len(toxic), np.int64)
    mixed = words.features[:, -1].astype(np.int64) * 2654435761 % (1 << 31)
    least[some] = np.minimum.reduceat(mixed, words.bounds[:-1][some]) if some.any() else 0
    _, group, copies = np.unique(least, return_inverse=True, return_counts=True)
    weight = np.where(some, 1 / copies[group], 0)
    owner = np.repeat(np.arange(len(toxic)), np.diff(words.bounds))
    held = np.zeros((2, BUCKETS))
    for column in words.features.T:
        distinct = np.unique(owner * BUCKETS + column)
        doc, feature = distinct // BUCKETS, distinct % BUCKETS
        held += np.stack([np.bincount(feature, weight[doc] * (toxic[doc] == side), BUCKETS) for side in (0, 1)])
    share = (weight * toxic).sum() / max(weight.sum(), 1)
    total = np.maximum(held.sum(0), 1e-9)
    purity = np.clip(held[1] / total, 1e-9, 1 - 1e-9)
    ratio = held[1] * np.log(purity / max(share, 1e-9)) + held[0] * np.log((1 - purity) / max(1 - share, 1e-9))
    typical = (ratio >= EVIDENCE) & (purity >= np.minimum(LIFT * share, 0.9))
    typical[0] = False
    return typical


def fit(texts: pa.Array, toxic: np.ndarray) -> Model | None:
    """Train on texts of which ``toxic`` says whether they are; None unless both kinds occur."""
    if not 0 < toxic.sum() < len(toxic):
        return None
    words = words_of(texts)
    owner = np.repeat(np.arange(len(toxic)), np.diff(words.bounds))
    wanted = typical_features(words, toxic)[words.features].any(1) & (toxic[owner] == 1)
    model = Model(np.zeros(BUCKETS), np.zeros(3), np.zeros(3))
    _train(model, words, wanted.astype(float))
    marks = _summary(model.marginals(words), words.bounds)
    for _ in range(25):  # Newton's method for a logistic regression with a small penalty
        p = 1 / (1 + np.exp(-np.clip(marks @ model.score, -30, 30)))
        slope = marks.T @ (toxic - p) - 0.1 * model.score
        curve = (marks * (p * (1 - p))[:, None]).T @ marks + 0.1 * np.eye(3)
        model.score = model.score + np.linalg.solve(curve, slope)
    return model


def _train(model: Model, words: Words, wanted: np.ndarray) -> None:
    """Ascend the likelihood of the word labels, a part of the documents at a time."""
    squares, step_squares = np.full(BUCKETS, 1e-6), np.full(3, 1e-6)
    cuts = np.linspace(0, len(words.bounds) - 1, PARTS + 1).astype(int)
    for part in [*range(PARTS)] * ROUNDS:
        low, high = words.bounds[cuts[part]], words.bounds[cuts[part + 1]]
        if low == high:
            continue
        own = Words(words.bounds[cuts[part] : cuts[part + 1] + 1] - low, words.starts[low:high], words.ends[low:high], words.features[low:high])
        labels, first, signals = wanted[low:high], own.first(), model.signals(own)
        forward, backward = messages(signals, first, model.steps)
        miss = labels - 1 / (1 + np.exp(-(forward + backward)))
        slope = np.bincount(own.features.ravel(), np.repeat(miss, own.features.shape[1]), BUCKETS)
        slope[0] = 0  # stands for no feature
        pairs = np.flatnonzero(~first[1:])
        up, down, stay = model.steps
        after = (signals + backward)[pairs + 1]
        odds = np.stack([np.zeros(len(pairs)), up + after, down + forward[pairs], stay + forward[pairs] + after])
        chance = np.exp(odds - odds.max(0))
        chance /= chance.sum(0)
        a, b = labels[pairs], labels[pairs + 1]
        steps = np.array([((1 - a) * b).sum(), (a * (1 - b)).sum(), (a * b).sum()]) - chance[1:].sum(1)
        squares += slope**2
        step_squares += steps**2
        model.weights += RATE * slope / np.sqrt(squares)
        model.steps = np.clip(model.steps + RATE * steps / np.sqrt(step_squares), -8, 8)


def train(docs: DataFrame, labels: DataFrame) -> Model | None:
    """A model from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1).

    About LABELLED labelled documents are used, none longer than LONGEST.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic")
    share = LABELLED / max(known.count(), 1)
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < math.ceil(share * 1_000_000))  # about LABELLED rows
    sample = docs.where(F.octet_length("text") <= LONGEST).join(F.broadcast(drawn), "doc_id").select("text", "toxic").toArrow()
    return fit(sample.column("text").combine_chunks(), sample.column("toxic").to_numpy().astype(np.int64)) if sample.num_rows else None


def toxic_spans(docs: DataFrame, model: Model | None) -> DataFrame:
    """Score and offending words of each row of ``docs`` (doc_id, text), which may be long.

    ``score`` lies between 0 and 1; ``spans`` hold the code points of each run of words
    that are toxic more likely than not.  Null and empty texts are scored as clean ones
    without spans.  Without a model every score is 0.  Repeated rows and rows without a
    doc_id are scored like others; other columns are ignored; an empty table gives no rows.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    if model is None:
        return rows.select("doc_id", F.lit(0.0).alias("score"), F.array().cast(RESULT.split("spans ")[1]).alias("spans"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sized_slices(batches, "text", BATCH_BYTES):
            words = words_of(batch.column("text"))
            scores, each = shared.value.scores(words)
            bad, first = each >= TOXIC, words.first()
            begins = np.flatnonzero(bad & (first | ~np.append(False, bad)[:-1]))
            stops = np.flatnonzero(bad & np.append(first[1:] | ~bad[1:], True)[: len(bad)])
            spans = pa.StructArray.from_arrays([pa.array(words.starts[begins].astype(np.int32)), pa.array(words.ends[stops].astype(np.int32))], names=["start", "end"])
            by_text = pa.ListArray.from_arrays(pa.array(np.searchsorted(begins, words.bounds).astype(np.int32)), spans)
            yield pa.record_batch([batch.column("doc_id"), pa.array(scores), by_text], names=["doc_id", "score", "spans"])

    return rows.mapInArrow(run, RESULT)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of the training: a fifth of all, by a checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, by a model trained on labels of four fifths of them."""
    docs = read_table(spark, root, "documents")
    model = train(docs, read_table(spark, root, "labels").where(~held_out(F.col("doc_id"))))
    return toxic_spans(docs, model).select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"), "spans",
    )
