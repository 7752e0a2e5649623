"""Alignment of two tokenizers over a corpus.

Both tokenizers cut the same bytes.  Where a token of one ends together with a token of the
other, the text is cut into groups; the tokens that end there are linked, and how often an
id pair is linked in the whole corpus tells which ids correspond.

No token of either tokenizer reaches over the start of a space that follows a letter, so
texts are encoded one fragment at a time, and each distinct fragment only once.
"""

from __future__ import annotations

import hashlib
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm.tokens import sized_slices
from fleetscope.session import materialize, read_table

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
SPACE = "▁"  # stands for a space in sentence pieces
CACHED = 150_000  # distinct fragments kept, of at most CACHED_LENGTH characters
CACHED_LENGTH = 32
BATCH_BYTES = 1 << 20

ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links array<long>"
RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


class Tokens(NamedTuple):
    """The ids of several texts, where each token ends in the texts' joined bytes, and each text's bounds in them."""

    ids: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class Groups(NamedTuple):
    """How the tokens of A and B fall into groups: the last token of each, by index, and each text's bounds."""

    last_a: np.ndarray
    last_b: np.ndarray
    bounds: np.ndarray


def align(a: Tokens, b: Tokens) -> Groups:
    """Cut the texts where tokens of both end, by looking up the ends of A among those of B.

    Both must cover the same bytes, and no token may be without any.  The last tokens of a
    group are the linked ones.
    """
    index = np.full(int(b.ends[-1]) + 1 if len(b.ends) else 1, -1)
    index[b.ends] = np.arange(len(b.ends))
    met = index[a.ends]
    last_a = np.flatnonzero(met >= 0)
    return Groups(last_a, met[last_a], np.searchsorted(last_a, a.bounds))


def byte_level_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes for the characters
    from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Aligner:
    """Both tokenizers, and the distinct fragments that they have met."""

    def __init__(self, byte_level: str, pieces: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._a = Tokenizer.from_file(byte_level)
        self._a.no_truncation()
        self._a.no_padding()
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_file=pieces)
        alphabet = byte_level_alphabet()
        a_bytes = [b""] * self._a.get_vocab_size()
        for token, i in self._a.get_vocab().items():
            a_bytes[i] = bytes(map(alphabet.get, token)) if set(token) <= alphabet.keys() else token.encode()
        b_pieces = [self._b.id_to_piece(i) for i in range(len(self._b))]
        b_bytes = [bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(b_pieces)]
        self._vocabularies = [pa.array(x, pa.large_binary()) for x in (a_bytes, b_bytes)]
        # The ids as text, before each sign that can follow them in a list of groups.
        self._written = pa.array([f"{i}{sign}" for sign in ",|;" for i in range(max(len(a_bytes), len(b_bytes)))], pa.large_string())
        self._known: dict[str, tuple[bytes, bytes]] = {}

    def tokens(self, texts: pa.Array) -> tuple[Tokens, Tokens]:
        """A's tokens of a space and each text, and B's; none for a text whose bytes either changes."""
        parts, by_text, body = split_texts(texts)
        coded = parts.dictionary_encode()
        found = self._encode(coded.dictionary.to_pylist())
        codes = coded.indices.to_numpy(zero_copy_only=False)
        sides, same = [], np.ones(len(texts), bool)
        for side, vocabulary in enumerate(self._vocabularies):
            sizes = np.fromiter((len(f[side]) // 4 for f in found), np.int64, len(found))
            lists = pa.LargeListArray.from_arrays(np.append(0, np.cumsum(sizes)), pa.array(np.frombuffer(b"".join(f[side] for f in found), "<u4")))
            ids = lists.take(coded.indices).flatten()
            bounds = np.append(0, np.cumsum(sizes[codes]))[by_text]
            covered = vocabulary.take(ids)
            ends = np.frombuffer(covered.buffers()[1], np.int64)[1 : len(ids) + 1]
            sides.append(Tokens(ids.to_numpy(), ends, bounds))
            if covered.buffers()[2] is None or memoryview(covered.buffers()[2])[: ends[-1] if len(ends) else 0] != body:
                starts = np.append(0, ends)[bounds]
                own = np.frombuffer(parts.buffers()[1], np.int64)[by_text]
                joined = memoryview(covered.buffers()[2] or b"")
                same &= [joined[a:b] == body[c:d] for a, b, c, d in zip(starts, starts[1:], own, own[1:])]
        return (sides[0], sides[1]) if same.all() else self.tokens(pc.if_else(pa.array(same), texts, None))

    def _encode(self, texts: list[str]) -> list[tuple[bytes, bytes]]:
        """A's and B's ids of fragments, each of which starts with a space."""
        if len(self._known) > CACHED:
            self._known = {}
        found = [*map(self._known.get, texts)]
        at = [i for i, f in enumerate(found) if f is None]
        new = [texts[i] for i in at]
        ours = self._a.encode_batch_fast(new, add_special_tokens=False) if new else []
        theirs = self._b.encode([t[1:] for t in new], num_threads=1) if new else []  # this one adds the space itself
        for i, text, a, b in zip(at, new, ours, theirs, strict=True):
            found[i] = array("I", a.ids).tobytes(), array("I", b).tobytes()
            if len(text) <= CACHED_LENGTH:
                self._known[text] = found[i]
        return found

    def digests(self, a: Tokens, b: Tokens, groups: Groups) -> list[str]:
        """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``; empty without tokens."""
        many = len(self._written) // 3
        # A group's A ids come first, so each A id follows the B ids of earlier groups and each B id the A ids up to its own.
        group_a = np.searchsorted(groups.last_a, np.arange(len(a.ids)))
        group_b = np.searchsorted(groups.last_b, np.arange(len(b.ids)))
        written = np.empty(len(a.ids) + len(b.ids), np.int64)
        signs = a.ids.astype(np.int64)
        signs[groups.last_a] += many
        written[np.arange(len(a.ids)) + np.append(-1, groups.last_b)[group_a] + 1] = signs
        signs = b.ids.astype(np.int64)
        signs[groups.last_b] += 2 * many
        written[np.arange(len(b.ids)) + groups.last_a[group_b] + 1] = signs
        text = self._written.take(pa.array(written))
        at = np.frombuffer(text.buffers()[1], np.int64)[a.bounds + b.bounds]
        body = memoryview(text.buffers()[2] or b"")
        return [hashlib.sha256(body[low : high - 1]).hexdigest() if high > low else "" for low, high in zip(at, at[1:])]


@lru_cache(maxsize=1)
def aligner(byte_level: str, pieces: str) -> Aligner:
    return Aligner(byte_level, pieces)


def split_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray, memoryview]:
    """A space and each text, cut before spaces that follow a letter or sign; each text's bounds in the pieces; all bytes.

    Only after ASCII characters and two-byte letters, which are never white space, and not
    before a last space.  Null and empty texts have no pieces.
    """
    filled = pc.fill_null(texts.cast(pa.large_string()), "")
    none, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
    spaced = pc.if_else(pc.equal(filled, none), none, pc.binary_join_element_wise(space, filled, none))
    bounds = np.frombuffer(spaced.buffers()[1], np.int64)[spaced.offset : spaced.offset + len(spaced) + 1]
    body = spaced.buffers()[2] or pa.py_buffer(b"")
    data = np.frombuffer(body, np.uint8)[: bounds[-1]]
    cut = np.zeros(len(data) + 1, bool)
    letter = (data > 0x20) & (data < 0x7F)
    letter[1:] |= (data[1:] >= 0x80) & (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    cut[1:-1] = (data[1:] == 0x20) & letter[:-1]
    cut[bounds[1:][bounds[1:] > 0] - 1] = False
    cut[bounds] = True
    starts = np.flatnonzero(cut)  # the last one is the end
    pieces = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts.astype(np.int64)), body)
    return pieces, np.searchsorted(starts, bounds), memoryview(body)[: len(data)]


def aligned_documents(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Token counts, groups and links of each document; see :func:`align_tokenizers`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = aligner(byte_level, pieces)
        for batch in sized_slices(batches, "text", BATCH_BYTES):
            a, b = tool.tokens(batch.column("text"))
            groups = align(a, b)
            links = a.ids[groups.last_a].astype(np.int64) << 32 | b.ids[groups.last_b]
            yield pa.record_batch(
                [batch.column("doc_id"), *(pa.array(np.diff(x.bounds)) for x in (a, b, groups)), pa.array(tool.digests(a, b, groups), pa.string()),
                 pa.ListArray.from_arrays(pa.array(groups.bounds.astype(np.int32)), pa.array(links))],
                names=["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(pair, count): how many links of the corpus hold each id pair.

    Of two tokens that end together one ends with the other, so there are at most as many
    pairs as both vocabularies have bytes, however large the corpus is.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            met = pc.value_counts(batch.column("links").flatten())
            yield pa.record_batch([met.field("values"), met.field("counts")], names=["pair", "count"])

    return aligned.select("links").mapInArrow(count, "pair long, count long").groupBy("pair").agg(F.sum("count").alias("count"))


def align_tokenizers(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Align a byte-level tokenizer (A) and a sentence-piece one (B) over ``docs`` (doc_id, text).

    Returns a row per row: n_a and n_b tokens, n_groups between common token ends, n_links
    between tokens that end together, n_best of them whose id pair is the most frequent one
    in the corpus for its B id (ties included), count_sum of their pair counts over the
    corpus, and groups_sha256, a digest of both ids by group.  Null and empty texts and
    those whose bytes a tokenizer changes have no tokens.  Repeated rows and rows without
    a doc_id are documents of their own; an empty table gives no rows; other columns are
    ignored.
    """
    aligned = materialize(aligned_documents(docs, byte_level, pieces))
    counted = pair_counts(aligned).toArrow()  # bounded by the vocabularies
    order = np.argsort(counted.column("pair").to_numpy())
    pairs, counts = counted.column("pair").to_numpy()[order], counted.column("count").to_numpy()[order]
    b_ids = pairs & 0xFFFFFFFF
    most = np.zeros(b_ids.max(initial=0) + 1, np.int64)
    np.maximum.at(most, b_ids, counts)
    table = docs.sparkSession.sparkContext.broadcast((pairs, counts, counts == most[b_ids]))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, held, best = table.value
        for batch in batches:
            links = batch.column("links")
            at, bounds = np.searchsorted(known, links.flatten().to_numpy()), links.offsets.to_numpy()
            bounds = bounds - bounds[0]
            sums = [np.diff(np.append(0, np.cumsum(x[at], dtype=np.int64))[bounds]) for x in (best, held)]
            columns = [*batch.columns[:4], pa.array(np.diff(bounds), pa.int64()), *map(pa.array, sums), batch.column("groups_sha256")]
            yield pa.record_batch(columns, names=[f.split()[0] for f in RESULT.split(", ")])

    return aligned.mapInArrow(judge, RESULT)


def aligned_tokenizers(spark: SparkSession, root: str) -> DataFrame:
    """A byte-level and a sentence-piece tokenizer aligned over every document."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokenizers(read_table(spark, root, "documents"), os.path.join(folder, BYTE_LEVEL_FILE), os.path.join(folder, PIECE_FILE))
