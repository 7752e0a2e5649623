"""Byte-pair encoding and decoding with forced boundaries.

Two neighbouring symbols that stand side by side in no vocabulary token can never end up
in one token.  A word is cut at every such pair; the short fragments are encoded on
their own, remembered, and their ids joined.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm.tokens import WordEncoder, default_tokenizer, slices
from fleetscope.session import read_table

FRAGMENTS = 200_000
LONGEST_FRAGMENT = 32


class BytePairs:
    """Byte-pair model of a tokenizer file; its merges run here, not in the library.

    The file's normalizer and word splitter are taken as they are.  The file must have
    no decoder, so that decoded tokens are joined by one space.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        model = settings["model"]
        if model["type"] != "BPE" or settings["decoder"] or model["continuing_subword_prefix"]:
            raise ValueError(f"{path} is not a byte-pair tokenizer with word ends and no decoder")
        self._library = Tokenizer.from_file(path)
        self._suffix = model["end_of_word_suffix"] or ""
        self._ids: dict[str, int] = model["vocab"]
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self._joined = {pair for token in self._ids for pair in self._neighbours(token)}
        self._added = {t["content"]: t["id"] for t in settings["added_tokens"]}
        self._special = re.compile("(" + "|".join(map(re.escape, self._added)) + ")") if self._added else None
        self._known: dict[tuple[str, ...], list[int]] = {}
        letters = (chr(c) for c in range(256) if chr(c).isalpha())
        self._letters = {ord(c): "".join(self._split(c)) for c in letters}  # as the library normalizes them
        tokens = {i: t for t, i in [*self._ids.items(), *self._added.items()]}
        self._spaced = pa.array([tokens.get(i, "") + " " for i in range(max(tokens) + 1)], pa.large_string())

    def _symbols(self, word: str) -> list[str]:
        return [*word[:-1], word[-1] + self._suffix]

    def _neighbours(self, token: str) -> Iterator[tuple[str, str]]:
        ends = self._suffix and token.endswith(self._suffix) and token != self._suffix
        symbols = self._symbols(token.removesuffix(self._suffix)) if ends else [*token]
        return zip(symbols, symbols[1:])

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Little-endian ids of each text without white space."""
        return [np.array([*self._encode(w)], "<u4").tobytes() for w in words]

    def _split(self, text: str) -> list[str]:
        plain = self._library.normalizer.normalize_str(text)
        return [word for word, _ in self._library.pre_tokenizer.pre_tokenize_str(plain)]

    def _encode(self, text: str) -> Iterator[int]:
        if text.isalpha() and max(text) < "\u0100":  # letters that never combine are one word
            yield from self._encode_word(text.translate(self._letters))
            return
        for i, part in enumerate(self._special.split(text) if self._special else [text]):
            if i % 2:
                yield self._added[part]
            elif part:
                for word in self._split(part):
                    yield from self._encode_word(word)

    def _encode_word(self, word: str) -> Iterator[int]:
        symbols, start = self._symbols(word), 0
        for end in range(1, len(symbols) + 1):
            if end == len(symbols) or (symbols[end - 1], symbols[end]) not in self._joined:
                yield from self._fragment(tuple(symbols[start:end]))
                start = end

    def _fragment(self, symbols: tuple[str, ...]) -> list[int]:
        if (ids := self._known.get(symbols)) is None:
            ids = [self._ids[s] for s in self._merge(symbols) if s in self._ids]
            if len(symbols) <= LONGEST_FRAGMENT:
                if len(self._known) >= FRAGMENTS:
                    self._known.clear()
                self._known[symbols] = ids
        return ids

    def _merge(self, symbols: tuple[str, ...]) -> list[str]:
        """Join the pair of lowest rank, the leftmost first, until no pair can be joined."""
        parts: list[str | None] = [*symbols]
        after, ahead = [*range(1, len(parts) + 1)], [*range(-1, len(parts) - 1)]
        queue = [(rank, i) for i, pair in enumerate(zip(parts, parts[1:])) if (rank := self._ranks.get(pair)) is not None]
        heapq.heapify(queue)
        while queue:
            rank, i = heapq.heappop(queue)
            j = after[i]
            if parts[i] is None or j == len(parts) or self._ranks.get((parts[i], parts[j])) != rank:
                continue  # one of the two has been joined to something else meanwhile
            parts[i], parts[j] = parts[i] + parts[j], None
            after[i] = after[j]
            if after[i] < len(parts):
                ahead[after[i]] = i
            for left, right in ((ahead[i], i), (i, after[i])):
                if left >= 0 and right < len(parts) and (rank := self._ranks.get((parts[left], parts[right]))) is not None:
                    heapq.heappush(queue, (rank, left))
        return [p for p in parts if p is not None]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> Iterator[memoryview]:
        """The UTF-8 text of each run of ids between two bounds."""
        spaced = self._spaced.take(pa.array(ids))
        ends = np.frombuffer(spaced.buffers()[1], np.int64, len(ids) + 1)
        data = memoryview(spaced.buffers()[2] or b"")
        for low, high in zip(bounds, bounds[1:]):
            yield data[ends[low] : max(ends[high] - 1, ends[low])]  # without the last space


@lru_cache(maxsize=1)
def _coder(path: str) -> tuple[BytePairs, WordEncoder]:
    pairs = BytePairs(path)
    return pairs, WordEncoder(pairs.encode_words)


def encode_and_decode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encode each text of ``docs`` (doc_id, text), decode the ids, and return both digests.

    A null text counts as empty; an empty text has no ids and decodes to nothing.  Every
    row gives one row, repeated or without a doc_id too; other columns are ignored.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, encoder = _coder(tokenizer)
        for batch in slices(batches):
            ids, bounds = encoder.column(batch.column("text"))
            raw = memoryview(np.ascontiguousarray(ids, "<u4"))
            own = [hashlib.sha256(raw[a:b]).hexdigest() for a, b in zip(bounds, bounds[1:])]
            decoded = [hashlib.sha256(text).hexdigest() for text in pairs.decode(ids, bounds)]
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(np.diff(bounds)), pa.array(own, pa.string()), pa.array(decoded, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return encode_and_decode(read_table(spark, root, "documents"), default_tokenizer())
