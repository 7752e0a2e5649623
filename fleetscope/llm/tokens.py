"""Token ids of whole columns of text, one distinct word at a time.

The tokenizers used here never join two words over white space, nor a letter and the
punctuation after it, so a text's ids are the ids of its words and punctuation in order.
Each Arrow batch is split and reduced to its distinct words, only those are encoded, and
the ids are gathered back.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TOKENIZER_FILE = "word_bpe_49k.json"
# Distinct words in each of the two generations kept, the longest word kept, and the
# texts encoded at a time.
CACHED_WORDS = 300_000
CACHED_LENGTH = 32
TEXTS_AT_ONCE = 2_000

# Punctuation between a word and white space, which becomes a word of its own.  Only after
# letters and digits that stay single ones when normalized: a mark that comes out of a
# letter, as from a capital I with a dot, belongs to the punctuation.
WORD_END = r"([A-Za-z0-9ÀÁÂÄÇÈÉÊËÍÑÓÔÖÙÚÛÜßàáâäçèéêëíñóôöùúûü])([,.;:!?]+)(\s|$)"

Encode = Callable[[list[str]], list[bytes]]


def default_tokenizer() -> str:
    """Path of the word-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class WordEncoder:
    """Encodes columns of text with ``encode``, which maps words to little-endian ids."""

    def __init__(self, encode: Encode):
        self._encode = encode
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def column(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and the bounds of each text in them; null is an empty text."""
        filled = pc.fill_null(texts.cast(pa.large_string()), "")
        words = pc.ascii_split_whitespace(pc.replace_substring_regex(filled, WORD_END, r"\1 \2\3"))
        coded = words.flatten().dictionary_encode()
        parts = self._words(coded.dictionary.to_pylist())
        sizes = np.fromiter((len(p) // 4 for p in parts), np.int64, len(parts))
        ids = np.frombuffer(b"".join(parts), "<u4")
        by_word = pa.LargeListArray.from_arrays(np.append(0, np.cumsum(sizes)), pa.array(ids))
        codes = coded.indices.to_numpy(zero_copy_only=False)
        ends = np.append(0, np.cumsum(sizes[codes])) if len(codes) else np.zeros(1, np.int64)
        bounds = ends[words.offsets.to_numpy() - words.offsets[0].as_py()]
        return by_word.take(coded.indices).flatten().to_numpy(zero_copy_only=False), bounds

    def _words(self, distinct: list[str]) -> list[bytes]:
        if len(self._known) > CACHED_WORDS:
            self._older, self._known = self._known, {}
        known, older = self._known.get, self._older.get
        parts = [known(w) or older(w) for w in distinct]
        new = [i for i, ids in enumerate(parts) if ids is None]
        for i, ids in zip(new, self._encode([distinct[i] for i in new]) if new else [], strict=True):
            parts[i] = ids
        self._known.update((w, ids) for w, ids in zip(distinct, parts) if len(w) <= CACHED_LENGTH)
        return parts


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most TEXTS_AT_ONCE."""
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
            yield batch.slice(start, TEXTS_AT_ONCE)


def sized_slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``most_bytes`` in a text column, or of a single row."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(int(np.searchsorted(ends, before + most_bytes, "right")), start + 1)
            yield batch.slice(start, stop - start)
            start = stop


@lru_cache(maxsize=2)
def library_encoder(path: str) -> WordEncoder:
    """An encoder that asks the tokenizers library; one for each worker process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(words: list[str]) -> list[bytes]:
        found = tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    return WordEncoder(encode)
