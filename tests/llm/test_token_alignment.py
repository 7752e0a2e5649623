"""Tokenizer alignment against both libraries applied to whole texts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest

from fleetscope.llm import token_alignment as T
from tests.llm.rows import documents

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (T.BYTE_LEVEL_FILE, T.PIECE_FILE)]


@pytest.fixture(scope="module")
def brute():
    """(A ids with ends, B ids with ends) of a text, or None."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True

    def tokens(text):
        if not text:
            return None
        raw = f" {text}".encode()
        found = a.encode(f" {text}", add_special_tokens=False)
        own = b.encode(text)
        parts = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(own, map(b.id_to_piece, own))]
        if b"".join(parts) != raw:
            return None
        # One character of a byte-level token stands for one byte.
        assert sum(map(len, found.tokens)) == len(raw)
        ends = lambda sizes: [sum(sizes[: i + 1]) for i in range(len(sizes))]
        return [*zip(found.ids, ends([*map(len, found.tokens)]))], [*zip(own, ends([*map(len, parts)]))]

    return tokens


def expected(texts, brute):
    rows, counts = [], Counter()
    for text in texts:
        both = brute(text)
        if both is None:
            rows.append(None)
            continue
        a, b = both
        at = {end: y for y, end in b}  # no token is without bytes here
        links = [(x, at[end]) for x, end in a if end in at]
        counts.update(links)
        groups, low = [], 0
        for end in sorted({i for _, i in a} & {j for _, j in b}):
            groups.append("|".join(",".join(str(x) for x, i in side if low < i <= end) for side in both) if len(a) < 3000 else None)
            low = end
        rows.append((len(a), len(b), groups, links))
    best = Counter()
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    out = []
    for row in rows:
        if row is None:
            out.append((0, 0, 0, 0, 0, 0, ""))
            continue
        n_a, n_b, groups, links = row
        digest = None if None in groups else hashlib.sha256(";".join(groups).encode()).hexdigest()
        out.append((n_a, n_b, len(groups), len(links), sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links), digest))
    return out


def check(spark, texts, brute):
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").repartition(3)
    got = {r.doc_id: tuple(r)[1:] for r in T.align_tokenizers(docs, *FILES).collect()}
    for i, want in enumerate(expected(texts, brute)):
        have = got[i] if want[-1] is not None else (*got[i][:-1], None)
        assert have == want, repr(texts[i])[:200]


def test_odd_texts(spark, brute):
    check(spark, [r.text for r in documents(spark).collect()] + ["a▁b", "<0x41> <s>", " lead", "trail ", "a  b \n c", "\xa0 x", "é été　x ok"], brute)


def test_random_texts(spark, brute):
    draw = random.Random(11)  # made-up strings over letters, white space and signs that split differently
    signs = "aeist  \n\t'.,é߀ \xa0 \u0085日😀1234ﬁ▁́<>|İ"
    check(spark, ["".join(draw.choices(signs, k=draw.randint(1, 60))) for _ in range(1500)], brute)


def test_rows_that_repeat_and_an_empty_table(spark):
    docs = documents(spark)
    assert T.align_tokenizers(docs, *FILES).count() == docs.count()
    assert T.align_tokenizers(docs.limit(0), *FILES).count() == 0
