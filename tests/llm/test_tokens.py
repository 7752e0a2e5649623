"""Token jobs against the tokenizers library used one text at a time."""

from __future__ import annotations

import hashlib
import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from fleetscope.llm import bpe, packing, token_files
from fleetscope.llm.tokens import default_tokenizer, library_encoder
from tests.llm.rows import documents


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(default_tokenizer())


def ids_of(tokenizer, text) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def raw(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def test_round_trip_equals_library(spark, tokenizer):
    docs = documents(spark)
    want = Counter()
    for r in docs.collect():
        ids = ids_of(tokenizer, r.text)
        decoded = tokenizer.decode(ids, skip_special_tokens=False).encode()
        want[(r.doc_id, len(ids), hashlib.sha256(raw(ids)).hexdigest(), hashlib.sha256(decoded).hexdigest())] += 1
    assert Counter(map(tuple, bpe.encode_and_decode(docs, default_tokenizer()).collect())) == want


def test_long_fragments_merge_as_the_library_does(tokenizer):
    pairs, draw = bpe.BytePairs(default_tokenizer()), random.Random(5)
    words = ["".join(draw.choices("aehinorst", k=draw.randint(1, 60))) for _ in range(500)]
    assert pairs.encode_words(words) == [raw(ids_of(tokenizer, w)) for w in words]


def test_letters_that_normalize_to_several_characters(tokenizer):
    encoder, draw = library_encoder(default_tokenizer()), random.Random(9)
    signs = "aeZ9éßñİẛ\u0323\u0958\ufb2aﬁǅÅÅΣςʼnǰ.,;:!?' \n"  # made-up strings of such letters before punctuation
    texts = ["BELEDİYESİ. \u0958. \ufb2a, é. ß!"] + ["".join(draw.choices(signs, k=draw.randint(1, 40))) for _ in range(4000)]
    ids, bounds = encoder.column(pa.array(texts))
    for text, low, high in zip(texts, bounds, bounds[1:]):
        assert ids[low:high].tolist() == ids_of(tokenizer, text), repr(text)


def test_a_sequence_decodes_to_its_documents(spark, tokenizer):
    texts = {i: f"made up text number {i} " + "word " * (i * 50) for i in range(60)}
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string").repartition(4)
    sequences = defaultdict(list)
    for r in packing.pack(docs, default_tokenizer(), with_ids=True).collect():
        assert len(r.ids) == r.length
        sequences[r.sequence_id].append((r.offset, r.doc_id, r.ids))
    for parts in sequences.values():
        tokens = [t for _, _, ids in sorted(parts) for t in ids]
        ends = [i for i, t in enumerate(tokens) if t == 1]
        written = ["".join(map(tokenizer.id_to_token, tokens[a:b])).replace("</w>", "") for a, b in zip([0, *(e + 1 for e in ends)], ends)]
        assert written == [texts[d].replace(" ", "") for _, d, _ in sorted(parts)]


def test_token_files_in_order(spark, tokenizer, tmp_path):
    docs = documents(spark).repartition(5)
    token_files.write_token_files(docs, str(tmp_path / "t"), default_tokenizer())
    got = token_files.read_token_files(spark, str(tmp_path / "t")).orderBy("start").collect()
    assert [r.doc_id for r in got] == sorted((r.doc_id for r in docs.collect()), key=lambda x: -1 if x is None else x)
    texts, start = {r.doc_id: r.text for r in docs.collect()}, 0
    for r in got:
        assert r.ids == ids_of(tokenizer, texts[r.doc_id]) + [2]
        assert (r.start, r.n_tokens) == (start, len(r.ids))
        start += r.n_tokens
    sums = {(r.doc_id, r.ids_crc32) for r in token_files.with_checksum(token_files.read_token_files(spark, str(tmp_path / "t"))).collect()}
    assert sums == {(r.doc_id, zlib.crc32(raw(r.ids))) for r in got}


def test_packing_is_gapless_and_tight(spark, tokenizer):
    docs = documents(spark).repartition(3)
    got = packing.pack(docs, default_tokenizer()).collect()
    texts, sequences = {r.doc_id: r.text for r in docs.collect()}, defaultdict(list)
    for r in got:
        own = [*ids_of(tokenizer, texts[r.doc_id]), 1][r.start : r.start + 4096]
        assert (r.length, r.ids_crc32, r.start) == (len(own), zlib.crc32(raw(own)), r.piece * 4096)
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 4096
    assert len(sequences) == math.ceil(sum(r.length for r in got) / 4096)


def test_best_fit_equals_one_document_at_a_time():
    draw = random.Random(3)
    lengths = sorted((draw.choice([draw.randint(1, 100), draw.randint(1, 20), 37]) for _ in range(5000)), reverse=True)
    gaps: list[int] = []
    for n in lengths:
        fits = [g for g in gaps if g >= n]
        gap = min(fits) if fits else 100
        if fits:
            gaps.remove(gap)
        gaps.append(gap - n)
    steps = packing.best_fit(Counter(lengths), 100)
    used = {first + i for _, low, high, each, first, _ in steps for i in range(-(-(high - low) // each))}
    assert len(used) == len(gaps) and used == set(range(len(gaps)))


def test_empty_table(spark):
    none = documents(spark).limit(0)
    assert packing.pack(none, default_tokenizer()).count() == 0
    assert bpe.encode_and_decode(none, default_tokenizer()).count() == 0
