"""Near-equal texts against a comparison of all shingle sets."""

from __future__ import annotations

import re

import numpy as np

from fleetscope.llm import near_texts
from tests.llm.rows import documents


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m.group().lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def brute(rows):
    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(i for i in sets if sets[i])
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            if min(len(sets[a]), len(sets[b])) >= 0.85 * max(len(sets[a]), len(sets[b])):
                common = len(sets[a] & sets[b])
                if 100 * common >= 85 * (len(sets[a]) + len(sets[b]) - common):
                    low, high = sorted((top(a), top(b)))
                    group[high] = low
    return {(i, len(sets[i]), top(i), top(i) == i) for i in sets}


def test_documents_match_all_pairs(spark, sf):
    docs = spark.read.parquet(f"{sf}/documents.parquet").select("doc_id", "text")
    got = near_texts.near_duplicates(docs).collect()
    assert len(got) == docs.count()
    assert {tuple(r) for r in got} == brute([tuple(r) for r in docs.collect()])


def test_chains_and_hot_groups(spark, monkeypatch):
    monkeypatch.setattr(near_texts, "PIVOTS", 2)
    draw, words = np.random.default_rng(2), [f"w{i}" for i in range(5000)]
    rows, text = [], list(draw.choice(words, 150))
    for i in range(300):  # made-up texts: a chain of small edits, in no order of ids
        text[draw.integers(150)] = str(draw.choice(words))
        rows.append(((i * 37) % 300, " ".join(text)))
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, content string")
    assert {tuple(r) for r in near_texts.near_duplicates(docs).collect()} == brute(rows)
    assert near_texts.without_near_duplicates(docs).columns == docs.columns


def test_odd_rows(spark):
    docs = documents(spark)
    got = sorted(map(tuple, near_texts.near_duplicates(docs).collect()), key=str)
    assert (None, 1, None, True) in got and (0, 0, 0, True) in got and (12, 1, 11, False) in got
    assert len(got) == docs.count()
    assert near_texts.near_duplicates(docs.limit(0)).count() == 0


def test_registers_agree_as_often_as_sets_do():
    draw = np.random.default_rng(1)
    same, estimates = [], []
    for _ in range(60):
        pool = draw.integers(0, 2**63, 1200).astype(np.uint64)
        a, b, both = near_texts.registers([pool[:1000], pool[200:], pool])
        same.append((a == b).mean())
        estimates.append(near_texts.similarity(a[None], b[None], np.array([1000.0]), np.array([1000.0]))[0])
        assert (np.maximum(a, b) == both).all()
    assert abs(np.mean(same) - 2 / 3) < 0.03 and abs(np.mean(estimates) - 2 / 3) < 0.03
