"""The toxicity field against sums over all labelings, and its accuracy on documents held out."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetscope.llm import toxicity as T
from tests.llm.rows import TEXTS, documents

MEAN = ["blarg", "snorfle", "quibbly"]  # made-up insults


def made_up(many, seed):
    """Texts of invented words; a third hold one to three insults, and ``toxic`` says which."""
    draw = random.Random(seed)
    texts, toxic = [], []
    for i in range(many):
        words = ["".join(draw.choices(["ta", "ne", "sol", "mi", "é"], k=draw.randint(1, 4))) for _ in range(draw.randint(5, 60))]
        if i % 3 == 0:
            for _ in range(draw.randint(1, 3)):
                words.insert(draw.randrange(len(words)), draw.choice(MEAN) + draw.choice(["", "s", "ing"]))
        texts.append(" ".join(words))
        toxic.append(int(i % 3 == 0))
    return texts, np.array(toxic)


@pytest.fixture(scope="module")
def model():
    texts, toxic = made_up(1500, 1)
    return T.fit(pa.array(texts), toxic)


def test_marginals_equal_sums_over_all_labelings():
    draw = np.random.default_rng(2)
    signals, steps = draw.normal(0, 2, 9), draw.normal(0, 1, 3)
    first = np.isin(np.arange(9), [0, 1, 5])
    up, down, stay = steps
    forward, backward = T.messages(signals, first, steps)
    total, toxic = 0.0, np.zeros(9)
    for labels in itertools.product((0, 1), repeat=9):
        odds = signals @ np.array(labels)
        for i in range(9):
            before = 0 if first[i] else labels[i - 1]
            odds += {(0, 1): up, (1, 0): down, (1, 1): stay, (0, 0): 0}[before, labels[i]]
        total += np.exp(odds)
        toxic += np.exp(odds) * np.array(labels)
    assert np.allclose(1 / (1 + np.exp(-(forward + backward))), toxic / total, atol=1e-5)


def test_words_and_their_places():
    texts = [*TEXTS, "a“b” c", "¡Día! É-x", "end"]
    words = T.words_of(pa.array(["skipped", *texts]).slice(1))
    sign = re.compile("[\x00-\x7f\x80-\xbf -ⁿ]")
    for i, text in enumerate(texts):
        own = slice(words.bounds[i], words.bounds[i + 1])
        inside = [not sign.match(c) or c.isascii() and c.isalnum() for c in text or ""]
        want = [[j for j, _ in g] for k, g in itertools.groupby(enumerate(inside), lambda x: x[1]) if k]
        assert [*zip(words.starts[own], words.ends[own])] == [(w[0], w[-1] + 1) for w in want]


def test_held_out_accuracy_and_spans(spark, model):
    texts, toxic = made_up(900, 2)
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(texts)], "doc_id long, text string, score double").repartition(3)
    got = {r.doc_id: r for r in T.toxic_spans(docs, model).collect()}
    assert np.mean([(got[i].score >= T.TOXIC) == t for i, t in enumerate(toxic)]) > 0.97
    found = [texts[i][a:b] for i, r in got.items() for a, b in r.spans]
    assert found and np.mean([any(m in x for m in MEAN) for x in found]) > 0.97


def test_odd_rows(spark, model):
    docs = documents(spark)
    got = T.toxic_spans(docs, model).collect()
    assert len(got) == docs.count() and all(0 <= r.score < 0.5 and not r.spans for r in got)
    assert T.toxic_spans(docs.limit(0), model).count() == 0
    assert {r.score for r in T.toxic_spans(docs, None).collect()} == {0.0}


def test_training_uses_only_given_labels(spark):
    texts, toxic = made_up(300, 3)
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic)] + [(None, 1), (5, None), (9999, 1)], "doc_id long, toxic int")
    assert T.train(docs, labels) is not None
    assert T.train(docs, labels.where("toxic = 0")) is None and T.train(docs, labels.limit(0)) is None
    assert 30 < labels.where(T.held_out(F.col("doc_id"))).count() < 90
