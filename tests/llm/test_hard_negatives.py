"""Hard negatives against a comparison of each anchor with every vector."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from fleetscope.llm import hard_negatives as H

SCHEMA = "vec_id long, label int, embedding array<double>, score string, r int"


def brute(rows):
    good = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows if i is not None and label is not None and v and None not in v and all(map(math.isfinite, v))]
    out = set()
    for i, label, v in good:
        if i % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, other, w in good if len(w) == len(v))
        for p, j, _ in [x for x in scored if x[2] == label and x[1] != i][:5]:
            fits = [x for x in scored if x[2] != label and 80 * -p <= 100 * -x[0] <= 100 * -p]
            out |= {(i, j, k + 1, n, -p, -s) for k, (s, n, _) in enumerate(fits[:5])}
    return out


def table(spark, rows):
    return spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(4)


@pytest.mark.parametrize("size", [1, 300000])  # the larger components need whole numbers beyond double precision
def test_equals_brute_force(spark, monkeypatch, size):
    monkeypatch.setattr(H, "ROWS", 100)
    monkeypatch.setattr(H, "ANCHORS", 10)
    draw = random.Random(3)
    centres = [[draw.gauss(0, 1) for _ in range(20)] for _ in range(4)]
    rows = []
    for i in range(900):  # made-up vectors around a few centres; a third share a label, some repeat exactly
        v = rows[-7][2] if i % 9 == 8 else [size * (x + draw.gauss(0, 0.4)) for x in draw.choice(centres)]
        rows.append((i, 0 if i % 3 == 0 else i % 5, v))
    rows += [(1000, None, rows[0][2]), (1010, 1, None), (1020, 1, []), (1030, 1, [float("nan")] * 20), (1040, 1, [None] * 20), (1050, 1, [0.0] * 20), (1060, 1, [1.0, 2.0]), (1070, 1, [1.0, 2.5]), (1071, 2, [1.0, 2.3]), (None, 1, rows[1][2])]
    got = [tuple(r) for r in H.hard_negatives(table(spark, rows), F.col("vec_id") % 10 == 0).collect()]
    want = brute(rows)
    assert len(got) == len(want) > 500 and set(got) == want


def test_repeated_rows_and_empty_table(spark):
    rows = [(10, 1, [1.0, 0.0]), (10, 1, [1.0, 0.0]), (11, 1, [0.9, 0.0]), (12, 2, [0.8, 0.0])]
    got = [tuple(r) for r in H.hard_negatives(table(spark, rows), F.col("vec_id") == 10).collect()]
    assert got == [(10, 11, 1, 12, 58880, 52224)]
    assert H.hard_negatives(table(spark, rows).limit(0), F.col("vec_id") == 10).count() == 0
