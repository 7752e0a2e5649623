"""Near-equal vectors against a comparison of all pairs."""

from __future__ import annotations

import numpy as np

from fleetscope.llm import near_vectors
from fleetscope.llm.components import components


def brute(rows):
    good = [(i, label, np.array(v, float)) for i, label, v in rows if i is not None and label is not None and v and None not in v and np.isfinite(np.array(v, float)).all() and any(v)]
    links = {i: set() for i, *_ in rows if i is not None}
    for a, (i, label, v) in enumerate(good):
        for j, other, w in good[a + 1 :]:
            if label == other and len(v) == len(w) and v @ w / np.sqrt((v @ v) * (w @ w)) >= 0.98:
                links[i].add(j)
                links[j].add(i)
    out = set()
    for i in links:
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        out.add((i, len(links[i]), min(seen), min(seen) == i))
    return out


def test_all_links_are_found(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK", 64)  # several blocks for the hot group
    draw = np.random.default_rng(7)
    rows = []
    for i in range(700):  # made-up vectors: a hot group of near copies, chains, and single ones
        if i % 7 < 3:
            v = np.ones(24) + draw.normal(0, 0.12, 24)
        elif i % 7 == 3 and i > 10:
            v = np.array(rows[-5][2]) * 3 + draw.normal(0, 0.1, 24)
        else:
            v = draw.normal(0, 1, 24)
        rows.append((i, i % 2, [float(x) for x in v]))
    rows += [(800, 1, None), (801, 1, []), (802, 1, [0.0] * 24), (803, 1, [float("nan")] * 24), (804, None, rows[0][2]), (805, 1, [None, 1.0]), (806, 1, [1e-200, 1e-200]), (807, 1, [2.0, 2.0])]
    vectors = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, embedding array<double>, list string")
    got = near_vectors.near_duplicates(vectors).collect()
    assert len(got) == len(rows)
    want = {x for x in brute(rows) if x[0] < 806} | {(806, 1, 806, True), (807, 1, 806, False)}
    assert {tuple(r) for r in got} == want


def test_rescaled_copies_are_all_linked(spark):
    draw = np.random.default_rng(7)
    one = draw.normal(0, 1, 64)
    # Made-up vectors: a third are one vector at different lengths, which gives many nearly equal centroids.
    rows = [(i, 0, [float(x) for x in (draw.normal(0, 1, 64) if i % 3 else one * draw.uniform(0.1, 10))]) for i in range(3000)]
    vectors = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>")
    got = {r.vec_id: r.n_links for r in near_vectors.near_duplicates(vectors).collect()}
    assert got == {i: 0 if i % 3 else 999 for i in range(3000)}


def test_a_vector_is_sent_once_for_each_block(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK", 500)
    units = np.random.default_rng(7).normal(0, 1, (2000, 16))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    vectors = spark.createDataFrame([(i, "a", u.tolist()) for i, u in enumerate(units)], "vec_id long, label string, embedding array<double>")
    sent = [near_vectors.in_blocks(near_vectors.place(vectors, near_vectors.fit(units.astype(np.float32), lists))).count() for lists in (10, 200)]
    assert sent == [4 * 2000] * 2  # however many lists there are


def test_empty_and_unusable(spark):
    none = spark.createDataFrame([(1, 1, None), (None, 1, [1.0])], "vec_id long, label int, embedding array<float>")
    assert {tuple(r) for r in near_vectors.near_duplicates(none).collect()} == {(1, 0, 1, True), (None, 0, None, None)}
    assert near_vectors.near_duplicates(none.limit(0)).count() == 0


def test_components_of_paths(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, 90), (95, 100), (7, 7)]
    got = {tuple(r) for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {(i, 0) for i in range(41)} | {(90, 90), (95, 90), (100, 90)}
