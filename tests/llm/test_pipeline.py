"""The corpus pipeline as a whole."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_shrink(spark, sf, tmp_path):
    docs = before = spark.read.parquet(f"{sf}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf)
        docs.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        if name != "packing":
            assert docs.columns == before.columns
    packed = docs.select("doc_id").distinct().count()
    assert packed == spark.read.parquet(str(tmp_path / "personal_data")).count()
    labels = spark.read.parquet(f"{sf}/labels.parquet")
    kept = spark.read.parquet(str(tmp_path / "quality_rules")).join(labels, "doc_id")
    assert kept.where("quality = 0").count() <= 0.02 * labels.where("quality = 0").count()


def test_near_copies_from_80_percent_on_are_dropped(spark):
    words = [f"w{i}" for i in range(104)]  # made-up texts of 100 shingles
    rows = [(i, " ".join(words[: 104 - n] + [f"x{i}{k}" for k in range(n)])) for i, n in enumerate([0, 10, 14])]  # 82 % and 75 % like the first
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.keep_one_of_each(spark, docs, "").collect()} == {0, 2}
