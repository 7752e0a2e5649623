"""Registry jobs against their DuckDB statements."""

from __future__ import annotations

import pytest

from fleetscope.plans import registry as P
from tests.helpers import assert_same_rows, duck, duck_rows, spark_rows

CASES = [
    ("registry_clean", P.registry_clean, P.REGISTRY_CLEAN_SQL),
    ("registry_keying", P.registry_keying, P.REGISTRY_KEYING_SQL),
    ("registry_rejects", P.registry_rejects, P.REGISTRY_REJECTS_SQL),
    ("fleet_mark_resolution", P.fleet_mark_resolution, P.FLEET_MARK_RESOLUTION_SQL),
    ("identifier_pair_audit", P.identifier_pair_audit, P.IDENTIFIER_PAIR_AUDIT_SQL),
    ("registry_match", P.registry_match, P.REGISTRY_MATCH_SQL),
    ("registry_coverage", P.registry_coverage, P.REGISTRY_COVERAGE_SQL),
    ("unmatched_canadian_aircraft", P.unmatched_canadian_aircraft, P.UNMATCHED_CANADIAN_AIRCRAFT_SQL),
    ("registry_enriched_top_aircraft", P.registry_enriched_top_aircraft, P.REGISTRY_ENRICHED_TOP_AIRCRAFT_SQL),
    ("utilization_by_model", P.utilization_by_model, P.UTILIZATION_BY_MODEL_SQL),
    ("registry_refresh", P.registry_refresh, P.REGISTRY_REFRESH_SQL),
    ("registry_changes", P.registry_changes, P.REGISTRY_CHANGES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_registry_matches_statement(spark, data_dir, folder, name, job, sql):
    root = f"{data_dir}/{folder}"
    assert_same_rows(spark_rows(job(spark, root)), duck_rows(duck(root), sql))


def test_refresh_replaces_table(spark, sf, tmp_path):
    from fleetscope.operators import registry as G
    from fleetscope.session import read_table
    from fleetscope.sources.warehouse import replace_table

    keyed = G.registry_table(G.registry_keying(G.registry_clean(read_table(spark, sf, "registry_extract"))))
    table = str(tmp_path / "dim_registry")
    replace_table(keyed.limit(3), table)
    once = sorted(spark_rows(replace_table(keyed, table)))
    twice = sorted(spark_rows(replace_table(keyed, table)))
    assert once == twice
    assert len(once) == keyed.count()


def test_changes_swap_with_the_tables_and_null_equals_null(spark):
    from fleetscope.operators import registry as G

    # Made-up registry rows.
    early = [("a", "M", "x"), ("b", None, None), ("c", None, "x"), ("d", "M", "x"), ("e", None, None)]
    late = [("a", "M", "x"), ("b", None, None), ("c", "", "x"), ("f", None, None), ("d", "m", "x")]
    one, two = (spark.createDataFrame([(a, "m", x, y, "k") for a, x, y in t], G.REGISTRY_SCHEMA) for t in (early, late))
    there = {tuple(r) for r in G.registry_changes(one, two).collect()}
    assert there == {("c", "changed", None, "x", "", "x"), ("d", "changed", "M", "x", "m", "x"), ("e", "removed", None, None, None, None), ("f", "new", None, None, None, None)}
    swap = {"new": "removed", "removed": "new", "changed": "changed"}
    back = {(r[0], swap[r[1]], r[4], r[5], r[2], r[3]) for r in G.registry_changes(two, one).collect()}
    assert back == there


def test_a_failed_refresh_leaves_the_table(spark, sf, tmp_path, monkeypatch):
    from fleetscope.operators import registry as G
    from fleetscope.sources import warehouse as W

    table = str(tmp_path / "registry")
    extract = spark.read.parquet(f"{sf}/registry_extract.parquet")
    P.refresh_and_compare(spark, table, extract)
    before = spark_rows(W.read_version(spark, table, G.REGISTRY_SCHEMA))

    def lost(*_):
        raise OSError

    monkeypatch.setattr(W, "append_table", lost)
    with pytest.raises(OSError):
        P.refresh_and_compare(spark, table, extract.limit(5))
    assert before and spark_rows(W.read_version(spark, table, G.REGISTRY_SCHEMA)) == before
    assert W.read_version(spark, table, G.REGISTRY_SCHEMA, before=1).count() == 0
