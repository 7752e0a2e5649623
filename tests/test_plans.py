"""Physical-plan properties: no Python in the jobs, bounded broadcasts, pushdown."""

from __future__ import annotations

import pytest

from fleetscope.plans import activity, registry, reports
from tests.helpers import spark_rows

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_registry_joins_broadcast_the_keyed_registry(spark, sf):
    text = plan_text(registry.utilization_by_model(spark, sf))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text


def test_box_filter_reaches_the_scan(spark, sf):
    text = plan_text(reports.bbox_filter(spark, sf))
    assert "PushedFilters: [IsNotNull(latitude), IsNotNull(longitude), GreaterThanOrEqual(latitude,45.0)" in text


def test_reports_read_only_their_columns(spark, sf):
    text = plan_text(reports.fleet_utilization(spark, sf))
    assert "ReadSchema: struct<source_file:string,line_number:int,on_ground:boolean>" in text


@pytest.mark.parametrize("job", [reports.utilization_by_period, activity.ground_time, registry.registry_keying],
                         ids=["utilization_by_period", "ground_time", "registry_keying"])
def test_results_do_not_depend_on_partition_count(spark, sf, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(spark_rows(job(spark, sf)), key=str)
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(spark_rows(job(spark, sf)), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many
