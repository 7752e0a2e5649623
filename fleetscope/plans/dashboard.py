"""Whole reporting jobs: the dashboard dataset and the analysis report.

Both compute their facts once (one scan and one deduplication, staged as a
Parquet table in the shared folder) and derive every report from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscope.operators import reports as R
from fleetscope.operators.facts import distinct_facts
from fleetscope.operators.keys import consecutive_index
from fleetscope.plans import reports
from fleetscope.session import materialize, read_table, run_folder

# Columns the dashboard and the analysis report read.
_COLUMNS = [
    "icao24", "origin_country", "snapshot_ts", "callsign", "on_ground", "baro_altitude", "ground_speed",
]


def _long(df: DataFrame, panel: str, position: str, label: str, metric: str, value: str) -> DataFrame:
    """One chart series as (panel, position, label, metric, value) rows."""
    return df.select(
        F.lit(panel).alias("panel"),
        F.col(position).cast("int").alias("position"),
        F.col(label).cast("string").alias("label"),
        F.lit(metric).alias("metric"),
        F.col(value).cast("double").alias("value"),
    )


def _ranked(df: DataFrame, order: list, bounded: bool) -> DataFrame:
    """Number a report's rows 1, 2, ... in its order.

    A ``bounded`` report (a top-k or a per-country table) is numbered with an
    ordinary window; an unbounded one (one row per snapshot) with the
    distributed index, so it never passes through one task.
    """
    if bounded:
        return df.withColumn("position", F.row_number().over(Window.orderBy(*order)))
    return consecutive_index(df, order, "position")


def dashboard_long_table(facts: DataFrame, carriers: DataFrame) -> DataFrame:
    """KPIs and the four chart series as (panel, position, label, metric, value)."""
    volume = R.global_volume(facts)
    utilization = R.fleet_utilization(facts)
    kpis = (
        volume.select(
            F.stack(
                F.lit(3),
                F.lit(1), F.lit("aircraft"), F.col("aircraft").cast("double"),
                F.lit(2), F.lit("observations"), F.col("observations").cast("double"),
                F.lit(3), F.lit("snapshots"), F.col("snapshots").cast("double"),
            ).alias("position", "metric", "value")
        )
        .unionByName(
            utilization.select(
                F.lit(4).alias("position"),
                F.lit("utilization_pct").alias("metric"),
                F.col("utilization_pct").cast("double").alias("value"),
            )
        )
        .select(
            F.lit("kpi").alias("panel"),
            F.col("position").cast("int"),
            F.col("metric").alias("label"),
            "metric",
            "value",
        )
    )
    evolution = _ranked(R.snapshot_evolution(facts), ["snapshot_ts"], bounded=False)
    countries = _ranked(R.top_countries(facts), [F.desc("observations"), "origin_country"], True)
    carrier_rows = _ranked(R.top_carriers(facts, carriers), [F.desc("observations"), "prefix"], True)
    bands = R.altitude_histogram(facts)
    parts = [
        kpis,
        _long(evolution, "evolution", "position", "label", "airborne", "airborne"),
        _long(evolution, "evolution", "position", "label", "on_ground", "on_ground"),
        _long(countries, "countries", "position", "origin_country", "observations", "observations"),
        _long(carrier_rows, "carriers", "position", "carrier", "observations", "observations"),
        _long(bands, "altitudes", "band_order", "band", "observations", "observations"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


_PANELS = ["kpi", "evolution", "countries", "carriers", "altitudes"]


def dashboard_document(long_table: DataFrame) -> DataFrame:
    """The long table as the lines of one JSON document, ``{"rows": [...]}``.

    Rows are numbered in page order with the distributed index; the first
    line opens the document, every later row starts with a comma and a last
    line closes it.  Written in ``line`` order to one file, the lines form a
    single JSON document, streamed row by row rather than gathered into one
    value.
    """
    panel_order = F.array_position(F.array(*[F.lit(p) for p in _PANELS]), F.col("panel"))
    numbered = consecutive_index(
        long_table.withColumn("_panel", panel_order), ["_panel", "position", "metric"], "line"
    )
    row = F.to_json(F.struct("panel", "position", "label", "metric", "value"))
    body = numbered.select(
        "line",
        F.when(F.col("line") == 1, F.concat(F.lit('{"rows": ['), row))
        .otherwise(F.concat(F.lit(","), row))
        .alias("value"),
    )
    rows = numbered.count()
    closing = body.sparkSession.createDataFrame(
        [(rows + 1, "]}" if rows else '{"rows": []}')], "line long, value string"
    )
    return body.unionByName(closing)


def write_document(lines: DataFrame, path: str) -> None:
    """Write document lines in order as one text file."""
    lines.orderBy("line").select("value").coalesce(1).write.mode("overwrite").text(path)


def dashboard_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Build the dashboard dataset, write it as one JSON document, return the rows."""
    facts = materialize(distinct_facts(read_table(spark, root, "clean_states"), _COLUMNS))
    long_table = materialize(dashboard_long_table(facts, read_table(spark, root, "carrier_names")))
    write_document(dashboard_document(long_table), f"{run_folder(spark, 'dashboard')}/data.json")
    return long_table


DASHBOARD_DATASET_SQL = f"""
WITH kpi AS (
  SELECT 'kpi' AS panel, 1 AS position, 'aircraft' AS label, 'aircraft' AS metric,
         CAST(aircraft AS DOUBLE) AS value FROM ({reports.GLOBAL_VOLUME_SQL})
  UNION ALL SELECT 'kpi', 2, 'observations', 'observations', CAST(observations AS DOUBLE)
            FROM ({reports.GLOBAL_VOLUME_SQL})
  UNION ALL SELECT 'kpi', 3, 'snapshots', 'snapshots', CAST(snapshots AS DOUBLE)
            FROM ({reports.GLOBAL_VOLUME_SQL})
  UNION ALL SELECT 'kpi', 4, 'utilization_pct', 'utilization_pct', CAST(utilization_pct AS DOUBLE)
            FROM ({reports.FLEET_UTILIZATION_SQL})),
evo AS (SELECT row_number() OVER (ORDER BY snapshot_ts) AS position, label, airborne, on_ground
        FROM ({reports.SNAPSHOT_EVOLUTION_SQL})),
cty AS (SELECT row_number() OVER (ORDER BY observations DESC, origin_country) AS position,
               origin_country, observations FROM ({reports.TOP_COUNTRIES_SQL})),
car AS (SELECT row_number() OVER (ORDER BY observations DESC, prefix) AS position, carrier, observations
        FROM ({reports.TOP_CARRIERS_SQL})),
alt AS (SELECT band_order, band, observations FROM ({reports.ALTITUDE_HISTOGRAM_SQL}))
SELECT panel, CAST(position AS INTEGER) AS position, label, metric, value FROM kpi
UNION ALL SELECT 'evolution', CAST(position AS INTEGER), label, 'airborne', CAST(airborne AS DOUBLE) FROM evo
UNION ALL SELECT 'evolution', CAST(position AS INTEGER), label, 'on_ground', CAST(on_ground AS DOUBLE) FROM evo
UNION ALL SELECT 'countries', CAST(position AS INTEGER), origin_country, 'observations', CAST(observations AS DOUBLE) FROM cty
UNION ALL SELECT 'carriers', CAST(position AS INTEGER), carrier, 'observations', CAST(observations AS DOUBLE) FROM car
UNION ALL SELECT 'altitudes', band_order, band, 'observations', CAST(observations AS DOUBLE) FROM alt
"""


def analysis_report(spark: SparkSession, root: str) -> DataFrame:
    """The five warehouse reports run together over one set of facts.

    Rows are (report, position, row): ``row`` is the report row as JSON and
    ``position`` its place in the report's order.
    """
    facts = materialize(distinct_facts(read_table(spark, root, "clean_states"), _COLUMNS))
    reports = [
        ("global_volume", R.global_volume(facts), [F.lit(1)], True),
        ("top_aircraft", R.top_aircraft(facts), [F.desc("observations"), "icao24"], True),
        ("utilization_by_country", R.country_utilization(facts), [F.desc("observations"), "origin_country"], True),
        ("snapshot_evolution", R.snapshot_evolution(facts), ["snapshot_ts"], False),
        ("carrier_prefix_stats", R.carrier_prefix_stats(facts), [F.desc("observations"), "prefix"], True),
    ]
    out = None
    for name, df, order, bounded in reports:
        with_row = df.select(F.to_json(F.struct(*df.columns)).alias("row"), *df.columns)
        ranked = _ranked(with_row, order, bounded)
        part = ranked.select(F.lit(name).alias("report"), F.col("position").cast("int"), "row")
        out = part if out is None else out.unionByName(part)
    return out
