"""Registry jobs: keying the civil registry and matching observed aircraft.

Each job reads its tables from ``root``.  The DuckDB statements beside the
jobs state the same results and are used by the tests.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from fleetscope.operators import registry as G
from fleetscope.operators import reports as R
from fleetscope.operators.facts import distinct_facts
from fleetscope.plans.oracle import AIRCRAFT, FACTS, pct, up
from fleetscope.session import read_table, run_folder
from fleetscope.sources import warehouse as W

log = logging.getLogger(__name__)


def _cleaned(spark: SparkSession, root: str) -> DataFrame:
    return G.registry_clean(read_table(spark, root, "registry_extract"))


def _keyed(spark: SparkSession, root: str) -> DataFrame:
    return G.registry_keying(_cleaned(spark, root))


def _clean_states(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "clean_states")


# DuckDB pieces: Unicode-space strip, and the mark rule of the keying.
_SPACE = r"[\t\n\x0B\f\r\x{85}\pZ]"


def _strip(col: str) -> str:
    return f"nullif(regexp_replace({col}, '^{_SPACE}+|{_SPACE}+$', '', 'g'), '')"


def _four(col: str) -> str:
    u = f"upper({col})"
    return (
        f"CASE WHEN starts_with({u}, 'C') THEN regexp_replace(replace({u}, '-', ''), '^C', '') "
        f"ELSE {u} END"
    )


def _address(four: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({four}, '[FG][A-Z]{{3}}') THEN printf('%06x', 12582913 "
        f"+ CASE WHEN {four}[1] = 'G' THEN 17576 ELSE 0 END + (ascii({four}[2]) - 65) * 676 "
        f"+ (ascii({four}[3]) - 65) * 26 + (ascii({four}[4]) - 65)) END"
    )


def _mark_of(col: str) -> str:
    off = (
        f"(CASE WHEN regexp_full_match({col}, '[0-9A-Fa-f]{{6}}') "
        f"THEN CAST('0x' || {col} AS BIGINT) - 12582913 END)"
    )
    return (
        f"CASE WHEN {off} >= 0 AND {off} < 35152 THEN "
        f"(CASE WHEN {off} < 17576 THEN 'F' ELSE 'G' END) || chr(CAST(65 + ({off} % 17576) // 676 AS INTEGER)) "
        f"|| chr(CAST(65 + (({off} % 17576) // 26) % 26 AS INTEGER)) || chr(CAST(65 + {off} % 26 AS INTEGER)) END"
    )


_KEYED = f"""
cleaned AS (SELECT line_no, {_strip("mark")} AS mark, {_strip("manufacturer")} AS manufacturer,
                   {_strip("model")} AS model, {_strip("category")} AS category
            FROM registry_extract),
normal AS (SELECT *, {_four("mark")} AS four FROM cleaned),
addressed AS (SELECT line_no, mark, manufacturer, model, category, {_address("four")} AS icao24
              FROM normal),
keyed AS (SELECT DISTINCT ON (icao24) icao24, line_no, mark, manufacturer, model, category
          FROM addressed WHERE icao24 IS NOT NULL ORDER BY icao24, line_no)
"""


# The keyed registry as DuckDB common table expressions (for other statements).
KEYED_REGISTRY_SQL_CTE = _KEYED
OWNERS_SQL_CTE = f"owners AS (SELECT icao24, {_strip('owner_name')} AS owner_name FROM keyed JOIN registry_extract USING (line_no))"


def registry_clean(spark: SparkSession, root: str) -> DataFrame:
    """Registry lines with the four kept fields stripped."""
    return _cleaned(spark, root)


REGISTRY_CLEAN_SQL = f"WITH {_KEYED} SELECT * FROM cleaned"


def registry_keying(spark: SparkSession, root: str) -> DataFrame:
    """One registry row per computed transponder address."""
    return _keyed(spark, root)


REGISTRY_KEYING_SQL = f"WITH {_KEYED} SELECT * FROM keyed"


def registry_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Registry lines dropped by the keying, with the reason."""
    return G.registry_rejects(_cleaned(spark, root))


REGISTRY_REJECTS_SQL = f"""
WITH {_KEYED}
SELECT line_no, mark, icao24, 'no_address' AS reason FROM addressed WHERE icao24 IS NULL
UNION ALL
SELECT a.line_no, a.mark, a.icao24, 'duplicate_address' AS reason
FROM addressed a JOIN keyed k USING (icao24) WHERE a.line_no <> k.line_no
"""


def fleet_mark_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Canadian mark of every observed address, null outside the block."""
    return G.fleet_mark_resolution(_clean_states(spark, root))


FLEET_MARK_RESOLUTION_SQL = f"""
SELECT icao24, {_mark_of("icao24")} AS mark FROM (SELECT DISTINCT icao24 FROM clean_states)
"""


def identifier_pair_audit(spark: SparkSession, root: str) -> DataFrame:
    """Address and mark pairs checked in both directions."""
    return G.identifier_pair_audit(read_table(spark, root, "mark_pairs"))


IDENTIFIER_PAIR_AUDIT_SQL = f"""
WITH n AS (SELECT icao24, mark, {_mark_of("icao24")} AS decoded_mark,
                  {_four(_strip("mark"))} AS four FROM mark_pairs),
e AS (SELECT *, CASE WHEN regexp_full_match(four, '[FG][A-Z]{{3}}') THEN four END AS valid4,
             {_address("four")} AS encoded_icao24 FROM n)
SELECT icao24, mark, decoded_mark, encoded_icao24,
       CASE WHEN decoded_mark IS NOT NULL AND decoded_mark = valid4
             AND encoded_icao24 IS NOT NULL AND encoded_icao24 = lower(icao24)
            THEN 'OK' ELSE 'ECART' END AS status
FROM e
"""


def registry_match(spark: SparkSession, root: str) -> DataFrame:
    """Observed aircraft found in the registry."""
    return G.registry_match(_clean_states(spark, root), _keyed(spark, root))


REGISTRY_MATCH_SQL = f"""
WITH {_KEYED}
SELECT k.icao24, k.mark, k.manufacturer, k.model
FROM (SELECT DISTINCT icao24 FROM clean_states) o JOIN keyed k USING (icao24)
"""


def registry_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Registry size, matched aircraft and Canadian aircraft."""
    return G.registry_coverage(_clean_states(spark, root), _keyed(spark, root))


REGISTRY_COVERAGE_SQL = f"""
WITH {FACTS}, {AIRCRAFT}, {_KEYED}
SELECT (SELECT CAST(COUNT(*) AS BIGINT) FROM keyed) AS registry_rows,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM aircraft a JOIN keyed k USING (icao24)) AS matched,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM aircraft WHERE origin_country = 'Canada') AS canadian
"""


def unmatched_canadian_aircraft(spark: SparkSession, root: str) -> DataFrame:
    """Canadian aircraft missing from the registry."""
    facts = distinct_facts(_clean_states(spark, root), ["icao24", "origin_country", "snapshot_ts"])
    return G.unmatched_canadian_aircraft(facts, _keyed(spark, root))


UNMATCHED_CANADIAN_AIRCRAFT_SQL = f"""
WITH {FACTS}, {AIRCRAFT}, {_KEYED},
obs AS (SELECT icao24, CAST(COUNT(*) AS BIGINT) AS observations FROM facts GROUP BY icao24)
SELECT a.icao24, ({_mark_of("a.icao24")}) IS NOT NULL AS in_block, o.observations
FROM aircraft a JOIN obs o USING (icao24)
WHERE a.origin_country = 'Canada' AND a.icao24 NOT IN (SELECT icao24 FROM keyed)
"""


def registry_enriched_top_aircraft(spark: SparkSession, root: str) -> DataFrame:
    """The ten most observed aircraft with their registry details."""
    facts = distinct_facts(
        _clean_states(spark, root),
        ["icao24", "origin_country", "snapshot_ts", "on_ground", "baro_altitude"],
    )
    top = R.top_aircraft(facts).select("icao24", "origin_country", "observations")
    return (
        G.enrich_with_registry(top, _keyed(spark, root))
        .select("icao24", "origin_country", "observations", "mark", "manufacturer", "model")
        .orderBy("observations", "icao24", ascending=[False, True])
    )


REGISTRY_ENRICHED_TOP_AIRCRAFT_SQL = f"""
WITH {FACTS}, {AIRCRAFT}, {_KEYED},
top AS (SELECT f.icao24, a.origin_country, CAST(COUNT(*) AS BIGINT) AS observations
        FROM facts f JOIN aircraft a USING (icao24) GROUP BY f.icao24, a.origin_country
        ORDER BY observations DESC, f.icao24 LIMIT 10)
SELECT t.icao24, t.origin_country, t.observations, k.mark, k.manufacturer, k.model
FROM top t LEFT JOIN keyed k USING (icao24) ORDER BY t.observations DESC, t.icao24
"""


def utilization_by_model(spark: SparkSession, root: str) -> DataFrame:
    """Airborne share per registered manufacturer and model."""
    facts = distinct_facts(
        _clean_states(spark, root), ["icao24", "origin_country", "snapshot_ts", "on_ground"]
    )
    return G.utilization_by_model(facts, _keyed(spark, root))


UTILIZATION_BY_MODEL_SQL = f"""
WITH {FACTS}, {_KEYED},
per AS (SELECT k.manufacturer, k.model, CAST(COUNT(*) AS BIGINT) AS observations,
               CAST(COUNT(DISTINCT f.icao24) AS BIGINT) AS aircraft, {up("f.on_ground")} AS airborne
        FROM facts f LEFT JOIN keyed k USING (icao24) GROUP BY k.manufacturer, k.model)
SELECT manufacturer, model, observations, aircraft, airborne,
       {pct("airborne", "observations")} AS utilization_pct FROM per
"""


def registry_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Replace a registry table with the keyed registry and read it back.

    The table lives in a fresh folder of this run; after loading, the job
    reports registry size, matches and Canadian aircraft.
    """
    table = f"{run_folder(spark, 'registry')}/dim_registry"
    loaded = W.replace_table(G.registry_table(_keyed(spark, root)), table)
    coverage = G.registry_coverage(_clean_states(spark, root), loaded).first()
    log.info("registry loaded: %s", coverage.asDict() if coverage else None)
    return loaded


REGISTRY_REFRESH_SQL = f"WITH {_KEYED} SELECT icao24, mark, manufacturer, model, category FROM keyed"


def refresh_and_compare(spark: SparkSession, table: str, extract: DataFrame) -> DataFrame:
    """Publish a registry refresh in the versioned ``table``; return what differs from the one before."""
    earlier = W.read_version(spark, table, G.REGISTRY_SCHEMA)
    W.publish_version(G.registry_table(G.registry_keying(G.registry_clean(extract))), table)
    return G.registry_changes(earlier, W.read_version(spark, table, G.REGISTRY_SCHEMA))


def registry_changes(spark: SparkSession, root: str) -> DataFrame:
    """Aircraft added, removed or changed between two refreshes of the registry table."""
    table = f"{run_folder(spark, 'registry')}/dim_registry"
    refresh_and_compare(spark, table, read_table(spark, root, "registry_extract"))
    return refresh_and_compare(spark, table, read_table(spark, root, "registry_next"))


# The keyed registry of the later edition, as ``later``.
LATER_REGISTRY_SQL_CTE = f'later AS (WITH {_KEYED.replace("registry_extract", "registry_next")} SELECT * FROM keyed)'

REGISTRY_CHANGES_SQL = f"""
WITH {_KEYED}, {LATER_REGISTRY_SQL_CTE}
SELECT icao24, CASE WHEN a.line_no IS NULL THEN 'new' WHEN b.line_no IS NULL THEN 'removed' ELSE 'changed' END AS change,
       a.manufacturer AS old_manufacturer, a.model AS old_model, b.manufacturer AS new_manufacturer, b.model AS new_model
FROM keyed a FULL JOIN later b USING (icao24)
WHERE a.line_no IS NULL OR b.line_no IS NULL OR a.manufacturer IS DISTINCT FROM b.manufacturer OR a.model IS DISTINCT FROM b.model
"""
