"""Building blocks of the DuckDB statements that state what reports return.

The statements run over DuckDB views named after the tables.  Rounding is
done in integer arithmetic so that it is exactly half away from zero.
"""

from __future__ import annotations

# Facts: one row per (source_file, line_number).
FACTS = "facts AS (SELECT DISTINCT ON (source_file, line_number) * FROM clean_states)"

# Each aircraft's first-row country.
AIRCRAFT = (
    "aircraft AS (SELECT icao24, "
    "first(origin_country ORDER BY snapshot_ts, source_file, line_number) AS origin_country "
    "FROM facts GROUP BY icao24)"
)


def pct(part: str, whole: str, scale: str = "DECIMAL(5,1)") -> str:
    """``100 * part / whole`` rounded half away from zero (non-negative counts)."""
    return (
        f"CASE WHEN ({whole}) > 0 THEN CAST(((2000 * ({part}) + ({whole})) // (2 * ({whole}))) "
        f"* 0.1 AS {scale}) END"
    )


def mean(col: str, scale: str = "DECIMAL(10,1)") -> str:
    """Mean of the non-null values of a double column, rounded half away from zero."""
    units = f"SUM(CAST(round({col} * 1e10) AS HUGEINT))"
    n = f"COUNT({col})"
    return (
        f"CASE WHEN {n} > 0 THEN CAST(sign({units}) * ((2 * abs({units}) + 1000000000 * {n}) "
        f"// (2000000000 * {n})) * 0.1 AS {scale}) END"
    )


def up(flag: str = "on_ground") -> str:
    """Count of rows whose ground flag is false (null flags count nowhere)."""
    return f"CAST(SUM(CASE WHEN {flag} = false THEN 1 ELSE 0 END) AS BIGINT)"


def down(flag: str = "on_ground") -> str:
    """Count of rows whose ground flag is true."""
    return f"CAST(SUM(CASE WHEN {flag} THEN 1 ELSE 0 END) AS BIGINT)"
