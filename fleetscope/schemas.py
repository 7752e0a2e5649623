"""Names, types and fixed values of the fleet data model."""

from __future__ import annotations

# The seventeen positional fields of a state vector, in feed order, with the
# Spark type each decodes to.
STATE_FIELDS = [
    ("icao24", "string"),
    ("callsign", "string"),
    ("origin_country", "string"),
    ("last_position", "bigint"),
    ("last_contact", "bigint"),
    ("longitude", "double"),
    ("latitude", "double"),
    ("baro_altitude", "double"),
    ("on_ground", "boolean"),
    ("ground_speed", "double"),
    ("heading", "double"),
    ("vertical_rate", "double"),
    ("sensors", "array<int>"),
    ("geo_altitude", "double"),
    ("squawk", "string"),
    ("spi", "boolean"),
    ("position_source", "int"),
]

# Fields the cleaning step drops.
DROPPED_FIELDS = ("sensors", "squawk", "spi")

# The fifteen clean snapshot columns, in file order, and their header names in
# the clean CSV export.
CLEAN_COLUMNS = [
    ("icao24", "string", "icao24"),
    ("callsign", "string", "indicatif"),
    ("origin_country", "string", "pays_origine"),
    ("last_position", "bigint", "derniere_position"),
    ("last_contact", "bigint", "dernier_contact"),
    ("longitude", "double", "longitude"),
    ("latitude", "double", "latitude"),
    ("baro_altitude", "double", "altitude_barometrique"),
    ("on_ground", "boolean", "au_sol"),
    ("ground_speed", "double", "vitesse_sol"),
    ("heading", "double", "cap"),
    ("vertical_rate", "double", "vitesse_verticale"),
    ("geo_altitude", "double", "altitude_geometrique"),
    ("position_source", "int", "source_position"),
    ("snapshot_ts", "timestamp", "horodatage"),
]
CLEAN_NAMES = [name for name, _, _ in CLEAN_COLUMNS]

# Envelope of one landed poll file: snapshot epoch seconds and its vectors,
# every vector element kept as text.
ENVELOPE_SCHEMA = "time bigint, states array<array<string>>"

# Default collection box (degrees, inclusive): the Quebec area.
DEFAULT_BOX = {"lat_min": 45.0, "lat_max": 62.0, "lon_min": -80.0, "lon_max": -57.0}

# Altitude bands of the dashboard histogram: (order, label, lower, upper] metres.
ALTITUDE_BANDS = [
    (1, "0-1k", 0.0, 1000.0),
    (2, "1-3k", 1000.0, 3000.0),
    (3, "3-6k", 3000.0, 6000.0),
    (4, "6-9k", 6000.0, 9000.0),
    (5, "9-12k", 9000.0, 12000.0),
    (6, "12k+", 12000.0, 20000.0),
]

# Warehouse column limits, as declared by the star schema's DDL.
DIM_AIRCRAFT_LIMITS = {"icao24": 10, "origin_country": 100}
FACT_LIMITS = {"callsign": 20}
REGISTRY_LIMITS = {"mark": 10, "manufacturer": 60, "model": 80, "category": 60}

# The fields of a registry file line, in order.
REGISTRY_FIELDS = [
    "mark",
    "registration_status",
    "serial_number",
    "manufacturer",
    "model",
    "engine_count",
    "seat_count",
    "max_weight_kg",
    "owner_name",
    "base_city",
    "category",
]
