"""Declared schemas and keys of the factory tables.

Three feeds arrive from plants: line telemetry (production), a maintenance log and an
operator roster. Each has a CSV landing form (the columns plants send, in this order) and a
stored table form that adds the arrival or export time used to pick the latest version of
a record. The fact table is the published date x factory x line x shift roll-up.

Schemas are always declared, never inferred: CSV scans bind fields by position, so column
order here is part of the file layout agreed with the plants.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _I, _L, _D, _TS, _DT, _B = (
    T.StringType(),
    T.IntegerType(),
    T.LongType(),
    T.DoubleType(),
    T.TimestampType(),
    T.DateType(),
    T.BooleanType(),
)


def _struct(pairs: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in pairs])


# Production readings as plants send them: 26 columns.
PRODUCTION_CSV = _struct(
    [
        ("timestamp", _TS),
        ("factory_id", _S),
        ("line_id", _S),
        ("shift", _S),
        ("product_id", _S),
        ("order_id", _S),
        ("planned_qty", _I),
        ("produced_qty", _I),
        ("scrap_qty", _I),
        ("defects_count", _I),
        ("defect_type", _S),
        ("cycle_time_s", _D),
        ("oee", _D),
        ("availability", _D),
        ("performance", _D),
        ("quality", _D),
        ("machine_state", _S),
        ("downtime_reason", _S),
        ("maintenance_type", _S),
        ("maintenance_due_date", _DT),
        ("vibration_mm_s", _D),
        ("temperature_c", _D),
        ("pressure_bar", _D),
        ("energy_kwh", _D),
        ("operator_id", _S),
        ("workorder_status", _S),
    ]
)

# Maintenance events as the maintenance system exports them: 13 columns.
MAINTENANCE_CSV = _struct(
    [
        ("event_id", _S),
        ("factory_id", _S),
        ("line_id", _S),
        ("maintenance_type", _S),
        ("reason", _S),
        ("start_time", _TS),
        ("end_time", _TS),
        ("downtime_min", _I),
        ("technician_id", _S),
        ("parts_used", _S),
        ("cost_eur", _D),
        ("outcome", _S),
        ("next_due_date", _DT),
    ]
)

# Operator roster records: 12 columns.
OPERATORS_CSV = _struct(
    [
        ("operator_id", _S),
        ("name", _S),
        ("factory_id", _S),
        ("primary_line", _S),
        ("primary_shift", _S),
        ("skill_level", _S),
        ("certifications", _S),
        ("team", _S),
        ("hire_date", _DT),
        ("overtime_eligible", _B),
        ("hourly_rate_eur", _D),
        ("reliability_score", _D),
    ]
)

# Stored tables: the CSV columns plus the version columns.
LINE_READINGS = T.StructType(
    [T.StructField("reading_seq", _L, True)]
    + PRODUCTION_CSV.fields
    + [T.StructField("received_at", _TS, True)]
)
MAINTENANCE_LOG = T.StructType(MAINTENANCE_CSV.fields + [T.StructField("updated_at", _TS, True)])
OPERATOR_ROSTER = T.StructType(OPERATORS_CSV.fields + [T.StructField("updated_at", _TS, True)])

# The published shift fact table, in output order.
FACT = _struct(
    [
        ("date", _DT),
        ("factory_id", _S),
        ("line_id", _S),
        ("shift", _S),
        ("total_produced", _L),
        ("total_scrap", _L),
        ("total_defects", _L),
        ("avg_oee", _D),
        ("avg_oee_calculated", _D),
        ("min_oee", _D),
        ("max_oee", _D),
        ("avg_temperature_c", _D),
        ("avg_vibration_mm_s", _D),
        ("avg_pressure_bar", _D),
        ("total_downtime_min", _L),
        ("maintenance_events", _L),
        ("total_maintenance_cost_eur", _D),
        ("scrap_rate", _D),
        ("efficiency_score", _D),
    ]
)

FACT_COLUMNS = FACT.fieldNames()

# Keys.
READING_KEY = ["timestamp", "factory_id", "line_id"]
EVENT_KEY = ["event_id"]
OPERATOR_KEY = ["operator_id"]
SHIFT_GRAIN = ["date", "factory_id", "line_id", "shift"]
LINE_DAY = ["date", "factory_id", "line_id"]
LINE = ["factory_id", "line_id"]

# Version order of each stored table: the latest record wins, later columns break ties.
READING_VERSION = ["received_at", "reading_seq"]
EVENT_VERSION = ["updated_at"]
OPERATOR_VERSION = ["updated_at"]

QUANTITY_COLUMNS = ["planned_qty", "produced_qty", "scrap_qty", "defects_count"]
SENSOR_COLUMNS = ["temperature_c", "vibration_mm_s"]

# Landing feeds: name -> (CSV schema, key columns that must be present).
FEEDS = {
    "production": (PRODUCTION_CSV, READING_KEY),
    "maintenance": (MAINTENANCE_CSV, EVENT_KEY),
    "operators": (OPERATORS_CSV, OPERATOR_KEY),
}

# Stored table name -> schema.
TABLES = {
    "line_readings": LINE_READINGS,
    "maintenance_log": MAINTENANCE_LOG,
    "operator_roster": OPERATOR_ROSTER,
}
