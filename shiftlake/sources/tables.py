"""Readers of the stored factory tables (one Parquet dataset per table in a folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftlake import schemas


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its declared schema when it has one.

    Declaring the schema skips footer inference and fixes column types; Parquet still prunes
    columns and pushes filters into the scan.
    """
    reader = spark.read
    schema = schemas.TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def line_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Production readings, one row per reading version."""
    return read_table(spark, tables_dir, "line_readings")


def maintenance_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintenance events, one row per exported version."""
    return read_table(spark, tables_dir, "maintenance_log")


def operator_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operator roster records."""
    return read_table(spark, tables_dir, "operator_roster")


def landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw landing lines: feed, file_name, line_no (1 = header) and the line text."""
    return read_table(spark, tables_dir, "landing_files")
