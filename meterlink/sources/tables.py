"""Readers for the input tables.

Tables are Parquet folders or files named after the table under one base
path.  Only column pruning and filters are applied here; Catalyst pushes both
into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` (``<base>/<name>.parquet``)."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def meter_readings(spark: SparkSession, base: str) -> DataFrame:
    """Raw readings feed: lv, node, l1, data_time, u, ir, ix, received_at."""
    return table(spark, base, "meter_readings")


def meters(spark: SparkSession, base: str) -> DataFrame:
    """Meter registry."""
    return table(spark, base, "meters")


def areas(spark: SparkSession, base: str) -> DataFrame:
    """Transformer areas."""
    return table(spark, base, "areas")


def reading_csv_lines(spark: SparkSession, base: str) -> DataFrame:
    """Raw CSV export lines: file_name, line_no, line."""
    return table(spark, base, "reading_csv_lines")


def jdbc_readings(spark: SparkSession, url: str, dbtable: str, properties: dict[str, str]) -> DataFrame:
    """Readings from a database table over JDBC.

    Credentials and driver class come from the caller in ``properties``; none
    are stored here.
    """
    return spark.read.jdbc(url=url, table=dbtable, properties=properties)
