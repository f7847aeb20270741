"""Registry-side operators: which meters belong to which area, and checks of
the registry against the readings.

The registry (``meters``) has one row per meter; it is far smaller than the
readings, and joins against it are left to Spark, which broadcasts it only
when its measured size is under the broadcast threshold and shuffles it
otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlink.functions.readings import phase, valid_phase
from meterlink.schema import PHASES


def meter_areas(meters: DataFrame) -> DataFrame:
    """Registered meters with a known area: (node, area_id)."""
    return meters.where(F.col("area_id").isNotNull()).select(
        F.col("meter_id").alias("node"), "area_id"
    )


def with_area(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Attach each reading's area; readings of unregistered meters or of meters
    without an area are left out."""
    return readings.join(meter_areas(meters), "node", "inner")


def node_slots(area_readings: DataFrame) -> DataFrame:
    """Per area, number its meters 0, 1, 2, ... by ascending node id.

    ``area_readings`` holds (area_id, node, ...) rows; the result has one row
    per (area_id, node).
    """
    nodes = area_readings.select("area_id", "node").distinct()
    w = Window.partitionBy("area_id").orderBy("node")
    return nodes.withColumn("slot", (F.row_number().over(w) - 1).cast("int"))


def meter_registry_clean(meters: DataFrame, areas: DataFrame) -> DataFrame:
    """Registry with trimmed, upper-case meter codes and a known-area flag."""
    known = areas.select(F.col("area_id").alias("_known_area")).distinct()
    return (
        meters.join(known, meters["area_id"] == known["_known_area"], "left")
        .select(
            "meter_id",
            "area_id",
            F.upper(F.regexp_replace("meter_code", r"^\s+|\s+$", "")).alias("meter_code"),
            "phases",
            "meter_kind",
            "rated_voltage",
            F.col("_known_area").isNotNull().alias("area_known"),
        )
    )


def orphan_readings(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Level-1 readings of nodes missing from the registry, per node."""
    ids = meters.select(F.col("meter_id").alias("node"))
    return (
        readings.where(F.col("lv") == 1)
        .join(ids, "node", "left_anti")
        .groupBy("node")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("data_time").alias("first_time"),
            F.max("data_time").alias("last_time"),
        )
    )


def meters_without_readings(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Registered meters that sent no level-1 reading at all."""
    seen = readings.where(F.col("lv") == 1).select(F.col("node").alias("meter_id")).distinct()
    return meters.join(seen, "meter_id", "left_anti").select("meter_id", "area_id", "meter_code")


def area_meter_counts(areas: DataFrame, meters: DataFrame, readings: DataFrame) -> DataFrame:
    """Per area: registered meters, meters actually reporting and their level-1 rows."""
    per_meter = (
        readings.where(F.col("lv") == 1)
        .groupBy(F.col("node").alias("meter_id"))
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    reg = (
        meters.where(F.col("area_id").isNotNull())
        .select("meter_id", "area_id")
        .join(per_meter, "meter_id", "left")
        .groupBy("area_id")
        .agg(
            F.count(F.lit(1)).alias("registered"),
            F.count("_rows").alias("reporting"),
            F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows"),
        )
    )
    return areas.select("area_id", "area_code", "area_name").join(reg, "area_id", "left").select(
        "area_id",
        "area_code",
        "area_name",
        F.coalesce("registered", F.lit(0)).cast("bigint").alias("registered"),
        F.coalesce("reporting", F.lit(0)).cast("bigint").alias("reporting"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
    )


def meter_phase_check(meters: DataFrame, readings: DataFrame) -> DataFrame:
    """Meters reporting on phases their registry entry does not list.

    ``seen`` lists the reported phases in A, B, C order; ``rows_off`` counts
    the readings on phases missing from ``phases``.
    """
    per_phase = (
        readings.where((F.col("lv") == 1) & valid_phase("l1"))
        .groupBy(F.col("node").alias("meter_id"), phase("l1").alias("ph"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    joined = meters.select("meter_id", "phases").join(per_phase, "meter_id", "inner")
    off = ~F.coalesce(F.instr(F.col("phases"), F.col("ph")) > 0, F.lit(False))
    seen = F.concat(
        *[F.max(F.when(F.col("ph") == p, F.lit(p)).otherwise(F.lit(""))) for p in PHASES]
    )
    return (
        joined.groupBy("meter_id", "phases")
        .agg(
            seen.alias("seen"),
            F.sum(F.when(off, F.col("n")).otherwise(0)).alias("rows_off"),
            F.max(off.cast("int")).alias("_any_off"),
        )
        .where(F.col("_any_off") == 1)
        .select("meter_id", "phases", "seen", F.col("rows_off").cast("bigint").alias("rows_off"))
    )
