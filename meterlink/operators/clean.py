"""Validation and de-duplication of the raw readings feed.

The feed repeats rows, corrects values by re-sending a key later, mixes in
rows of other levels and carries spikes and bad phase labels.  These
operators turn it into one current value set per (node, phase, data_time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlink.functions.readings import (
    delay_hours,
    is_late,
    is_number,
    newest_first,
    phase,
    plausible_u,
    valid_phase,
)
from meterlink.schema import READING_COLUMNS

KEY = ("node", "l1", "data_time")


def leaf_readings(readings: DataFrame) -> DataFrame:
    """Level-1 (physical meter) rows, unchanged, without ``received_at``."""
    return readings.where(F.col("lv") == 1).select(*READING_COLUMNS)


def latest_per_key(df: DataFrame, key: tuple[str, ...] = KEY) -> DataFrame:
    """Keep the current version of every key: newest arrival, then larger values.

    A ``row_number`` window; Spark runs it as a per-partition group limit
    before the shuffle, so only candidate rows cross the network.
    """
    w = Window.partitionBy(*key).orderBy(*newest_first())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def usable_rows(readings: DataFrame) -> DataFrame:
    """Level-1 rows with a valid phase (normalised) and a numeric voltage."""
    return (
        readings.where((F.col("lv") == 1) & valid_phase("l1") & is_number("u"))
        .withColumn("l1", phase("l1"))
    )


def usable_exports(exported: DataFrame) -> DataFrame:
    """Level-1 readings of CSV exports with a plausible voltage and both currents.

    Files may overlap: rows that differ only in where they were read count once.
    """
    ok = (F.col("lv") == 1) & plausible_u("u") & is_number("ir") & is_number("ix")
    return exported.where(ok).select("node", "l1", "data_time", "u", "ir", "ix").distinct()


def clean_rows(readings: DataFrame) -> DataFrame:
    """Level-1 rows with a valid phase (normalised) and a plausible voltage."""
    return (
        readings.where((F.col("lv") == 1) & valid_phase("l1") & plausible_u("u"))
        .withColumn("l1", phase("l1"))
    )


def clean_readings(readings: DataFrame) -> DataFrame:
    """One current, plausible value set per (node, phase, data_time).

    Columns: node, l1, data_time, u, ir, ix, received_at.
    """
    return latest_per_key(clean_rows(readings)).select(
        "node", "l1", "data_time", "u", "ir", "ix", "received_at"
    )


def clean_drop_counts(readings: DataFrame, kept_rows: DataFrame | None = None) -> DataFrame:
    """Rows dropped by each cleaning check, in check order: (check, rows).

    Each row counts only under its first failed check; ``superseded`` counts
    rows that passed every check but lost to a newer version of their key,
    and ``kept`` the rows of the cleaned table.  Pass the cleaned table as
    ``kept_rows`` when it is already written, so it is counted rather than
    computed again.
    """
    lv_ok = F.coalesce(F.col("lv") == 1, F.lit(False))
    ph_ok = F.coalesce(valid_phase("l1"), F.lit(False))
    u_ok = F.coalesce(plausible_u("u"), F.lit(False))
    checks = readings.select(
        F.when(~lv_ok, "other_level")
        .when(~ph_ok, "bad_phase")
        .when(~u_ok, "bad_u")
        .otherwise("superseded")
        .alias("check")
    ).groupBy("check").agg(F.count(F.lit(1)).alias("rows"))
    cleaned = kept_rows if kept_rows is not None else clean_readings(readings)
    kept = cleaned.agg(F.count(F.lit(1)).alias("rows"))
    lost = checks.unionByName(kept.select(F.lit("superseded").alias("check"), (-F.col("rows")).alias("rows")))
    return lost.groupBy("check").agg(F.sum("rows").alias("rows")).unionByName(
        kept.select(F.lit("kept").alias("check"), "rows")
    )


def dedup_exact_rows(readings: DataFrame) -> DataFrame:
    """Distinct rows of the raw feed with the number of copies of each."""
    cols = list(READING_COLUMNS) + ["received_at"]
    return readings.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))


def _phase_normalised_rows(readings: DataFrame) -> DataFrame:
    return readings.withColumn("l1", phase("l1"))


def late_readings(readings: DataFrame) -> DataFrame:
    """Distinct rows (phase normalised) that arrived more than 48 hours late."""
    cols = list(READING_COLUMNS) + ["received_at"]
    return (
        _phase_normalised_rows(readings)
        .where(is_late())
        .select(*cols)
        .distinct()
        .withColumn("delay_hours", delay_hours())
    )


def correction_history(readings: DataFrame) -> DataFrame:
    """Every version of the keys whose values were corrected after first delivery.

    Exact repeats count once.  A key is corrected when its rows differ in u, ir
    or ix.  Versions are numbered by arrival, then by value; the last one is
    current.
    """
    cols = ["node", "l1", "data_time", "u", "ir", "ix", "received_at"]
    rows = (
        readings.where(F.col("lv") == 1)
        .withColumn("l1", phase("l1"))
        .select(*cols)
        .distinct()
    )
    key = Window.partitionBy("node", "l1", "data_time")
    values = F.struct("u", "ir", "ix")
    # Two distinct value sets exist when the smallest and largest differ.
    multi = rows.withColumn("_lo", F.min(values).over(key)).withColumn("_hi", F.max(values).over(key))
    corrected = multi.where(F.col("_lo") != F.col("_hi")).drop("_lo", "_hi")
    order = Window.partitionBy("node", "l1", "data_time").orderBy(
        F.col("received_at").asc_nulls_first(),
        F.col("u").asc_nulls_first(),
        F.col("ir").asc_nulls_first(),
        F.col("ix").asc_nulls_first(),
    )
    whole = Window.partitionBy("node", "l1", "data_time")
    return (
        corrected.withColumn("version", F.row_number().over(order))
        .withColumn("_last", F.count(F.lit(1)).over(whole))
        .withColumn("is_current", F.col("version") == F.col("_last"))
        .select("node", "l1", "data_time", "version", "u", "ir", "ix", "received_at", "is_current")
    )


def reading_quality_report(readings: DataFrame) -> DataFrame:
    """Per node data-quality counts over the raw feed.

    One scan and one shuffle of the rows, on the reading key: equal rows, then the
    versions of a key, then the keys of a node are summed up on that partitioning.
    """
    checks = {
        "null_u": F.col("u").isNull(),
        "nan_u": F.isnan("u"),
        "bad_phase": F.coalesce(~valid_phase("l1"), F.lit(True)),
        "out_of_range_u": is_number("u") & ~plausible_u("u"),
        "late_rows": is_late(),
        "other_level": F.coalesce(F.col("lv") != 1, F.lit(True)),
    }
    key = ["node", "_phase", "data_time"]
    keyed = readings.withColumn("_phase", phase("l1")).repartition(*key)
    distinct_rows = keyed.groupBy("_phase", *READING_COLUMNS, "received_at").agg(F.count(F.lit(1)).alias("rows"))
    values = F.struct("u", "ir", "ix")
    per_key = distinct_rows.groupBy(*key).agg(
        F.sum("rows").alias("rows"),
        F.sum(F.col("rows") - 1).alias("exact_repeats"),
        # Two distinct value sets exist when the smallest and largest differ.
        (F.min(values) != F.max(values)).cast("long").alias("corrected_keys"),
        *[F.sum(F.when(found, F.col("rows")).otherwise(0)).alias(name) for name, found in checks.items()],
    )
    counts = ("rows", "exact_repeats", "corrected_keys", *checks)
    return per_key.groupBy("node").agg(*[F.sum(c).alias(c) for c in counts])
