"""Typed ingest of raw CSV exports delivered as one row per text line.

Each export file has a header naming LV, NODE, L1, DATA_TIME, U, IR, IX in
some order and case (possibly behind a byte-order mark), then data lines.
Files arrive with blank lines, repeated headers and repeated lines, broken
field counts, bad numbers (``n/a``), bad phases and three time formats.

Every line is classified by Spark column expressions alone: the header of a
file is found by an aggregate over its lines (first non-blank line number)
and joined back, so files of any size are handled without collecting them.
Valid lines become typed readings; every other data line goes to a
quarantine table with the first check it failed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from meterlink.functions.readings import phase
from meterlink.schema import PHASES, READINGS_CSV_HEADER

LINES = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", IntegerType()),
        StructField("line", StringType()),
    ]
)

BOM = "﻿"

# Accepted spellings of DATA_TIME; seconds only with dashes.
TIME = r"^(\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}|\d{4}/\d{1,2}/\d{1,2} \d{1,2}:\d{2})$"

INTEGER = r"^[+-]?\d+$"
DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


def _no_bom(col: Column) -> Column:
    return F.regexp_replace(col, "^" + BOM, "")


def _is_header(text: Column) -> Column:
    """True where a line, BOM removed, trimmed and upper-cased, lists exactly
    the seven column names (in any order)."""
    names = F.split(F.upper(F.trim(_no_bom(text))), ",", -1)
    names = F.transform(names, lambda s: F.trim(s))
    return F.array_sort(names) == F.array_sort(F.array(*[F.lit(n) for n in READINGS_CSV_HEADER]))


def _time(parts: Column) -> Column:
    """The UTC timestamp of year, month, day, hour, minute and perhaps second, null if there is none."""
    year, month, day, hour, minute = (F.get(parts, F.lit(i)) for i in range(5))
    second = F.coalesce(F.get(parts, F.lit(5)), F.lit(0))
    found = F.try_make_timestamp(year, month, day, hour, minute, second.cast("decimal(16,6)"), F.lit("UTC"))
    return F.when((hour <= 23) & (minute <= 59) & (second <= 59), found)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every data line with its parsed fields and the first failed check.

    Columns: file_name, line_no, line, reason (null when valid), lv, node, l1,
    data_time, u, ir, ix.  Blank and header lines are dropped.
    """
    rows = lines.select("file_name", "line_no", "line").distinct()
    blank = F.trim(_no_bom(F.col("line"))) == ""
    first = (
        rows.where(~blank)
        .groupBy("file_name")
        .agg(F.min("line_no").alias("line_no"))
        .join(rows, ["file_name", "line_no"])
        .select("file_name", F.split(F.upper(F.trim(_no_bom(F.col("line")))), ",", -1).alias("_hdr"))
    )
    first = first.select("file_name", F.transform("_hdr", lambda s: F.trim(s)).alias("_hdr"))
    data = rows.where(~blank & ~_is_header(F.col("line"))).join(first, "file_name", "inner")

    fields = F.split(F.col("line"), ",", -1)
    data = data.withColumn("_f", fields)
    n = F.size("_f")
    count_ok = (n == 7) | ((n == 8) & (F.trim(F.try_element_at("_f", F.lit(8))) == ""))

    def field(name: str) -> Column:
        # Position of the name in the file's header (1-based).
        pos = F.nullif(F.array_position(F.col("_hdr"), F.lit(name)).cast("int"), F.lit(0))
        return F.trim(F.try_element_at(F.col("_f"), pos))

    # Columns of their own, so that each field is cut out once however often it is looked at.
    data = data.select("*", count_ok.alias("_count_ok"), *[field(n_).alias(f"_{n_}") for n_ in READINGS_CSV_HEADER])
    lv, node, l1, dt, u, ir, ix = (F.col(f"_{n_}") for n_ in READINGS_CSV_HEADER)
    parts = F.when(dt.rlike(TIME), F.transform(F.split(dt, "[-/ T:]"), lambda x: x.cast("int")))
    data = data.withColumn("_parts", parts).withColumn("_time", _time(F.col("_parts")))
    u_null = (u == "") | (u == "NaN")
    numbers_ok = (
        lv.rlike(INTEGER)
        & lv.try_cast("int").isNotNull()
        & node.rlike(INTEGER)
        & node.try_cast("bigint").isNotNull()
        & ir.rlike(DECIMAL)
        & ix.rlike(DECIMAL)
        & (u.rlike(DECIMAL) | u_null)
    )
    phase_ok = phase(l1).isin(*PHASES)
    time = F.col("_time")
    has_header = F.size(F.array_except(F.array(*[F.lit(n_) for n_ in READINGS_CSV_HEADER]), "_hdr")) == 0
    reason = (
        F.when(~has_header, "no_header")
        .when(~F.col("_count_ok"), "field_count")
        .when(~F.coalesce(numbers_ok, F.lit(False)), "bad_number")
        .when(~F.coalesce(phase_ok, F.lit(False)), "bad_phase")
        .when(time.isNull(), "bad_time")
    )
    return data.select(
        "file_name",
        "line_no",
        "line",
        reason.alias("reason"),
        lv.try_cast("int").alias("lv"),
        node.try_cast("bigint").alias("node"),
        phase(l1).alias("l1"),
        time.alias("data_time"),
        F.when(u_null, F.lit(None)).otherwise(u.try_cast("double")).cast("double").alias("u"),
        ir.try_cast("double").alias("ir"),
        ix.try_cast("double").alias("ix"),
    )


def valid_readings(classified: DataFrame) -> DataFrame:
    """Typed readings of the valid lines."""
    return classified.where(F.col("reason").isNull()).select(
        "file_name", "line_no", "lv", "node", "l1", "data_time", "u", "ir", "ix"
    )


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Quarantine rows: the failing line unchanged and the first failed check."""
    return classified.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def ingest(spark, lines_path: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read raw lines with the declared schema, write the typed readings and the
    quarantine table under ``out_dir`` and return both as read back."""
    lines = spark.read.schema(LINES).parquet(lines_path)
    classified = classify_lines(lines).persist()
    try:
        valid_readings(classified).write.mode("errorifexists").parquet(f"{out_dir}/readings")
        rejected_lines(classified).write.mode("errorifexists").parquet(f"{out_dir}/rejects")
    finally:
        classified.unpersist()
    return spark.read.parquet(f"{out_dir}/readings"), spark.read.parquet(f"{out_dir}/rejects")
