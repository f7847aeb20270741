"""Declared schemas and constants shared by every job.

Readings are one row per (node, phase, data_time) with voltage ``u`` and the
resistive and reactive parts of the current, ``ir`` and ``ix``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The three phases of a low-voltage feeder, in report order.
PHASES = ("A", "B", "C")

# Readings columns in their canonical order.
READING_COLUMNS = ("lv", "node", "l1", "data_time", "u", "ir", "ix")

READINGS = StructType(
    [
        StructField("lv", IntegerType()),
        StructField("node", LongType()),
        StructField("l1", StringType()),
        StructField("data_time", TimestampType()),
        StructField("u", DoubleType()),
        StructField("ir", DoubleType()),
        StructField("ix", DoubleType()),
    ]
)

# Header written on CSV exports of readings (upper case, as delivered by meters).
READINGS_CSV_HEADER = ("LV", "NODE", "L1", "DATA_TIME", "U", "IR", "IX")

# Primary result table: one child-to-parent edge per merged child.
PRIMARY = StructType(
    [
        StructField("DATA_ID", LongType()),
        StructField("NODE_ID", LongType()),
        StructField("PARENT_NODE_ID", LongType()),
        StructField("RSQUARED", DoubleType()),
        StructField("R", DoubleType()),
        StructField("X", DoubleType()),
        StructField("Z", DoubleType()),
        StructField("B0", DoubleType()),
        StructField("B1", DoubleType()),
    ]
)

# The same for several areas.
PRIMARY_BY_AREA = StructType([StructField("AREA_ID", LongType()), *PRIMARY.fields])

# Names of the fitted line parameters, in the order the regression reports them:
# R squared, intercept, then the coefficients of u1, ir1, ix1, ir2, ix2.
# ``r2`` is the second meter's resistance, not R squared.
FIT_COLUMNS = ("rsquare", "b0", "b1", "r1", "x1", "r2", "x2")

# Regressors of the line model u2 ~ u1 + ir1 + ix1 + ir2 + ix2.
FEATURES = ("u1", "ir1", "ix1", "ir2", "ix2")
