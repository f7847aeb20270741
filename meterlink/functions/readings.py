"""Column expressions for cleaning readings.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterlink.schema import PHASES

# A reading later than this after its data_time counts as late (hours).
LATE_HOURS = 48

# Plausible voltage range (exclusive bounds, volts): 0 and 9999 are meter spikes.
U_MIN = 0.0
U_MAX = 1000.0


def phase(col: str | Column = "l1") -> Column:
    """Phase label trimmed of spaces and upper-cased; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.trim(c))


def valid_phase(col: str | Column = "l1") -> Column:
    """True where the normalised phase is A, B or C."""
    return phase(col).isin(*PHASES)


def is_number(col: str | Column) -> Column:
    """True where a double is neither null nor NaN."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & ~F.isnan(c)


def plausible_u(col: str | Column = "u") -> Column:
    """True where the voltage is a number strictly inside (U_MIN, U_MAX)."""
    c = F.col(col) if isinstance(col, str) else col
    return is_number(c) & (c > F.lit(U_MIN)) & (c < F.lit(U_MAX))


def delay_hours(received: str = "received_at", taken: str = "data_time") -> Column:
    """Arrival delay in hours, microsecond exact, as a double."""
    micros = F.unix_micros(F.col(received)) - F.unix_micros(F.col(taken))
    return micros.cast("double") / F.lit(3_600_000_000.0)


def is_late(received: str = "received_at", taken: str = "data_time", hours: int = LATE_HOURS) -> Column:
    """True where the row reached the feed more than ``hours`` after it was taken."""
    micros = F.unix_micros(F.col(received)) - F.unix_micros(F.col(taken))
    return micros > F.lit(hours * 3_600_000_000)


def newest_first() -> list[Column]:
    """Order that puts the current version of a reading key first.

    Latest ``received_at`` wins; on equal arrival the larger u, then ir, then ix
    (null lowest) wins.
    """
    return [
        F.col("received_at").desc_nulls_last(),
        F.col("u").desc_nulls_last(),
        F.col("ir").desc_nulls_last(),
        F.col("ix").desc_nulls_last(),
    ]


def utc_hour(col: str = "data_time") -> Column:
    """Timestamp truncated to its UTC hour, independent of the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(F.col(col)) / 3600) * 3600)


def utc_hour_index(col: str = "data_time") -> Column:
    """Whole UTC hours since the epoch."""
    return F.floor(F.unix_seconds(F.col(col)) / 3600).cast("bigint")


def utc_day(col: str = "data_time") -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(col)) / 86400).cast("int"))


def on_the_hour(col: str = "data_time") -> Column:
    """True where a timestamp is exactly a whole UTC hour."""
    return F.unix_micros(F.col(col)) % F.lit(3_600_000_000) == 0
