"""Per-area and per-meter profiles of the cleaned readings.

All are grouped aggregates or windows over the cleaned readings; none needs
a group's rows in one place (exact distinct counts and the hour grid are
built by Spark's own aggregation and ``sequence``/``explode``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlink.functions.readings import is_number, on_the_hour, utc_day, utc_hour, utc_hour_index
from meterlink.operators.registry import meter_areas, with_area


def _num(col: str):
    return F.when(is_number(col), F.col(col))


def area_hourly_voltage(clean: DataFrame, meters: DataFrame) -> DataFrame:
    """Per area, phase and UTC hour: meters, rows and the mean/min/max voltage.

    Readings are summed up per meter first, so the registry meets one row per
    meter, phase and hour.
    """
    per_meter = clean.groupBy("node", "l1", utc_hour().alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("u").alias("sum_u"), F.min("u").alias("min_u"), F.max("u").alias("max_u")
    )
    return per_meter.join(meter_areas(meters), "node", "inner").groupBy("area_id", "l1", "hour").agg(
        F.count(F.lit(1)).alias("n_meters"),
        F.sum("n").alias("n"),
        (F.sum("sum_u") / F.sum("n")).alias("mean_u"),
        F.min("min_u").alias("min_u"),
        F.max("max_u").alias("max_u"),
    )


def meter_daily_stats(clean: DataFrame) -> DataFrame:
    """Per meter, phase and UTC day: voltage range and mean, summed currents."""
    return clean.withColumn("day", utc_day()).groupBy("node", "l1", "day").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("u").alias("min_u"),
        F.max("u").alias("max_u"),
        F.avg("u").alias("mean_u"),
        F.sum(_num("ir")).alias("sum_ir"),
        F.sum(_num("ix")).alias("sum_ix"),
    )


def voltage_excursions(clean: DataFrame, meters: DataFrame) -> DataFrame:
    """Per meter with a rated voltage: readings outside +-10 % of it."""
    rated = meters.where(F.col("rated_voltage").isNotNull()).select(
        F.col("meter_id").alias("node"), "rated_voltage"
    )
    rows = clean.join(rated, "node", "inner")
    low = F.col("u") < F.lit(0.9) * F.col("rated_voltage")
    high = F.col("u") > F.lit(1.1) * F.col("rated_voltage")
    agg = rows.groupBy("node", "rated_voltage").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(low, 1).otherwise(0)).cast("bigint").alias("n_low"),
        F.sum(F.when(high, 1).otherwise(0)).cast("bigint").alias("n_high"),
    )
    return agg.select(
        F.col("node").alias("meter_id"),
        "rated_voltage",
        "n",
        "n_low",
        "n_high",
        ((F.col("n_low") + F.col("n_high")) / F.col("n")).alias("share_out"),
    )


def phase_imbalance(clean: DataFrame, meters: DataFrame) -> DataFrame:
    """Per area and UTC hour: resistive current per phase and (max-min)/mean."""
    per_meter = clean.where(is_number("ir")).groupBy("node", "l1", utc_hour().alias("hour")).agg(F.sum("ir").alias("ir"))
    per = per_meter.join(meter_areas(meters), "node", "inner").groupBy("area_id", "hour").agg(
        *[
            F.coalesce(F.sum(F.when(F.col("l1") == p, F.col("ir"))), F.lit(0.0)).alias(f"i_{p.lower()}")
            for p in ("A", "B", "C")
        ]
    )
    hi = F.greatest("i_a", "i_b", "i_c")
    lo = F.least("i_a", "i_b", "i_c")
    mean = (F.col("i_a") + F.col("i_b") + F.col("i_c")) / F.lit(3.0)
    return per.select(
        "area_id", "hour", "i_a", "i_b", "i_c", F.when(mean != 0, (hi - lo) / mean).alias("imbalance")
    )


def head_end_hourly(clean: DataFrame, node: int) -> DataFrame:
    """One high-rate meter resampled to hourly means per phase."""
    rows = clean.where(F.col("node") == node).withColumn("hour", utc_hour())
    return rows.groupBy("l1", "hour").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("u").alias("mean_u"),
        F.avg(_num("ir")).alias("mean_ir"),
        F.avg(_num("ix")).alias("mean_ix"),
    )


def area_reporting_coverage(clean: DataFrame, meters: DataFrame) -> DataFrame:
    """Per area and hour: share of the area's registered (meter, phase) points
    that reported a reading exactly on the hour.

    The hour grid is every hour with a report anywhere: per area a
    ``sequence`` of hours between the first and last reported hour of the
    table (two scalars), exploded and kept where a report exists.  Its length
    is bounded by the time span, not by the data volume.
    """
    expected_pts = (
        meters.where(F.col("area_id").isNotNull())
        .select("meter_id", "area_id", F.explode(F.split(F.col("phases"), "")).alias("l1"))
        .where(F.col("l1") != "")
        .distinct()
    )
    expected = expected_pts.groupBy("area_id").agg(F.count(F.lit(1)).alias("expected"))
    on_hour = clean.where(on_the_hour()).select(F.col("node").alias("meter_id"), "l1", F.col("data_time").alias("hour"))
    hit = on_hour.join(expected_pts, ["meter_id", "l1"], "inner")
    reported = hit.groupBy("area_id", "hour").agg(
        F.countDistinct("meter_id", "l1").alias("reported")
    )
    hours = hit.select("hour").distinct()
    lo, hi = hours.agg(F.min(F.unix_seconds("hour")), F.max(F.unix_seconds("hour"))).first()
    if lo is None:
        return expected.select(
            "area_id",
            F.lit(None).cast("timestamp").alias("hour"),
            F.col("expected").cast("bigint").alias("expected"),
            F.lit(0).cast("bigint").alias("reported"),
            F.lit(0.0).alias("coverage"),
        ).where(F.lit(False))
    grid = expected.select(
        "area_id",
        "expected",
        F.explode(
            F.sequence(F.timestamp_seconds(F.lit(lo)), F.timestamp_seconds(F.lit(hi)), F.expr("interval 1 hour"))
        ).alias("hour"),
    ).join(hours, "hour", "left_semi")
    return grid.join(reported, ["area_id", "hour"], "left").select(
        "area_id",
        "hour",
        F.col("expected").cast("bigint").alias("expected"),
        F.coalesce("reported", F.lit(0)).cast("bigint").alias("reported"),
        (F.coalesce("reported", F.lit(0)) / F.col("expected")).alias("coverage"),
    )


def approx_meters_per_area(readings: DataFrame, meters: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per area and UTC day an estimate of the distinct reporting meters (HyperLogLog++)."""
    rows = readings.where(F.col("lv") == 1).join(meter_areas(meters), "node", "inner")
    return rows.withColumn("day", utc_day()).groupBy("area_id", "day").agg(
        F.approx_count_distinct("node", rsd).alias("approx_meters")
    )


def approx_voltage_quantiles(clean: DataFrame, meters: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per area and phase approximate 5th, 50th and 95th voltage percentiles."""
    rows = clean.join(meter_areas(meters), "node", "inner")
    q = F.percentile_approx("u", [0.05, 0.5, 0.95], accuracy)
    return rows.groupBy("area_id", "l1").agg(q.alias("_q")).select(
        "area_id", "l1", F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p95")
    )


def voltage_rank_in_area(clean: DataFrame, meters: DataFrame) -> DataFrame:
    """Per area, meters ranked by mean voltage (1 = lowest, competition ranking)."""
    per_meter = clean.groupBy("node").agg(F.count(F.lit(1)).alias("n"), F.avg("u").alias("mean_u"))
    per = per_meter.join(meter_areas(meters), "node", "inner").select("area_id", "node", "n", "mean_u")
    w = Window.partitionBy("area_id").orderBy("mean_u")
    return per.withColumn("rank", F.rank().over(w).cast("int"))


def reading_gaps(clean: DataFrame) -> DataFrame:
    """Per meter and phase: hours of the common span without a reading and the
    longest run of such hours.

    The span runs from the hour of the earliest to that of the latest reading
    of the whole table; gaps before the first and after the last reading of a
    meter count too.
    """
    hours = clean.select("node", "l1", utc_hour_index().alias("h")).distinct()
    lo, hi = hours.agg(F.min("h"), F.max("h")).first()
    lo = F.lit(lo if lo is not None else 0).cast("bigint")
    hi = F.lit(hi if hi is not None else 0).cast("bigint")
    w = Window.partitionBy("node", "l1").orderBy("h")
    gaps = hours.withColumn("_prev", F.lag("h").over(w))
    per = gaps.groupBy("node", "l1").agg(
        F.count(F.lit(1)).alias("hours_seen"),
        F.min("h").alias("first_h"),
        F.max("h").alias("last_h"),
        F.max(F.col("h") - F.col("_prev") - 1).alias("inner_gap"),
    )
    expected = hi - lo + 1
    return per.select(
        "node",
        "l1",
        expected.cast("bigint").alias("hours_expected"),
        F.col("hours_seen").cast("bigint").alias("hours_seen"),
        (expected - F.col("hours_seen")).cast("bigint").alias("hours_missing"),
        F.greatest(
            F.coalesce("inner_gap", F.lit(0)), F.col("first_h") - lo, hi - F.col("last_h")
        ).cast("bigint").alias("longest_gap"),
    )


def transformer_load(clean: DataFrame, meters: DataFrame, areas: DataFrame) -> DataFrame:
    """Per area with readings, the highest hourly load in kVA, when it was, and its share of the rating.

    ``hours_over`` counts the hours above the rating.  Hours without currents are not estimated.
    """
    known = clean.where(is_number("ir") & is_number("ix"))
    hourly = known.groupBy("node", "l1", utc_hour().alias("hour")).agg(*[F.avg(c).alias(c) for c in ("u", "ir", "ix")])
    power = [F.sum(F.col("u") * F.col(c)) for c in ("ir", "ix")]
    load = with_area(hourly, meters).groupBy("area_id", "hour").agg((F.hypot(*power) / 1000).alias("kva"))
    rated = load.join(areas.select("area_id", "transformer_kva"), "area_id")
    peak = F.max_by(F.struct("kva", "hour"), F.struct("kva", -F.unix_seconds("hour"))).alias("peak")
    over = F.when(F.first("transformer_kva").isNotNull(), F.count_if(F.col("kva") > F.col("transformer_kva")))
    found = rated.groupBy("area_id").agg(peak, over.alias("hours_over"), F.first("transformer_kva").alias("rating"))
    share = F.when(F.col("rating") != 0, F.col("peak.kva") / F.col("rating"))
    return found.select("area_id", F.col("peak.kva").alias("peak_kva"), F.col("peak.hour").alias("peak_hour"), share.alias("load_share"), "hours_over")
