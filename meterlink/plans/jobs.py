"""Runnable jobs over a folder of input tables.

Every function takes a SparkSession and the folder holding the Parquet
tables (``meter_readings``, ``meters``, ``areas``, ``reading_csv_lines``) and
returns the job's result as a DataFrame.  Jobs that persist tables write them
under a fresh folder in the session's shared checkpoint folder and return
what they wrote, read back.

Parameters such as a meter pair or an area default to a choice derived from
the data itself (see :func:`default_pair` and :func:`default_area`), so every
job runs over whole tables without hand-picked ids.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlink.functions.readings import utc_hour_index
from meterlink.operators import clean as C
from meterlink.operators import dips as D
from meterlink.operators import follow as FO
from meterlink.operators import gap_fill as GF
from meterlink.operators import line_fits as LF
from meterlink.operators import link_tree as LT
from meterlink.operators import match as MA
from meterlink.operators import merge as M
from meterlink.operators import pairs as P
from meterlink.operators import profile as PR
from meterlink.operators import regress as R
from meterlink.operators import registry as G
from meterlink.operators.paths import paths_to_root
from meterlink.plans import cluster as CL
from meterlink.schema import PRIMARY_BY_AREA
from meterlink.session import run_dir
from meterlink.sources import csv_io, csv_lines
from meterlink.sources import tables as T

HEAD_END_NODE = 1000001
#: Id of a synthesized parent when one pair is merged; ids from here on are never meters.
FIRST_PARENT = 80
VOLTAGE_THRESHOLD = 207.0


def _readings(spark: SparkSession, base: str) -> DataFrame:
    return T.meter_readings(spark, base)


def _points(spark: SparkSession, base: str, plausible: bool = False) -> DataFrame:
    return P.area_points(_readings(spark, base), T.meters(spark, base), plausible=plausible)


def _area_nodes(spark: SparkSession, base: str, plausible: bool = False) -> DataFrame:
    """(area_id, node) of every registered meter with a usable reading.

    Which meters have points does not depend on which version of a reading
    key is current, so the per-key de-duplication of :func:`_points` is
    skipped: one aggregation over (area_id, node) instead of a window over
    every reading key.
    """
    rows = C.clean_rows(_readings(spark, base)) if plausible else C.usable_rows(_readings(spark, base))
    return G.with_area(rows.select("node"), T.meters(spark, base)).select("area_id", "node").distinct()


def default_pair(spark: SparkSession, base: str, area_id: int | None = None) -> tuple[int, int]:
    """The most strongly correlated pair of ``area_id``, or else of the lowest area id that has one."""
    points = _points(spark, base)
    nodes = _area_nodes(spark, base)
    if area_id is None:
        # Nearly always the first area with two meters has a defined correlation, so only its readings are compared.
        counts = nodes.groupBy("area_id").agg(F.count(F.lit(1)).alias("k")).where(F.col("k") >= 2)
        first = counts.agg(F.min("area_id")).first()[0]
    else:
        first = area_id
    best = P.best_pair(P.corr_upper(points.where(F.col("area_id") == first))).first()
    if best is None and area_id is None:
        best = P.best_pair(P.corr_upper(points)).orderBy("area_id").first()
    if best is None:
        raise ValueError("no two meters of an area have a defined voltage correlation")
    return best["node_x"], best["node_y"]


def default_area(spark: SparkSession, base: str, min_meters: int = 3, plausible: bool = True) -> int:
    """The lowest area id with at least ``min_meters`` meters with readings."""
    nodes = _area_nodes(spark, base, plausible=plausible)
    counts = nodes.groupBy("area_id").agg(F.count(F.lit(1)).alias("k")).where(F.col("k") >= min_meters)
    first = counts.agg(F.min("area_id")).first()[0]
    if first is None:
        raise ValueError(f"no area has {min_meters} meters with readings")
    return first


# -- readings and registry ----------------------------------------------------

def leaf_readings(spark: SparkSession, base: str) -> DataFrame:
    """Level-1 readings, unchanged."""
    return C.leaf_readings(_readings(spark, base))


def distinct_nodes(spark: SparkSession, base: str) -> DataFrame:
    """Sorted distinct meters with level-1 readings."""
    return C.leaf_readings(_readings(spark, base)).select("node").distinct().orderBy("node")


def node_count(spark: SparkSession, base: str) -> DataFrame:
    """Distinct meters and rows among level-1 readings."""
    leaf = C.leaf_readings(_readings(spark, base))
    return leaf.agg(F.countDistinct("node").alias("n_nodes"), F.count(F.lit(1)).alias("n_rows"))


def node_slots(spark: SparkSession, base: str) -> DataFrame:
    """Per area, the clustering slot of each meter (ascending id)."""
    return G.node_slots(_area_nodes(spark, base))


def node_series(spark: SparkSession, base: str, node: int = HEAD_END_NODE) -> DataFrame:
    """Current usable readings of one meter by phase and time."""
    rows = C.usable_rows(_readings(spark, base)).where(F.col("node") == node)
    return C.latest_per_key(rows).select("l1", "data_time", "u", "ir", "ix")


def readings_csv_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Level-1 readings written as headed CSV and read back typed."""
    leaf = C.leaf_readings(_readings(spark, base))
    return csv_io.readings_roundtrip(spark, leaf, f"{run_dir(spark, 'readings_csv')}/readings")


def predicate_fraction(spark: SparkSession, base: str, threshold: float = VOLTAGE_THRESHOLD) -> DataFrame:
    """Share of level-1 readings with a voltage below ``threshold``."""
    leaf = C.leaf_readings(_readings(spark, base))
    hit = F.col("u").isNotNull() & ~F.isnan("u") & (F.col("u") < F.lit(threshold))
    agg = leaf.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.when(hit, 1).otherwise(0)).cast("bigint").alias("n_match"),
    )
    return agg.select(
        "n_rows",
        F.coalesce("n_match", F.lit(0)).cast("bigint").alias("n_match"),
        F.when(F.col("n_rows") > 0, F.col("n_match") / F.col("n_rows")).alias("fraction"),
    )


def clean_readings(spark: SparkSession, base: str) -> DataFrame:
    """Validated current leaf readings, written as a table with the per-check
    drop counts beside it."""
    readings = _readings(spark, base)
    out = run_dir(spark, "clean_readings")
    C.clean_readings(readings).write.parquet(f"{out}/readings")
    kept = spark.read.parquet(f"{out}/readings")
    C.clean_drop_counts(readings, kept).write.parquet(f"{out}/drop_counts")
    return kept


def dedup_exact_rows(spark: SparkSession, base: str) -> DataFrame:
    """Distinct raw rows with their number of copies."""
    return C.dedup_exact_rows(_readings(spark, base))


def late_readings(spark: SparkSession, base: str) -> DataFrame:
    """Distinct rows that arrived more than 48 hours late, with the delay."""
    return C.late_readings(_readings(spark, base))


def correction_history(spark: SparkSession, base: str) -> DataFrame:
    """All versions of corrected reading keys."""
    return C.correction_history(_readings(spark, base))


def reading_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Per node data-quality counts of the raw feed."""
    return C.reading_quality_report(_readings(spark, base))


def orphan_readings(spark: SparkSession, base: str) -> DataFrame:
    """Level-1 readings of unregistered meters, per node."""
    return G.orphan_readings(_readings(spark, base), T.meters(spark, base))


def meter_registry_clean(spark: SparkSession, base: str) -> DataFrame:
    """Registry with normalised codes and a known-area flag, written as a table."""
    out = f"{run_dir(spark, 'meter_registry')}/meters"
    G.meter_registry_clean(T.meters(spark, base), T.areas(spark, base)).write.parquet(out)
    return spark.read.parquet(out)


def meters_without_readings(spark: SparkSession, base: str) -> DataFrame:
    """Registered meters without any level-1 reading."""
    return G.meters_without_readings(_readings(spark, base), T.meters(spark, base))


def area_meter_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per area registered and reporting meters."""
    return G.area_meter_counts(T.areas(spark, base), T.meters(spark, base), _readings(spark, base))


def meter_phase_check(spark: SparkSession, base: str) -> DataFrame:
    """Meters reporting on phases missing from their registry entry."""
    return G.meter_phase_check(T.meters(spark, base), _readings(spark, base))


# -- profiles -------------------------------------------------------------------

def _clean(spark: SparkSession, base: str) -> DataFrame:
    return C.clean_readings(_readings(spark, base))


def area_hourly_voltage(spark: SparkSession, base: str) -> DataFrame:
    return PR.area_hourly_voltage(_clean(spark, base), T.meters(spark, base))


def meter_daily_stats(spark: SparkSession, base: str) -> DataFrame:
    return PR.meter_daily_stats(_clean(spark, base))


def voltage_excursions(spark: SparkSession, base: str) -> DataFrame:
    return PR.voltage_excursions(_clean(spark, base), T.meters(spark, base))


def phase_imbalance(spark: SparkSession, base: str) -> DataFrame:
    return PR.phase_imbalance(_clean(spark, base), T.meters(spark, base))


def head_end_hourly(spark: SparkSession, base: str, node: int = HEAD_END_NODE) -> DataFrame:
    return PR.head_end_hourly(_clean(spark, base), node)


def area_reporting_coverage(spark: SparkSession, base: str) -> DataFrame:
    return PR.area_reporting_coverage(_clean(spark, base), T.meters(spark, base))


def approx_meters_per_area(spark: SparkSession, base: str) -> DataFrame:
    return PR.approx_meters_per_area(_readings(spark, base), T.meters(spark, base))


def approx_voltage_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return PR.approx_voltage_quantiles(_clean(spark, base), T.meters(spark, base))


def voltage_rank_in_area(spark: SparkSession, base: str) -> DataFrame:
    return PR.voltage_rank_in_area(_clean(spark, base), T.meters(spark, base))


def reading_gaps(spark: SparkSession, base: str) -> DataFrame:
    return PR.reading_gaps(_clean(spark, base))


# -- correlations -------------------------------------------------------------------

def pair_phase_candidates(spark: SparkSession, base: str) -> DataFrame:
    return P.pair_phase_candidates(_area_nodes(spark, base))


def aligned_pair(spark: SparkSession, base: str, node_x: int | None = None, node_y: int | None = None) -> DataFrame:
    node_x, node_y = _pair(spark, base, node_x, node_y)
    return P.aligned_pair(_readings(spark, base), node_x, node_y)


def column_corr(spark: SparkSession, base: str) -> DataFrame:
    return P.column_corr(C.leaf_readings(_readings(spark, base)))


def pair_corr(spark: SparkSession, base: str, node_x: int | None = None, node_y: int | None = None) -> DataFrame:
    node_x, node_y = _pair(spark, base, node_x, node_y)
    return P.pair_corr(_readings(spark, base), node_x, node_y)


def corr_upper(spark: SparkSession, base: str) -> DataFrame:
    """The per-area pair table, written for reuse and returned as read back."""
    out = f"{run_dir(spark, 'corr_upper')}/pairs"
    P.corr_upper(_points(spark, base)).write.parquet(out)
    return spark.read.parquet(out)


def corr_full(spark: SparkSession, base: str) -> DataFrame:
    return P.corr_full(_points(spark, base))


def corr_by_phase(spark: SparkSession, base: str) -> DataFrame:
    return P.corr_by_phase(_points(spark, base))


def best_pair(spark: SparkSession, base: str) -> DataFrame:
    return P.best_pair(P.corr_upper(_points(spark, base)))


def top_correlated_pairs(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    return P.top_correlated_pairs(P.corr_upper(_points(spark, base)), k)


def area_corr_summary(spark: SparkSession, base: str) -> DataFrame:
    pts = _points(spark, base)
    return P.area_corr_summary(pts, P.corr_upper(pts))


# -- regression and one merge ---------------------------------------------------------

def _pair(
    spark: SparkSession, base: str, node_x: int | None, node_y: int | None, area_id: int | None = None
) -> tuple[int, int]:
    """The given pair, or the default one if no meter is given; half a pair is an error."""
    if node_x is None and node_y is None:
        return default_pair(spark, base, area_id)
    if node_x is None or node_y is None:
        raise ValueError("give both node_x and node_y, or neither")
    return node_x, node_y


def pair_features(spark: SparkSession, base: str, node_x: int | None = None, node_y: int | None = None) -> DataFrame:
    x, y = _pair(spark, base, node_x, node_y)
    return R.pair_features(_readings(spark, base), x, y)


def regress_pair(spark: SparkSession, base: str, node_x: int | None = None, node_y: int | None = None) -> DataFrame:
    x, y = _pair(spark, base, node_x, node_y)
    return R.regress_pair(_readings(spark, base), x, y)


def regress_all_pairs(spark: SparkSession, base: str) -> DataFrame:
    return R.regress_all_pairs(_points(spark, base))


def meter_impedance_summary(spark: SparkSession, base: str) -> DataFrame:
    # Written once: the summary reads the fits twice.
    path = f"{run_dir(spark, 'impedance')}/fits"
    R.regress_all_pairs(_points(spark, base)).write.parquet(path)
    return R.meter_impedance_summary(spark.read.parquet(path))


def pair_with_params(spark: SparkSession, base: str, node_x: int | None = None, node_y: int | None = None) -> DataFrame:
    x, y = _pair(spark, base, node_x, node_y)
    return R.pair_with_params(_readings(spark, base), x, y)


def parent_readings(
    spark: SparkSession, base: str, node_x: int | None = None, node_y: int | None = None,
    parent_id: int = FIRST_PARENT, level: int = 2,
) -> DataFrame:
    x, y = _pair(spark, base, node_x, node_y)
    pwp = R.pair_with_params(_readings(spark, base), x, y)
    return M.parent_readings(pwp, F.lit(parent_id), F.lit(level))


def replace_children(
    spark: SparkSession, base: str, area_id: int | None = None, node_x: int | None = None,
    node_y: int | None = None, parent_id: int = FIRST_PARENT, level: int = 2,
) -> DataFrame:
    """One area's usable readings after merging a pair (default: that of
    :func:`default_pair`; the area is the first meter's)."""
    pts = _points(spark, base)
    node_x, node_y = _pair(spark, base, node_x, node_y, area_id)
    if area_id is None:
        area_id = T.meters(spark, base).where(F.col("meter_id") == node_x).agg(F.min("area_id")).first()[0]
    area = pts.where(F.col("area_id") == area_id)
    rows = area.select(F.lit(1).alias("lv"), "node", "l1", "data_time", "u", "ir", "ix")
    pwp = R.pair_with_params(_readings(spark, base), node_x, node_y)
    parent = M.parent_readings(pwp, F.lit(parent_id), F.lit(level))
    merges = spark.createDataFrame([(node_x, node_y)], "node_x bigint, node_y bigint")
    return M.replace_children(rows, parent, merges, keys=())


def _merge_frame(spark: SparkSession, x: int, y: int, parent_id: int) -> DataFrame:
    return spark.createDataFrame(
        [(x, y, x, y, parent_id)], "node1 bigint, node2 bigint, node_x bigint, node_y bigint, parent_id bigint"
    )


def primary_rows(
    spark: SparkSession, base: str, node_x: int | None = None, node_y: int | None = None, parent_id: int = -1
) -> DataFrame:
    x, y = _pair(spark, base, node_x, node_y)
    fits = R.regress_pair(_readings(spark, base), x, y)
    rows = M.primary_rows(fits, _merge_frame(spark, x, y, parent_id))
    return rows.select("node_id", "parent_node_id", "rsquared", "r", "x", "z", "b0", "b1")


def secondary_rows(spark: SparkSession, base: str, node_x: int | None = None, node_y: int | None = None) -> DataFrame:
    x, y = _pair(spark, base, node_x, node_y)
    fits = R.regress_pair(_readings(spark, base), x, y)
    rows = M.secondary_rows(fits, _merge_frame(spark, x, y, -1))
    return rows.select("node", "phase", "rsquared", "r", "x", "b0", "b1", "z")


def secondary_table(spark: SparkSession, base: str, node_x: int | None = None, node_y: int | None = None) -> DataFrame:
    x, y = _pair(spark, base, node_x, node_y)
    fits = R.regress_pair(_readings(spark, base), x, y)
    rows = M.secondary_rows(fits, _merge_frame(spark, x, y, -1))
    return M.number_secondary(rows)


def primary_csv_roundtrip(
    spark: SparkSession, base: str, node_x: int | None = None, node_y: int | None = None, parent_id: int = -1
) -> DataFrame:
    x, y = _pair(spark, base, node_x, node_y)
    fits = R.regress_pair(_readings(spark, base), x, y)
    primary = M.number_primary(M.primary_rows(fits, _merge_frame(spark, x, y, parent_id)))
    return csv_io.primary_roundtrip(spark, primary, f"{run_dir(spark, 'primary_csv')}/primary")


def first_merge_round(spark: SparkSession, base: str) -> DataFrame:
    """Per area the first merge: best pair, its fits and the two primary rows."""
    pts = _points(spark, base)
    best = P.best_pair(P.corr_upper(pts))
    feats = R.merge_features(pts, best)
    fits = R.fit(feats, keys=CL.FIT_KEYS)
    merges = best.select(
        "area_id", F.col("node_x").alias("node1"), F.col("node_y").alias("node2"),
        "node_x", "node_y", F.lit(-1).cast("bigint").alias("parent_id"), "corr",
    )
    rows = M.primary_rows(fits, merges, keys=CL.FIT_KEYS)
    return rows.select("area_id", "node_id", "parent_node_id", "corr", "rsquared", "r", "x", "z", "b0", "b1")


def corr_update(spark: SparkSession, base: str) -> DataFrame:
    """Per area, the pair table after the first merge: the parent (id -1,
    x's slot) replaces both children."""
    pts = _points(spark, base)
    state = run_dir(spark, "corr_update")
    CL.cluster(spark, pts, state, max_rounds=1)
    return CL.Clustering(spark, state).edges_after(1)


# -- checks of registry, wiring and exports -------------------------------------------

def _hourly(spark: SparkSession, base: str) -> DataFrame:
    """Hourly voltages, written once: the checks read them several times."""
    path = f"{run_dir(spark, 'hourly_voltage')}/hours"
    FO.hourly_voltage(_clean(spark, base)).write.parquet(path)
    return spark.read.parquet(path)


def area_assignment_check(spark: SparkSession, base: str) -> DataFrame:
    """Meters registered in the wrong area or in none: the area whose voltage each one follows."""
    return FO.area_assignment_check(_hourly(spark, base), T.meters(spark, base), T.areas(spark, base))


def phase_label_check(spark: SparkSession, base: str) -> DataFrame:
    """Swapped phase labels: the phase whose area voltage each reported phase follows."""
    return FO.phase_label_check(_hourly(spark, base), T.meters(spark, base))


def rewired_meters(spark: SparkSession, base: str) -> DataFrame:
    """The day from which a meter's voltage follows its area in another way than before."""
    return FO.rewired_meters(_hourly(spark, base), T.meters(spark, base))


def strongest_link_tree(spark: SparkSession, base: str) -> DataFrame:
    """Every area's wiring as the tree of its strongest voltage links."""
    return LT.strongest_link_tree(G.with_area(_hourly(spark, base), T.meters(spark, base)))


def export_reconciliation(spark: SparkSession, base: str, max_seconds: int = 5) -> DataFrame:
    """Each exported reading beside the one feed reading taken within seconds of it."""
    return MA.reconcile_exports(spark, _csv_ingest(spark, base)[0], _clean(spark, base), run_dir(spark, "reconciliation"), max_seconds)


def transformer_load(spark: SparkSession, base: str) -> DataFrame:
    """Per area the highest hourly load on its transformer, against the rating."""
    return PR.transformer_load(_clean(spark, base), T.meters(spark, base), T.areas(spark, base))


def shared_voltage_dips(spark: SparkSession, base: str, level: float = 0.985) -> DataFrame:
    """Voltage dips below ``level`` times the usual voltage that several meters of an area had together."""
    out = run_dir(spark, "dips")
    # Dips are few beside readings and read several times.
    D.daily_runs(G.with_area(_clean(spark, base), T.meters(spark, base)), level).write.parquet(f"{out}/runs")
    D.meter_dips(spark.read.parquet(f"{out}/runs")).write.parquet(f"{out}/dips")
    return D.shared_dips(spark.read.parquet(f"{out}/dips"))


def fill_reading_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Every missing hour of a meter's voltage, estimated from the neighbour that it follows best.

    The completed hourly series is written beside the estimates, with estimated hours marked."""
    out = run_dir(spark, "gap_fill")
    hourly = _hourly(spark, base)
    first, last = hourly.agg(F.min(utc_hour_index()), F.max(utc_hour_index())).first()
    points = G.with_area(hourly, T.meters(spark, base))
    GF.estimate_missing(points, (first or 0, last or 0)).write.parquet(f"{out}/estimates")
    estimates = spark.read.parquet(f"{out}/estimates")
    known = points.select("node", "l1", F.col("data_time").alias("hour"), "u", F.lit(False).alias("estimated"))
    known.unionByName(estimates.select("node", "l1", "hour", "u", F.lit(True).alias("estimated"))).write.parquet(f"{out}/hours")
    return estimates


# -- fits of all pairs on hourly values ------------------------------------------------

def _hourly_points(spark: SparkSession, base: str) -> DataFrame:
    """Hourly means of all areas, written once: packing them into blocks reads them several times."""
    path = f"{run_dir(spark, 'hourly_points')}/hours"
    P.hourly_means(_points(spark, base, plausible=True)).write.parquet(path)
    return spark.read.parquet(path)


def robust_line_fits(spark: SparkSession, base: str, d: float = 0.2) -> DataFrame:
    """Line resistance and reactance of every meter pair, hardly moved by single faulty voltages."""
    return LF.robust_line_fits(_hourly_points(spark, base), d)


def fit_penalty_choice(spark: SparkSession, base: str) -> DataFrame:
    """Per area the penalty strength whose line fits predict unseen days best.

    All pairs' fits at their area's chosen strength are written beside the choice."""
    out = run_dir(spark, "penalty_choice")
    LF.penalised_line_fits(_hourly_points(spark, base)).write.parquet(f"{out}/candidates")
    fits = spark.read.parquet(f"{out}/candidates")
    LF.penalty_choice(fits).write.parquet(f"{out}/choice")
    choice = spark.read.parquet(f"{out}/choice")
    fits.join(choice.where("chosen"), ["area_id", "strength"], "left_semi").write.parquet(f"{out}/fits")
    return choice


# -- clustering -----------------------------------------------------------------

def _area_points(spark: SparkSession, base: str, area_id: int | None) -> DataFrame:
    pts = _points(spark, base, plausible=True)
    if area_id is None:
        area_id = default_area(spark, base)
    return P.hourly_means(pts.where(F.col("area_id") == area_id))


def cluster_primary(spark: SparkSession, base: str, area_id: int | None = None) -> DataFrame:
    """One area's primary edge table (default area: :func:`default_area`)."""
    pts = _area_points(spark, base, area_id)
    return CL.cluster(spark, pts, run_dir(spark, "cluster")).primary


def cluster_secondary(spark: SparkSession, base: str, area_id: int | None = None) -> DataFrame:
    pts = _area_points(spark, base, area_id)
    return CL.cluster(spark, pts, run_dir(spark, "cluster")).secondary


def cluster_primary_full(spark: SparkSession, base: str, area_id: int | None = None) -> DataFrame:
    """The primary table with every pair correlation recomputed each round."""
    pts = _area_points(spark, base, area_id)
    return CL.cluster(spark, pts, run_dir(spark, "cluster_full"), recompute=True).primary


def cluster_resume(spark: SparkSession, base: str, area_id: int | None = None, stop_after: int = 2) -> DataFrame:
    """Stop a clustering after ``stop_after`` rounds, resume it from its state
    and return the primary table (equal to an uninterrupted run)."""
    pts = _area_points(spark, base, area_id)
    state = run_dir(spark, "cluster_resume")
    CL.cluster(spark, pts, state, max_rounds=stop_after)
    return CL.resume(spark, state).primary


def cluster_roots(spark: SparkSession, base: str) -> DataFrame:
    """Per area the nodes left unmerged when clustering stops."""
    pts = P.hourly_means(_points(spark, base, plausible=True))
    return CL.cluster(spark, pts, run_dir(spark, "cluster_roots")).roots


def _listed_points(spark: SparkSession, base: str) -> DataFrame:
    """Hourly means of the validated current readings of every area in ``areas``."""
    pts = P.hourly_means(_points(spark, base, plausible=True))
    return pts.join(T.areas(spark, base), "area_id", "left_semi")


def cluster_all_areas(spark: SparkSession, base: str, state_dir: str | None = None) -> DataFrame:
    """Whole job: validated current leaf readings of every listed area clustered to
    two roots; primary and secondary tables written, primary returned.

    Called again with the same ``state_dir`` (a folder in shared storage), a stopped job goes on."""
    state = state_dir or run_dir(spark, "cluster_all_areas")
    result = CL.cluster(spark, _listed_points(spark, base), state)
    out = f"{state}/result-{uuid.uuid4().hex[:12]}"
    result.primary.write.parquet(f"{out}/primary")
    result.secondary.write.parquet(f"{out}/secondary")
    return spark.read.parquet(f"{out}/primary")


def cluster_with_exports(
    spark: SparkSession, base: str, state_dir: str | None = None, table_name: str | None = None
) -> DataFrame:
    """Cluster every listed area on the feed, its missing hours filled from raw CSV exports.

    Invalid lines, and files without a header, go to a quarantine table.  The merged
    readings are saved as a new catalog table, ``table_name``; both result tables are
    written as CSV, and the primary one is returned as read back."""
    state, attempt = state_dir or run_dir(spark, "cluster_with_exports"), uuid.uuid4().hex[:12]
    out = f"{state}/result-{attempt}"
    exported, _ = csv_lines.ingest(spark, f"{base.rstrip('/')}/reading_csv_lines.parquet", f"{out}/exports")
    more = P.hourly_means(G.with_area(C.usable_exports(exported), T.meters(spark, base)))
    merged = P.fill_gaps(_listed_points(spark, base), more.join(T.areas(spark, base), "area_id", "left_semi"))
    name = table_name or f"merged_readings_{attempt}"
    merged.write.option("path", f"{out}/readings").saveAsTable(name)

    result = CL.cluster(spark, spark.table(name), f"{state}/clustering")
    csv_io.write_csv(result.secondary, f"{out}/secondary")
    return csv_io.primary_roundtrip(spark, result.primary.withColumnRenamed("area_id", "AREA_ID"), f"{out}/primary", PRIMARY_BY_AREA)


def _lines(spark: SparkSession, base: str, state: str) -> tuple[CL.ClusterResult, DataFrame]:
    """Every listed area clustered with branch currents that add up, and its written line table."""
    result = CL.cluster(spark, _listed_points(spark, base), f"{state}/clustering", real_currents=True)
    out = f"{state}/lines-{uuid.uuid4().hex[:12]}"
    lines = result.primary.join(result.losses, ["area_id", "DATA_ID"]).withColumnRenamed("area_id", "AREA_ID")
    lines.write.parquet(out)
    return result, spark.read.parquet(out)


def line_losses(spark: SparkSession, base: str, state_dir: str | None = None) -> DataFrame:
    """Every line of the rebuilt wiring with its resistance, reactance and mean power loss in watts."""
    return _lines(spark, base, state_dir or run_dir(spark, "line_losses"))[1]


def supply_paths(spark: SparkSession, base: str, state_dir: str | None = None) -> DataFrame:
    """Per meter the lines between it and the root of its area's wiring, summed up."""
    state = state_dir or run_dir(spark, "supply_paths")
    result, lines = _lines(spark, base, state)
    edges = lines.select(
        F.col("AREA_ID").alias("area_id"), F.col("NODE_ID").alias("node"), F.col("PARENT_NODE_ID").alias("parent"),
        F.col("R").alias("r"), F.col("X").alias("x"),
    )
    return paths_to_root(spark, edges, result.meters, result.rounds, f"{state}/paths-{uuid.uuid4().hex[:12]}")


# -- raw CSV ingest -----------------------------------------------------------------

def _csv_ingest(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return csv_lines.ingest(spark, f"{base.rstrip('/')}/reading_csv_lines.parquet", run_dir(spark, "csv_ingest"))


def ingest_reading_csv(spark: SparkSession, base: str) -> DataFrame:
    return _csv_ingest(spark, base)[0]


def reading_csv_rejects(spark: SparkSession, base: str) -> DataFrame:
    return _csv_ingest(spark, base)[1]


# -- incremental and streaming ----------------------------------------------------------

def upsert_readings(spark: SparkSession, base: str, state_dir: str | None = None) -> DataFrame:
    """Keyed clean readings table built by merging arrival-day batches in order."""
    from meterlink.streaming import keyed

    rows = C.clean_rows(_readings(spark, base)).select("node", "l1", "data_time", "u", "ir", "ix", "received_at")
    return keyed.upsert_by_arrival_day(spark, rows, state_dir or run_dir(spark, "upsert_readings"))


def _feed(base: str) -> str:
    return f"{base.rstrip('/')}/meter_readings.parquet"


def readings_stream_ingest(spark: SparkSession, base: str, state_dir: str | None = None) -> DataFrame:
    """Stream the raw feed into a bronze table (late rows to a side table)."""
    from meterlink.streaming import feeds

    schema = _readings(spark, base).schema
    return feeds.ingest_bronze(spark, _feed(base), state_dir or run_dir(spark, "bronze"), schema).bronze


def stream_area_voltage_windows(spark: SparkSession, base: str, state_dir: str | None = None) -> DataFrame:
    """Streaming hourly per-area mean voltage with a 48-hour late cutoff."""
    from meterlink.streaming import feeds

    schema = _readings(spark, base).schema
    return feeds.area_voltage_windows(spark, _feed(base), T.meters(spark, base), state_dir or run_dir(spark, "windows"), schema)


def corr_upper_incremental(spark: SparkSession, base: str, state_dir: str | None = None) -> DataFrame:
    """The per-area pair table kept current while the feed streams in."""
    from meterlink.streaming import feeds

    schema = _readings(spark, base).schema
    return feeds.pair_table_incremental(spark, _feed(base), T.meters(spark, base), state_dir or run_dir(spark, "pairs_stream"), schema)
