"""Agglomerative clustering of the meters of every area into a wiring tree.

As long as an area has more than two active nodes and a defined
correlation, its most strongly correlated active pair (x, y) is
merged: a per-phase least-squares fit gives the line parameters of both
children, a synthesized parent with readings derived from that fit takes x's
slot, y retires, and the pair table is updated with the parent's
correlations.  Areas are independent.  Those that fit into a task take all their
merges there (:mod:`meterlink.operators.area_merges`).  While an area is larger than
that, rounds merge one pair in *every* area at once, each a fixed handful of
distributed joins and aggregates over all areas.

Synthesized parents get ids -1, -2, ... in merge order within their area
(meter ids are positive, so they never collide) and level ``round + 2``.

State lives in written tables under ``state_dir``: the points (once), and per
round the merges, the parent readings with their phase's fit, the active
nodes and the pair table (and every few rounds the still-active parents'
readings), each in a folder unique to the attempt.  A ``progress`` table gains one row per
finished round, naming the attempt; a restarted run reads it and continues
after the last finished round, so a stop at any moment loses at most the
round in flight and never mixes partial output into the result.  The merges
that follow the rounds are one table, which counts once ``finished`` names it.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from meterlink.functions.stats import pearson_aggs, with_pearson
from meterlink.operators import merge as M
from meterlink.operators.area_merges import FIT, MERGE, merge_areas
from meterlink.operators import regress as R
from meterlink.operators.pairs import POINT_KEY, by_node, corr_upper, rows_of_nodes

POINT_COLUMNS = ("area_id", "node", "l1", "data_time", "u", "ir", "ix")
FIT_COLUMNS = ("node1", "node2", "rsquare", "b0", "b1", "r1", "x1", "r2", "x2")
# The children's squared currents, for the losses on their lines.
SQUARED_CURRENTS = ("i1_squared", "i2_squared")
PARENT_COLUMNS = (*POINT_COLUMNS, "lv", *FIT_COLUMNS, *SQUARED_CURRENTS)
AREA = ("area_id",)
FIT_KEYS = ("area_id", "node1", "node2")

# Partitions each meter's points are spread over in the per-meter layout.
NODE_SALTS = 16

# Rounds after which the cached parts of synthesized readings are compacted.
COMPACT_EVERY = 8

# Points per partition of the cached layouts.
ROWS_PER_PARTITION = 1_000_000

# An area takes its merges in one task once it has at most so many active nodes, and so many of these times its points.
TASK_NODES = 2048
TASK_VALUES = 4_000_000


@dataclass
class ClusterResult:
    """Result tables of a clustering run.

    ``losses`` has the power lost on each line of ``primary`` (area_id, DATA_ID,
    LOSS_W); ``meters`` the meters that the run started with."""

    primary: DataFrame
    secondary: DataFrame
    losses: DataFrame
    meters: DataFrame
    roots: DataFrame
    merges: DataFrame
    rounds: int
    state_dir: str


def _read(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").parquet(path)


def initial_nodes(points: DataFrame) -> DataFrame:
    """Active nodes of round 0: every meter with points, slot by ascending id."""
    nodes = points.select("area_id", "node").distinct()
    w = Window.partitionBy("area_id").orderBy("node")
    return nodes.withColumn("slot", (F.row_number().over(w) - 1).cast("int"))


def oriented_edges(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Attach slots to (area_id, node_x, node_y, n, corr) pairs and orient them
    so that slot_x < slot_y."""
    a = nodes.select("area_id", F.col("node").alias("node_a"), F.col("slot").alias("slot_a"))
    b = nodes.select("area_id", F.col("node").alias("node_b"), F.col("slot").alias("slot_b"))
    p = pairs.select("area_id", F.col("node_x").alias("node_a"), F.col("node_y").alias("node_b"), "n", "corr")
    j = p.join(a, ["area_id", "node_a"]).join(b, ["area_id", "node_b"])
    swap = F.col("slot_a") > F.col("slot_b")
    return j.select(
        "area_id",
        F.when(swap, F.col("slot_b")).otherwise(F.col("slot_a")).alias("slot_x"),
        F.when(swap, F.col("slot_a")).otherwise(F.col("slot_b")).alias("slot_y"),
        F.when(swap, F.col("node_b")).otherwise(F.col("node_a")).alias("node_x"),
        F.when(swap, F.col("node_a")).otherwise(F.col("node_b")).alias("node_y"),
        F.col("n").cast("bigint").alias("n"),
        "corr",
    )


def pick_merges(edges: DataFrame, nodes: DataFrame, round_no: int) -> DataFrame:
    """Per area with more than two active nodes, the best defined pair.

    Ties go to the smaller slot_x, then slot_y.  Columns: area_id, round,
    node_x, node_y, slot_x, slot_y, n, corr, parent_id, level.
    """
    big = nodes.groupBy("area_id").agg(F.count(F.lit(1)).alias("_k")).where(F.col("_k") > 2)
    cand = edges.where(F.col("corr").isNotNull()).join(big.select("area_id"), "area_id", "left_semi")
    w = Window.partitionBy("area_id").orderBy(F.col("corr").desc(), "slot_x", "slot_y")
    best = cand.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    return best.select(
        "area_id",
        F.lit(round_no).alias("round"),
        "node_x",
        "node_y",
        "slot_x",
        "slot_y",
        "n",
        "corr",
        F.lit(-(round_no + 1)).cast("bigint").alias("parent_id"),
        F.lit(round_no + 2).cast("int").alias("level"),
    )


def next_nodes(nodes: DataFrame, merges: DataFrame) -> DataFrame:
    """Active nodes after the merges: both children leave, the parent takes x's slot.

    An area may have several merges, also of nodes that others have made."""
    gone = merges.select("area_id", F.col("node_x").alias("node")).unionByName(
        merges.select("area_id", F.col("node_y").alias("node"))
    )
    born = merges.select("area_id", F.col("parent_id").alias("node"), F.col("slot_x").alias("slot"))
    return nodes.unionByName(born).join(gone, ["area_id", "node"], "left_anti")


def parent_edges(parents: DataFrame, readings: list[DataFrame], nodes_after: DataFrame) -> DataFrame:
    """Correlations of each new parent with every other active node of its area.

    The parent's readings are joined on shared (area_id, l1, data_time) with
    each part of ``readings`` (the points and the earlier parents' readings)
    separately - each part keeps its partitioning, only the parents move -;
    moments are aggregated per (area, other node) and kept for active nodes
    only.  Active nodes without shared points get n = 0 and a null
    correlation.
    """
    p = parents.select(*POINT_KEY, F.col("node").alias("node_x"), F.col("u").alias("u_x"))

    def joined(other: DataFrame) -> DataFrame:
        o = other.select(*POINT_KEY, F.col("node").alias("node_y"), F.col("u").alias("u_y"))
        return p.join(o, list(POINT_KEY), "inner").where(F.col("node_x") != F.col("node_y"))

    rows = joined(readings[0])
    for part in readings[1:]:
        rows = rows.unionByName(joined(part))
    stats = with_pearson(rows.groupBy("area_id", "node_x", "node_y").agg(*pearson_aggs("u_x", "u_y")))
    newborn = parents.select("area_id", F.col("node").alias("node_x")).distinct()
    others = nodes_after.select("area_id", F.col("node").alias("node_y"))
    # Every active node of the area paired with its parent; the merges are one per area.
    pairs = newborn.join(others, "area_id").where(F.col("node_x") != F.col("node_y"))
    return pairs.join(stats, ["area_id", "node_x", "node_y"], "left").select(
        "area_id", "node_x", "node_y", F.coalesce("n", F.lit(0)).alias("n"), "corr"
    )


def all_edges(readings: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pair table of the active nodes computed from scratch."""
    active = readings.join(nodes.select("area_id", "node"), ["area_id", "node"], "left_semi")
    return oriented_edges(corr_upper(active), nodes)


class SynthesizedReadings:
    """Readings of the parents synthesized in earlier rounds, cached in the
    two layouts of the points with the same partition count.

    Each round adds one part; joins run per part (a union of partitioned
    frames loses its partitioning), so a part is laid out once and does not
    move again.  Every few rounds (``compact_every`` of :class:`Clustering`)
    the parts are replaced by one part holding only the readings of
    still-active parents, written to a table first so that the cached
    part's lineage is one read.
    """

    def __init__(self, spark: SparkSession, partitions: int):
        self.spark = spark
        self.partitions = partitions
        self.parts: list[tuple[DataFrame, DataFrame]] = []

    def add(self, readings: DataFrame) -> None:
        rows = readings.select(*POINT_COLUMNS)
        by_point = rows.repartition(self.partitions, *POINT_KEY).persist()
        self.parts.append((by_point, by_node(rows, NODE_SALTS, self.partitions).persist()))

    def point_parts(self) -> list[DataFrame]:
        """The parts partitioned on the point key."""
        return [p for p, _ in self.parts]

    def node_parts(self) -> list[DataFrame]:
        """The parts in the salted per-meter layout."""
        return [n for _, n in self.parts]

    def compact(self, active: DataFrame, path: str) -> None:
        """Keep only the readings of ``active`` (area_id, node) as one part."""
        if not self.parts:
            return
        kept = [rows_of_nodes(n, active, NODE_SALTS).select(*POINT_COLUMNS) for n in self.node_parts()]
        rows = kept[0]
        for k in kept[1:]:
            rows = rows.unionByName(k)
        _write(rows, path)
        self.clear()
        self.add(_read(self.spark, path))

    def clear(self) -> None:
        for p, n in self.parts:
            p.unpersist()
            n.unpersist()
        self.parts = []


class Clustering:
    """Runs, stops and resumes the clustering of all areas in ``points``.

    ``points``: current usable readings of registered meters with their area
    (area_id, node, l1, data_time, u, ir, ix).  ``state_dir``: a folder in
    shared storage owned by this clustering; it is created on the first run
    and read back on a resume.  ``real_currents``: a parent carries the sum of its
    children's real currents; a resumed run keeps the choice it was started with.
    """

    def __init__(
        self, spark: SparkSession, state_dir: str, recompute: bool = False,
        compact_every: int = COMPACT_EVERY, real_currents: bool = False,
    ):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.real_currents = real_currents
        self.recompute = recompute
        self.compact_every = compact_every
        self._layout_partitions: int | None = None
        self._started: str | None = None

    # -- state -------------------------------------------------------------
    def _progress(self) -> list[tuple[int, str]]:
        try:
            rows = _read(self.spark, f"{self.state_dir}/progress").orderBy("round").collect()
        except AnalysisException:
            return []
        return [(r["round"], r["attempt"]) for r in rows]

    def _round_dir(self, round_no: int, attempt: str) -> str:
        return f"{self.state_dir}/rounds/{round_no:06d}-{attempt}"

    def _partitions(self) -> int:
        """Partitions of the cached layouts: about :data:`ROWS_PER_PARTITION`
        points each.  Derived from the written points, so a resumed run gets
        the same number."""
        if self._layout_partitions is None:
            rows = _read(self.spark, f"{self._start_dir()}/points").count()
            self._layout_partitions = max(1, -(-rows // ROWS_PER_PARTITION))
        return self._layout_partitions

    def _points(self) -> DataFrame:
        """The points of all areas that have anything to merge, laid out and cached."""
        pts = _read(self.spark, f"{self._start_dir()}/points")
        nodes = _read(self.spark, f"{self._start_dir()}/nodes")
        pts = pts.join(nodes.where("slot = 2"), "area_id", "left_semi")
        return pts.repartition(self._partitions(), *POINT_KEY).persist()

    def _start_dir(self) -> str | None:
        """Folder of the finished start step; None if there is none."""
        if self._started is None:
            try:
                # Two runs that both finished a start step agree on one of them.
                first = _read(self.spark, f"{self.state_dir}/started").orderBy("attempt").first()
            except AnalysisException:
                return None
            self.real_currents = first["real_currents"]
            self._started = f"{self.state_dir}/start-{first['attempt']}"
        return self._started

    def _finished_dir(self) -> str | None:
        """Folder of the merges that follow the rounds; None while they aren't finished."""
        try:
            first = _read(self.spark, f"{self.state_dir}/finished").orderBy("attempt").first()
        except AnalysisException:
            return None
        return f"{self.state_dir}/finished-{first['attempt']}"

    def start(self, points: DataFrame) -> None:
        """Write the points and the round-0 nodes and pair table.

        Each attempt has a folder of its own, which counts once it is complete, so a stop
        in between leaves nothing that a new run trips over."""
        attempt = uuid.uuid4().hex[:12]
        start_dir = f"{self.state_dir}/start-{attempt}"
        _write(points.select(*POINT_COLUMNS), f"{start_dir}/points")
        pts = _read(self.spark, f"{start_dir}/points")
        nodes = initial_nodes(pts)
        _write(nodes, f"{start_dir}/nodes")
        nodes = _read(self.spark, f"{start_dir}/nodes")
        _write(oriented_edges(corr_upper(pts), nodes), f"{start_dir}/edges")
        started = self.spark.createDataFrame([(attempt, self.real_currents)], "attempt string, real_currents boolean")
        started.coalesce(1).write.mode("append").parquet(f"{self.state_dir}/started")

    def run(self, points: DataFrame | None = None, max_rounds: int | None = None) -> ClusterResult:
        """Run rounds until no area can merge (or ``max_rounds`` more are done).

        A stored state is resumed after its last finished round; ``points`` are only
        needed, and used, while there is none.
        """
        if self._start_dir() is None:
            if points is None:
                raise ValueError(f"{self.state_dir} has no clustering to resume; start one with its points")
            self.start(points)
        if self._finished_dir() is None:
            in_tasks = max_rounds is None and not self.recompute
            rounds = self._rounds_before_tasks() if in_tasks else max_rounds
            if rounds != 0:
                self._run_rounds(rounds)
            if in_tasks:
                self._finish()
        return self.result()

    def _current(self) -> tuple[str, list[str]]:
        """Folder of the latest nodes and pair table, and those of all finished rounds."""
        dirs = [self._round_dir(r, a) for r, a in self._progress()]
        return (dirs or [self._start_dir()])[-1], dirs

    def _rounds_before_tasks(self) -> int:
        """Rounds after which every area fits into a task."""
        nodes = _read(self.spark, f"{self._current()[0]}/nodes").groupBy("area_id").agg(F.count(F.lit(1)).alias("k"))
        times = _read(self.spark, f"{self._start_dir()}/points").groupBy("area_id").agg(F.approx_count_distinct(F.struct("l1", "data_time")).alias("t"))
        most = F.greatest(F.lit(2), F.least(F.lit(TASK_NODES), F.floor(TASK_VALUES / F.greatest("t", F.lit(1)))))
        return max(0, nodes.join(times, "area_id").agg(F.max(F.col("k") - most)).first()[0] or 0)

    def _finish(self) -> None:
        """Write all merges that are left, each area's in one task."""
        spark, attempt = self.spark, uuid.uuid4().hex[:12]
        cur, dirs = self._current()
        readings = _read(spark, f"{self._start_dir()}/points")
        if dirs:
            readings = readings.unionByName(spark.read.parquet(*[f"{d}/parents" for d in dirs]).select(*POINT_COLUMNS))
        merges = merge_areas(_read(spark, f"{cur}/nodes"), _read(spark, f"{cur}/edges"), readings, len(dirs), self.real_currents)
        _write(merges, f"{self.state_dir}/finished-{attempt}")
        spark.createDataFrame([(attempt,)], "attempt string").coalesce(1).write.mode("append").parquet(f"{self.state_dir}/finished")

    def _run_rounds(self, max_rounds: int | None) -> None:
        """Run rounds on cached points."""
        done, pts = self._progress(), self._points()
        pts_by_node = by_node(pts, NODE_SALTS, self._partitions()).persist()
        synthesized = SynthesizedReadings(self.spark, self._partitions())
        try:
            self._rounds(pts, pts_by_node, synthesized, done, max_rounds)
        finally:
            synthesized.clear()
            pts_by_node.unpersist()
            pts.unpersist()

    def _rounds(
        self,
        pts: DataFrame,
        pts_by_node: DataFrame,
        synthesized: SynthesizedReadings,
        done: list[tuple[int, str]],
        max_rounds: int | None,
    ) -> None:
        """Run rounds after the ``done`` ones.

        ``pts`` is partitioned on the point key, for joining parents with the
        points they share; ``pts_by_node`` on (area, meter, salt), for picking
        the merged meters' rows; ``synthesized`` holds earlier parents'
        readings in both layouts.  None of them moves during a round.
        """
        spark = self.spark
        if done:
            last_round, last_attempt = done[-1]
            cur = self._round_dir(last_round, last_attempt)
        else:
            last_round = -1
            cur = self._start_dir()
        parent_dirs = [f"{self._round_dir(r, a)}/parents" for r, a in done]
        if parent_dirs:
            # Resuming: the active parents of the finished rounds as one part.
            resumed = f"{self.state_dir}/resumed-{uuid.uuid4().hex[:12]}"
            synthesized.add(spark.read.parquet(*parent_dirs))
            synthesized.compact(_read(spark, f"{cur}/nodes"), resumed)
        ran = 0
        round_no = last_round + 1
        while max_rounds is None or ran < max_rounds:
            nodes = _read(spark, f"{cur}/nodes")
            edges = _read(spark, f"{cur}/edges")
            attempt = uuid.uuid4().hex[:12]
            out = self._round_dir(round_no, attempt)

            seen = Observation(f"merges_{attempt}")
            picked = pick_merges(edges, nodes, round_no).observe(seen, F.count(F.lit(1)).alias("rows"))
            _write(picked, f"{out}/merges")
            if seen.get["rows"] == 0:
                break
            merges = _read(spark, f"{out}/merges")

            features = R.merge_features([pts_by_node, *synthesized.node_parts()], merges, salts=NODE_SALTS)
            fits = R.fit(features, keys=FIT_KEYS)
            m = merges.select(
                "area_id", F.col("node_x").alias("node1"), F.col("node_y").alias("node2"), "parent_id", "level"
            )
            pwp = R.with_params(features, fits, keys=FIT_KEYS).join(m, ["area_id", "node1", "node2"])
            pwp = pwp.withColumns(
                {f"i{i}_squared": F.col(f"ir{i}") * F.col(f"ir{i}") + F.col(f"ix{i}") * F.col(f"ix{i}") for i in (1, 2)}
            )
            # Parent readings carry their phase's fit, so one write keeps both.
            parents = M.parent_readings(
                pwp, F.col("parent_id"), F.col("level"),
                keys=(*AREA, *FIT_COLUMNS, *SQUARED_CURRENTS), real_currents=self.real_currents,
            )
            _write(parents.select(*PARENT_COLUMNS), f"{out}/parents")
            new_parents = _read(spark, f"{out}/parents").select(*POINT_COLUMNS)

            _write(next_nodes(nodes, merges), f"{out}/nodes")
            after = _read(spark, f"{out}/nodes")

            if self.recompute:
                all_readings = pts.unionByName(new_parents.select(*POINT_COLUMNS))
                if parent_dirs:
                    older = spark.read.parquet(*parent_dirs).select(*POINT_COLUMNS)
                    all_readings = all_readings.unionByName(older)
                new_edges = all_edges(all_readings, after)
            else:
                touched = merges.select("area_id", "node_x", "node_y")
                keep = edges.join(
                    touched.withColumnRenamed("node_x", "_mx").withColumnRenamed("node_y", "_my"), "area_id", "left"
                ).where(
                    F.col("_mx").isNull()
                    | (
                        ~F.col("node_x").isin(F.col("_mx"), F.col("_my"))
                        & ~F.col("node_y").isin(F.col("_mx"), F.col("_my"))
                    )
                ).drop("_mx", "_my")
                fresh = oriented_edges(parent_edges(new_parents, [pts, *synthesized.point_parts()], after), after)
                new_edges = keep.unionByName(fresh)
            _write(new_edges, f"{out}/edges")

            synthesized.add(new_parents)
            if len(synthesized.parts) >= self.compact_every:
                synthesized.compact(after, f"{out}/synthesized")

            # The round is finished only once this row exists.
            row = spark.createDataFrame([(round_no, attempt)], "round int, attempt string")
            row.write.mode("append").parquet(f"{self.state_dir}/progress")
            parent_dirs.append(f"{out}/parents")
            cur = out
            round_no += 1
            ran += 1

    # -- results -----------------------------------------------------------
    def result(self) -> ClusterResult:
        """Primary, secondary and root tables of the finished merges."""
        spark = self.spark
        last, dirs = self._current()
        nodes, rounds = _read(spark, f"{last}/nodes"), len(dirs)
        if dirs:
            merges = spark.read.parquet(*[f"{d}/merges" for d in dirs])
            parents = spark.read.parquet(*[f"{d}/parents" for d in dirs])
            # All rows of a merge and phase carry the same fit.
            fits = parents.groupBy("area_id", "node1", "node2", F.col("l1").alias("phase")).agg(
                *[F.first(c).alias(c) for c in FIT_COLUMNS[2:]], *[F.avg(c).alias(c) for c in SQUARED_CURRENTS]
            )
        else:
            merges = spark.createDataFrame([], MERGE)
            fits = spark.createDataFrame([], f"area_id long, node1 long, node2 long, {FIT}")
        if finished := self._finished_dir():
            rest = spark.read.schema(f"{MERGE}, {FIT}").parquet(finished)
            later = rest.select(*merges.columns).distinct()
            merges, nodes = merges.unionByName(later), next_nodes(nodes, later)
            fits = fits.unionByName(rest.where("phase is not null").withColumnsRenamed({"node_x": "node1", "node_y": "node2"}).select(*fits.columns))
            rounds = max(rounds, rest.agg(F.max(F.col("round") + 1)).first()[0] or 0)
        mk = merges.select(
            "area_id", "round", F.col("node_x").alias("node1"), F.col("node_y").alias("node2"),
            "node_x", "node_y", "parent_id",
        )
        prim = M.primary_rows(fits, mk, keys=FIT_KEYS)
        primary = M.number_primary(prim, partition=AREA)
        sec = M.secondary_rows(fits, mk, keys=FIT_KEYS)
        secondary = M.number_secondary(sec, partition=AREA, order_prefix=("round",))
        losses = M.line_losses(fits, mk, keys=FIT_KEYS).select(
            "area_id", (F.col("round") * 2 + F.col("side")).cast("bigint").alias("DATA_ID"), F.col("loss_w").alias("LOSS_W")
        )
        meters = _read(spark, f"{self._start_dir()}/nodes").select("area_id", "node")
        roots = nodes.select("area_id", "node", "slot")
        return ClusterResult(primary, secondary, losses, meters, roots, merges, rounds, self.state_dir)


def _edges_after(self, rounds: int) -> DataFrame:
    """The pair table after ``rounds`` finished rounds (0: the initial one)."""
    done = self._progress()
    if rounds == 0 or not done:
        return _read(self.spark, f"{self._start_dir()}/edges")
    r, a = done[min(rounds, len(done)) - 1]
    return _read(self.spark, f"{self._round_dir(r, a)}/edges")


Clustering.edges_after = _edges_after


def cluster(
    spark: SparkSession, points: DataFrame, state_dir: str, recompute: bool = False,
    max_rounds: int | None = None, compact_every: int = COMPACT_EVERY, real_currents: bool = False,
) -> ClusterResult:
    """Cluster every area of ``points``; a state that ``state_dir`` already holds is continued."""
    run = Clustering(spark, state_dir, recompute=recompute, compact_every=compact_every, real_currents=real_currents)
    return run.run(points, max_rounds=max_rounds)


def resume(
    spark: SparkSession, state_dir: str, recompute: bool = False,
    max_rounds: int | None = None, compact_every: int = COMPACT_EVERY,
) -> ClusterResult:
    """Continue a stopped clustering after its last finished round.

    A run that stopped before its first round was ready has to be started again with its points.
    """
    run = Clustering(spark, state_dir, recompute=recompute, compact_every=compact_every)
    return run.run(None, max_rounds=max_rounds)
