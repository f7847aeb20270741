"""Means and covariances of every two meters of an area over the points that they share.

The shared points of all pairs are many times the readings, so they never become rows.  Instead the meters of an area
are cut into blocks, every two blocks meet in one task, and products of matrices give the sums of all their pairs at
once.  A reading is shuffled once for each block of its area, and a pair's moments are complete where they arise.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An area with more meters than this is cut into blocks.
BLOCK_METERS = 256

# Values of a block that are laid out as a matrix at a time.
SLICE_VALUES = 1_000_000

# Variances below this share of the second moment, and correlations as close to 1, are computed again pair by pair.
CANCELLED = 1e-6
ALIKE = 1e-9


class Series:
    """Readings of several meters, ``values`` by column, at points numbered ``when``; those without a number (-1) don't count."""

    def __init__(self, rows: pd.DataFrame, columns: list[str]):
        self.nodes = np.unique(rows["node"].to_numpy())
        # Medians, which spikes don't move, keep the sums small.
        self.centre = rows.groupby("node")[columns].median().to_numpy()
        rows = rows[rows["when"] >= 0].sort_values("when")
        self.who = np.searchsorted(self.nodes, rows["node"].to_numpy())
        self.when, self.values = rows["when"].to_numpy(), rows[columns].to_numpy(np.float64)

    def matrices(self, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Which points from ``start`` to ``end`` each meter has, and its centred values there (else 0) by column."""
        a, b = np.searchsorted(self.when, [start, end])
        who, when = self.who[a:b], self.when[a:b] - start
        known = np.zeros((len(self.nodes), end - start))
        known[who, when] = 1.0
        values = np.zeros((self.values.shape[1], *known.shape))
        values[:, who, when] = (self.values[a:b] - self.centre[who]).T
        return known, values

    def of_each(self) -> list[np.ndarray]:
        """Positions of each meter's readings."""
        order = np.argsort(self.who, kind="stable")
        return np.split(order, np.cumsum(np.bincount(self.who, minlength=len(self.nodes)))[:-1])


def shared_moments(one: Series, other: Series, points: int, steady: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``n``, means and covariances over shared points, for each meter of ``one`` with each of ``other``.

    Columns are those of the first meter, then those of the second.  Values within ``steady`` count as constant, and a
    constant column has covariances of exactly 0.
    """
    c = one.values.shape[1]
    n = np.zeros((len(one.nodes), len(other.nodes)))
    sums = np.zeros((2 * c, *n.shape))
    squares = np.zeros((2 * c, 2 * c, *n.shape))
    step = max(1, SLICE_VALUES // (len(one.nodes) + len(other.nodes)))
    with np.errstate(invalid="ignore", over="ignore"):
        for start in range(0, points, step):
            (has1, x), (has2, y) = (s.matrices(start, min(points, start + step)) for s in (one, other))
            n += has1 @ has2.T
            for i in range(c):
                sums[i] += x[i] @ has2.T
                sums[c + i] += has1 @ y[i].T
                for j in range(c):
                    squares[i, c + j] += x[i] @ y[j].T
                    if i <= j:
                        squares[i, j] += (x[i] * x[j]) @ has2.T
                        squares[c + i, c + j] += has1 @ (y[i] * y[j]).T
        size = np.maximum(n, 1)
        means, squares = np.moveaxis(sums / size, 0, 2), np.moveaxis(squares / size, (0, 1), (2, 3))
        covs = squares - means[..., :, None] * means[..., None, :]
        variances, seconds = (np.diagonal(m, axis1=2, axis2=3) for m in (covs, squares))
        unsure = ((seconds != 0) & ~((variances > CANCELLED * seconds) & (variances > steady**2))).any(axis=2)
        unsure |= ~(covs[..., 0, c] ** 2 < (1 - ALIKE) * variances[..., 0] * variances[..., c]) & (variances[..., [0, c]] != 0).all(axis=2)
        means += np.concatenate([np.broadcast_to(one.centre[:, None], (*n.shape, c)), np.broadcast_to(other.centre, (*n.shape, c))], axis=2)
        rows1, rows2 = one.of_each(), other.of_each()
        for a, b in np.argwhere(unsure & (n > 0)):
            _, i, j = np.intersect1d(one.when[rows1[a]], other.when[rows2[b]], assume_unique=True, return_indices=True)
            both = np.hstack([one.values[rows1[a][i]], other.values[rows2[b][j]]])
            means[a, b] = both.mean(axis=0)
            centred = np.where(np.ptp(both, axis=0) <= steady, 0.0, both - means[a, b])
            covs[a, b] = np.einsum("ti,tj->ij", centred, centred) / len(both)
    return n, means, covs


def area_blocks(points: DataFrame, size: int) -> DataFrame:
    """``area_id, _blocks``: into how many blocks of about ``size`` meters each area with several meters is cut."""
    sizes = points.select("area_id", "node").distinct().groupBy("area_id").agg(F.count(F.lit(1)).alias("_k")).where("_k > 1")
    return sizes.select("area_id", F.ceil(F.col("_k") / size).cast("int").alias("_blocks"))


def block_of(node: str) -> Column:
    """The block of a meter, beside its area's ``_blocks``."""
    return F.pmod(F.xxhash64(node), F.col("_blocks")).cast("int")


def met_blocks(points: DataFrame, size: int) -> DataFrame:
    """The points of areas with several meters, once for each block of about ``size`` meters of the area.

    ``block`` is that of the point's meter, ``low`` and ``high`` are the two blocks that meet.
    """
    # One small row for each area.
    blocks = F.broadcast(area_blocks(points, size))
    other = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    rows = points.join(blocks, "area_id").select(*points.columns, block_of("node").alias("block"), other.alias("_other"))
    return rows.withColumns({"low": F.least("block", "_other"), "high": F.greatest("block", "_other")}).drop("_other")


def pair_moments(points: DataFrame, columns: tuple[str, ...], by_phase: bool = False, steady: float = 0.0) -> DataFrame:
    """Every pair node_x < node_y of an area (and phase, with ``by_phase``) that has points there, also if it shares none.

    ``n`` is the number of shared (l1, data_time).  The first meter's ``columns`` are numbered from 0 and the second's after
    them; ``mean0``, ``cov01`` and so on are their means and population covariances over the shared points.  ``points``
    has one row per area, meter, phase and time, with numbers in ``columns``.
    """
    # A phase is one letter.
    at = F.unix_micros("data_time") * 128 + F.ascii("l1")
    keys = ["area_id", "l1"] if by_phase else ["area_id"]
    rows = met_blocks(points, BLOCK_METERS).select("area_id", "l1", "node", at.alias("at"), *columns, "block", "low", "high")
    met = rows.groupBy(*keys, "low", "high")
    numbers = range(2 * len(columns))
    upper = [(i, j) for i in numbers for j in numbers if i <= j]

    def moments(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        *group, low, high = key
        times, when = np.unique(rows["at"].to_numpy(), return_inverse=True)
        # Points of a single meter are shared with none.
        shared = np.bincount(when) > 1
        rows = rows.assign(when=np.where(shared, np.cumsum(shared) - 1, -1)[when])
        one = Series(rows[rows["block"] == low], list(columns))
        two = one if low == high else Series(rows[rows["block"] == high], list(columns))
        n, means, covs = shared_moments(one, two, int(shared.sum()), steady)
        i, j = np.nonzero(one.nodes[:, None] < two.nodes)
        found = [(one.nodes[i], two.nodes[j], n[i, j], means[i, j], covs[i, j])]
        if low != high:
            # Where the second block has the lower meter, the columns change places.
            i, j = np.nonzero(one.nodes[:, None] > two.nodes)
            turn = np.roll(np.arange(2 * len(columns)), len(columns))
            turned = np.triu(covs[i, j]) + np.triu(covs[i, j], 1).transpose(0, 2, 1)
            found.append((two.nodes[j], one.nodes[i], n[i, j], means[i, j][:, turn], turned[:, turn][:, :, turn]))
        x, y, n, means, covs = (np.concatenate(part) for part in zip(*found, strict=True))
        out = pd.DataFrame(dict(zip(keys, group, strict=False)), index=range(len(x)))
        found = {f"mean{i}": means[:, i] for i in numbers} | {f"cov{i}{j}": covs[:, i, j] for i, j in upper}
        return out.assign(node_x=x, node_y=y, n=n.astype(np.int64), **found)

    phase = "l1 string, " if by_phase else ""
    doubles = [f"mean{i} double" for i in numbers] + [f"cov{i}{j} double" for i, j in upper]
    return met.applyInPandas(moments, f"area_id long, {phase}node_x long, node_y long, n long, {', '.join(doubles)}")
