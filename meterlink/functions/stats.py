"""Null-safe Pearson correlation and grouped least squares as Column expressions.

Both are written as ordinary aggregates (``count``, ``avg``, ``covar_pop``,
``var_pop``) followed by arithmetic on the aggregated row, so Spark computes
them with partial aggregation before the shuffle and never materialises a
group.  ``covar_pop``/``var_pop`` use centred running updates, which keeps
precision for voltages that vary by a few volts around a large mean.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlink.schema import FEATURES

# A pivot (Schur complement) of the covariance elimination below this share of its column's
# variance marks the column as linearly dependent on the earlier ones.
PIVOT_EPS = 1e-10


# Means of equal voltages differ by less than this, in volts, and only by rounding.
STEADY = 1e-9


def variance(column: str | Column, steady: float = 0.0) -> Column:
    """Population variance, exactly 0 for a constant column.

    Merging partial variances leaves rounding noise for values such as 230.1; equal
    extremes are the exact sign of a constant.  Values that are computed themselves count as
    constant while they stay within ``steady``.
    """
    return F.when(F.max(column) - F.min(column) <= steady, F.lit(0.0)).otherwise(F.var_pop(column))


def pearson_aggs(x: str, y: str, prefix: str = "", steady: float = 0.0) -> list[Column]:
    """Aggregates needed for a Pearson correlation of ``x`` and ``y``.

    Rows where either value is null are skipped by the aggregates pairwise;
    callers filter NaN and null beforehand when they count points.
    """
    return [
        F.count(F.lit(1)).alias(f"{prefix}n"),
        F.covar_pop(x, y).alias(f"{prefix}cov"),
        variance(x, steady).alias(f"{prefix}vx"),
        variance(y, steady).alias(f"{prefix}vy"),
    ]


def correlation(x: Column, y: Column, steady: float = STEADY) -> Column:
    """Pearson correlation, as one aggregate, over the rows where both values are numbers."""
    x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
    return pearson(F.count(x), F.covar_pop(x, y), variance(x, steady), variance(y, steady))


def pearson(n: Column, cov: Column, vx: Column, vy: Column) -> Column:
    """Pearson correlation from aggregated moments; null when undefined.

    Undefined means fewer than two points or a zero variance.  The value is
    clamped to [-1, 1] against rounding.
    """
    defined = (n >= 2) & (vx > 0) & (vy > 0)
    r = cov / F.sqrt(vx * vy)
    return F.when(defined, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), r)))


def with_pearson(df: DataFrame, prefix: str = "", out: str = "corr") -> DataFrame:
    """Add column ``out`` from the moments named with ``prefix`` and drop them (except n)."""
    p = prefix
    return df.withColumn(
        out, pearson(F.col(f"{p}n"), F.col(f"{p}cov"), F.col(f"{p}vx"), F.col(f"{p}vy"))
    ).drop(f"{p}cov", f"{p}vx", f"{p}vy")


def ols_aggs(target: str = "u2", features: tuple[str, ...] = FEATURES) -> list[Column]:
    """Aggregates of a least-squares fit of ``target`` on ``features`` with intercept.

    Means, the covariance matrix of the features (upper triangle), their
    covariances with the target and the target's variance.
    """
    k = len(features)
    aggs = [F.count(F.lit(1)).alias("ols_n"), F.avg(target).alias("ols_my")]
    aggs += [F.avg(f).alias(f"ols_m{i}") for i, f in enumerate(features)]
    for i in range(k):
        for j in range(i, k):
            if i == j:
                aggs.append(variance(features[i]).alias(f"ols_s{i}{j}"))
            else:
                aggs.append(F.covar_pop(features[i], features[j]).alias(f"ols_s{i}{j}"))
    aggs += [F.covar_pop(f, target).alias(f"ols_s{i}y") for i, f in enumerate(features)]
    aggs.append(variance(target).alias("ols_syy"))
    return aggs


def ols_solve(df: DataFrame, names: tuple[str, ...], k: int = len(FEATURES)) -> DataFrame:
    """Solve the normal equations aggregated by :func:`ols_aggs`.

    Adds ``rsquare``, ``b0`` and one coefficient per feature under ``names``
    and drops the working columns.  The augmented covariance matrix
    [S | s_xy] is reduced by Gauss-Jordan elimination in column order, written
    as one higher-order ``aggregate`` over the column index, so the whole solve
    is a single projection evaluated per aggregated row.  A pivot that
    vanishes (its Schur complement at most PIVOT_EPS of the column's variance:
    collinear or constant feature, fewer rows than parameters) drops that
    column with coefficient 0, so the fitted values are still the
    least-squares projection and R squared is that of the best fit.
    """
    def s(i: int, j: int) -> str:
        a, b = min(i, j), max(i, j)
        return f"ols_s{a}{b}"

    rows = ", ".join(
        "array(" + ", ".join([s(i, j) for j in range(k)] + [f"ols_s{i}y"]) + ")" for i in range(k)
    )
    diag = "array(" + ", ".join(s(i, i) for i in range(k)) + ")"
    eps = repr(PIVOT_EPS)
    step = f"""
        CASE WHEN d[j] > 0 AND m[j][j] > {eps} * d[j] THEN
            transform(m, (r, i) -> CASE WHEN i = j THEN transform(r, v -> v / m[j][j])
                                         ELSE transform(r, (v, c) -> v - r[j] / m[j][j] * m[j][c]) END)
        ELSE
            transform(m, (r, i) -> CASE WHEN i = j THEN transform(r, v -> 0D)
                                         ELSE transform(r, (v, c) -> CASE WHEN c = j THEN 0D ELSE v END) END)
        END"""
    solved = f"aggregate(sequence(0, {k - 1}), array({rows}), (m, j) -> {step.replace('d[j]', '_d[j]')})"
    # Bind the diagonal once so the lambda can read it.
    solved = solved.replace("_d[j]", f"element_at({diag}, j + 1)")
    out = df.withColumn("ols_beta", F.expr(f"transform({solved}, r -> r[{k}])"))
    beta = [F.col("ols_beta")[j] for j in range(k)]
    explained = F.lit(0.0)
    b0 = F.col("ols_my")
    for j in range(k):
        explained = explained + beta[j] * F.col(f"ols_s{j}y")
        b0 = b0 - beta[j] * F.col(f"ols_m{j}")
    rsq = F.when(F.col("ols_syy") > 0, F.least(F.lit(1.0), F.greatest(F.lit(0.0), explained / F.col("ols_syy"))))
    result = {"rsquare": rsq, "b0": b0}
    for j, name in enumerate(names):
        result[name] = beta[j]
    out = out.withColumns(result)
    return out.drop(*[c for c in out.columns if c.startswith("ols_")])
