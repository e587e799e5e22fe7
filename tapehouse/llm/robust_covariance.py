"""Minimum covariance determinant (MCD) estimation for any number of groups, in pure Spark SQL.

The MCD estimate is the mean and covariance of the fixed-size subset of a group with the smallest
covariance determinant, so outliers cannot mask themselves by inflating the covariance. It is fitted
with concentration steps (C-steps; Rousseeuw and Van Driessen, 1999), each of which keeps the points
closest to the previous estimate. Every covariance is regularised by adding the identity matrix, so
features should be scaled such that a difference of 1 is insignificant.

Points have a ``point_id``, a ``group`` and a feature array ``x``. All groups are fitted together,
with one aggregation per step. Estimates stay in a table, so no group is ever collected.
"""

from itertools import combinations_with_replacement
from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapehouse.operators.skew import skew_join
from tapehouse.sources.scratch import materialize

SUPPORT = 0.6
MAX_STEPS = 20

# Stop iterating once no group's log determinant decreases by more than this.
_CONVERGENCE_TOLERANCE = 0.02
# Distances are ranked in bins ("shells") about 1% wide, which avoids sorting a group's points.
_SHELLS_PER_DOUBLING = 64
_REWEIGHTING_SHARE = 0.975
_GROUPS_PER_FILE = 100_000


def fit_mcd(
    points: DataFrame, dimension: int, support_fraction: float = SUPPORT
) -> DataFrame:
    """Return each group's ``n_points``, ``log_det``, ``mean_i`` and inverse covariance ``inv_i_j``.

    C-steps are initialised from the medians. A final reweighting step refits on all inliers of the
    raw estimate, which improves precision without losing robustness.
    """
    medians = (f"approx_percentile(x[{i}], 0.5) AS mean_{i}" for i in range(dimension))
    identity = (
        f"double({int(i == j)}) AS inv_{i}_{j}"
        for i, j in _upper_triangle_indices(dimension)
    )
    initial = points.groupBy("group").agg(
        F.count("*").alias("n_points"), *map(F.expr, medians)
    )
    initial = materialize(initial)
    num_files = 1 + initial.count() // _GROUPS_PER_FILE

    def compact_and_materialize(df: DataFrame) -> DataFrame:
        # Many small files would inflate the table's size estimate and prevent a broadcast join.
        return materialize(df.repartition(num_files))

    estimates = compact_and_materialize(
        initial.selectExpr("*", "double('inf') AS log_det", *identity)
    )
    for _ in range(MAX_STEPS):
        support_moments = _compute_support_moments(
            _join_estimates(points, estimates, dimension), dimension, support_fraction
        )
        estimates = compact_and_materialize(
            _compute_estimates(support_moments, dimension, support_fraction)
        )
        if estimates.filter(
            F.col("previous_log_det") - F.col("log_det") > _CONVERGENCE_TOLERANCE
        ).isEmpty():
            break

    inlier_threshold = chi_square_quantile(_REWEIGHTING_SHARE, dimension)
    moments = (
        f"{expr} AS {name}" for name, expr in _moment_expressions(dimension).items()
    )
    weighted_moments = _join_estimates(points, estimates, dimension).selectExpr(
        "group",
        "n_points",
        "log_det",
        f"double(squared_distance <= {inlier_threshold}) AS weight",
        *moments,
    )
    return compact_and_materialize(
        _compute_estimates(weighted_moments, dimension, _REWEIGHTING_SHARE)
    )


def with_squared_distance(
    points: DataFrame, estimates: DataFrame, dimension: int, output_col: str
) -> DataFrame:
    """Add each point's squared Mahalanobis distance, or null if its group has no estimate."""
    joined = _join_estimates(points, estimates, dimension)
    return joined.select(*points.columns, F.col("squared_distance").alias(output_col))


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Approximate a chi-square quantile using the Wilson-Hilferty transformation."""
    return (
        degrees_of_freedom
        * _wilson_hilferty_distribution(degrees_of_freedom).inv_cdf(probability) ** 3
    )


def _wilson_hilferty_distribution(degrees_of_freedom: int) -> NormalDist:
    variance = 2 / (9 * degrees_of_freedom)
    return NormalDist(1 - variance, variance**0.5)


def _consistency_factor(fraction: float, dimension: int) -> float:
    """Return the bias correction for a covariance fitted on the central ``fraction`` of normal data."""
    quantile = chi_square_quantile(fraction, dimension)
    return fraction / _wilson_hilferty_distribution(dimension + 2).cdf(
        (quantile / (dimension + 2)) ** (1 / 3)
    )


def _upper_triangle_indices(dimension: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(dimension), 2))


def _moment_expressions(dimension: int) -> dict[str, str]:
    """Return the per-point SQL expressions that are summed to compute the mean and covariance."""
    first_moments = {f"sum_{i}": f"x[{i}]" for i in range(dimension)}
    second_moments = {
        f"sum_{i}_{j}": f"x[{i}] * x[{j}]"
        for i, j in _upper_triangle_indices(dimension)
    }
    return {"mass": "1D", **first_moments, **second_moments}


def _join_estimates(
    points: DataFrame, estimates: DataFrame, dimension: int
) -> DataFrame:
    distance_terms = (
        f"{1 if i == j else 2} * inv_{i}_{j} * (x[{i}] - mean_{i}) * (x[{j}] - mean_{j})"
        for i, j in _upper_triangle_indices(dimension)
    )
    joined = skew_join(points, estimates, ["group"], "left", spread_by="point_id")
    return joined.withColumn("squared_distance", F.expr(" + ".join(distance_terms)))


def _compute_support_moments(
    scored_points: DataFrame, dimension: int, support_fraction: float
) -> DataFrame:
    """Aggregate moments by distance bin, weighting each bin by its fraction inside the support."""
    distance_bin = F.floor(
        _SHELLS_PER_DOUBLING * F.log2(1 + F.col("squared_distance"))
    ).alias("shell")
    sums = (
        F.expr(f"sum({expr}) AS {name}")
        for name, expr in _moment_expressions(dimension).items()
    )
    bin_moments = scored_points.groupBy(
        "group", "n_points", "log_det", distance_bin
    ).agg(*sums)
    preceding_count = F.sum("mass").over(
        Window.partitionBy("group").orderBy("shell")
    ) - F.col("mass")
    raw_weight = (
        F.ceil(support_fraction * F.col("n_points")) - preceding_count
    ) / F.col("mass")
    return bin_moments.withColumn("weight", F.least(raw_weight, F.lit(1.0)))


def _compute_estimates(
    weighted_moments: DataFrame, dimension: int, fraction: float
) -> DataFrame:
    correction = _consistency_factor(fraction, dimension)
    sums = (
        F.expr(f"sum(weight * {name}) AS {name}")
        for name in _moment_expressions(dimension)
    )
    passthrough_cols = F.max("n_points").alias("n_points"), F.max("log_det").alias(
        "previous_log_det"
    )
    totals = (
        weighted_moments.filter("weight > 0")
        .groupBy("group")
        .agg(*passthrough_cols, *sums)
    )
    means = (f"sum_{i} / mass AS mean_{i}" for i in range(dimension))
    covariance = (
        f"{correction} * (sum_{i}_{j} - sum_{i} * sum_{j} / mass) / mass + {int(i == j)} AS inv_{i}_{j}"
        for i, j in _upper_triangle_indices(dimension)
    )
    estimates = totals.selectExpr(
        "group", "n_points", "previous_log_det", *means, *covariance
    )
    return _invert_symmetric_matrix(estimates, dimension)


def _invert_symmetric_matrix(df: DataFrame, dimension: int) -> DataFrame:
    """Invert the symmetric matrix ``inv_i_j`` in place with the sweep operator and add ``log_det``."""

    def entry_col(i: int, j: int) -> str:
        return f"inv_{min(i, j)}_{max(i, j)}"

    def sweep_expr(i: int, j: int, k: int) -> str:
        if k not in (i, j):
            return f"{entry_col(i, j)} - {entry_col(i, k)} * {entry_col(k, j)} / {entry_col(k, k)}"
        return f"{-1 if i == j else entry_col(i, j)} / {entry_col(k, k)}"

    df = df.withColumn("log_det", F.lit(0.0))
    for k in range(dimension):
        updated_cols = {
            entry_col(i, j): F.expr(sweep_expr(i, j, k))
            for i, j in _upper_triangle_indices(dimension)
        }
        df = df.withColumns(
            {**updated_cols, "log_det": F.expr(f"log_det + ln({entry_col(k, k)})")}
        )
    return df.withColumns(
        {
            entry_col(i, j): F.expr(f"-{entry_col(i, j)}")
            for i, j in _upper_triangle_indices(dimension)
        }
    )
