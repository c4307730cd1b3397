"""Per-group minimum covariance determinant (MCD) estimation using DataFrame operations.

A group's estimate is the mean and covariance of the subset of its points whose covariance has the smallest
determinant, which makes it robust to outliers. It is computed with concentration steps (Rousseeuw and Van Driessen,
1999): select the points nearest to the current estimate, then refit on them. The search starts at the coordinate-wise
median. A floor is added to each variance, as in the regularised form of Boudt et al. (2020), so that a near-constant
feature cannot make the covariance singular.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    broadcast,
    col,
    count,
    expr,
    floor,
    least,
    lit,
    log,
    log1p,
    struct,
    transform,
    when,
)

from tallyhouse.plans.frames import (
    MAX_BROADCAST_ROWS,
    materialize,
    with_columns_evaluated_once,
)

# Points are ranked by log-scale distance bucket (ring), with this many buckets per factor of e in squared distance.
_RINGS = 8
# Stop iterating once the mean log determinant decreases by less than this.
_TOLERANCE = 0.01


def fit_robust_covariance(
    points: DataFrame,
    std_floors: Sequence[float],
    support: float = 0.75,
    min_points: int = 50,
    max_steps: int = 10,
) -> DataFrame:
    """Fit ``centre``, row-major ``precision`` and ``log_determinant`` for each ``group`` of at least ``min_points``.

    ``points`` has a ``group`` column and a ``point`` array with one value per standard deviation in ``std_floors``.
    ``support`` is the fraction of each group used for its estimate. Every step scans all points but shuffles only sums
    per group and distance bucket, so group size is unbounded. A small result is returned with a broadcast hint.
    """
    estimates = materialize(_initial_estimates(points, std_floors, min_points))
    can_broadcast = estimates.count() * len(std_floors) <= MAX_BROADCAST_ROWS
    moment_aggs = _moment_aggregates(len(std_floors))
    bucket = floor(log1p(squared_mahalanobis_distance(len(std_floors))) * _RINGS).alias(
        "ring"
    )
    objective = math.inf
    for _ in range(max_steps):
        bucket_sums = (
            points.join(broadcast(estimates) if can_broadcast else estimates, "group")
            .groupBy("group", bucket)
            .agg(*moment_aggs)
        )
        estimates = materialize(
            _estimate_from_inner_rings(bucket_sums, std_floors, support)
        )
        previous_objective = objective
        objective = estimates.agg(avg("log_determinant")).first()[0]
        if objective is None or previous_objective - objective < _TOLERANCE:
            break
    return broadcast(estimates) if can_broadcast else estimates


def squared_mahalanobis_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of ``point`` from the estimate in the same row."""
    offset = [f"(point[{axis}] - centre[{axis}])" for axis in range(dimensions)]
    terms = (
        f"{1 if row == column else 2} * precision[{row * dimensions + column}] * {offset[row]} * {offset[column]}"
        for row, column in _axis_pairs(dimensions)
    )
    return F.abs(expr(" + ".join(terms)))


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Return the chi-square quantile using the Wilson-Hilferty cube-root approximation."""
    return (
        degrees_of_freedom
        * _cube_root_of_chi_square(degrees_of_freedom).inv_cdf(probability) ** 3
    )


def _cube_root_of_chi_square(degrees_of_freedom: int) -> NormalDist:
    variance = 2 / (9 * degrees_of_freedom)
    return NormalDist(1 - variance, math.sqrt(variance))


def _consistency_factor(support: float, dimensions: int) -> float:
    """Return the factor that corrects the downward bias of a covariance fitted on a trimmed normal population."""
    cutoff = chi_square_quantile(support, dimensions)
    return support / _cube_root_of_chi_square(dimensions + 2).cdf(
        math.cbrt(cutoff / (dimensions + 2))
    )


def _axis_pairs(dimensions: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(dimensions), 2))


def _moment_aggregates(dimensions: int) -> list[Column]:
    return [
        count("*").alias("n"),
        *(expr(f"sum(point[{axis}]) AS sum_{axis}") for axis in range(dimensions)),
        *(
            expr(f"sum(point[{a}] * point[{b}]) AS sum_{a}_{b}")
            for a, b in _axis_pairs(dimensions)
        ),
    ]


def _initial_estimates(
    points: DataFrame, std_floors: Sequence[float], min_points: int
) -> DataFrame:
    """Initialise with the medians and a diagonal covariance from the IQR (1.349 standard deviations)."""
    axes = range(len(std_floors))
    quartiles = (
        expr(
            f"percentile_approx(point[{axis}], array(0.25, 0.5, 0.75), 200) AS q{axis}"
        )
        for axis in axes
    )
    groups = (
        points.groupBy("group")
        .agg(count("*").alias("n"), *quartiles)
        .filter(col("n") >= min_points)
    )
    covariance = [
        [f"pow((q{a}[2] - q{a}[0]) / 1.349, 2)" if a == b else "0D" for b in axes]
        for a in axes
    ]
    return _build_estimates(
        groups, [f"q{axis}[1]" for axis in axes], covariance, std_floors
    )


def _estimate_from_inner_rings(
    bucket_sums: DataFrame, std_floors: Sequence[float], support: float
) -> DataFrame:
    """Refit on the nearest ``support`` fraction of each group, giving the boundary bucket a partial weight."""
    axes = range(len(std_floors))
    group_window = Window.partitionBy("group")
    remaining_count = (
        support * F.sum("n").over(group_window)
        - F.sum("n").over(group_window.orderBy("ring"))
        + col("n")
    )
    weighted = bucket_sums.withColumn(
        "weight", least(remaining_count / col("n"), lit(1.0))
    ).filter(col("weight") > 0)
    means = weighted.groupBy("group").agg(
        *(
            expr(f"sum(weight * {name}) / sum(weight * n)").alias(
                name.replace("sum", "mean")
            )
            for name in bucket_sums.columns
            if name.startswith("sum")
        )
    )
    factor = _consistency_factor(support, len(std_floors))
    covariance = [
        [
            f"{factor}D * (mean_{min(a, b)}_{max(a, b)} - mean_{a} * mean_{b})"
            for b in axes
        ]
        for a in axes
    ]
    return _build_estimates(
        means, [f"mean_{axis}" for axis in axes], covariance, std_floors
    )


def _build_estimates(
    groups: DataFrame,
    centre: list[str],
    covariance: list[list[str]],
    std_floors: Sequence[float],
) -> DataFrame:
    entries = (
        f"{entry} + {std_floors[row] ** 2}D" if row == column else entry
        for row, row_entries in enumerate(covariance)
        for column, entry in enumerate(row_entries)
    )
    inverted = with_columns_evaluated_once(
        groups,
        inverse=_invert_matrix(expr(f"array({', '.join(entries)})"), len(std_floors)),
    )
    return inverted.selectExpr(
        "group",
        f"array({', '.join(centre)}) AS centre",
        "inverse.matrix AS precision",
        "inverse.log_determinant",
    )


def _invert_matrix(matrix: Column, size: int) -> Column:
    """Invert a matrix by in-place Gauss-Jordan elimination. A positive definite matrix needs no pivot search."""

    def build_state(entries: Column, log_determinant: Column) -> Column:
        return struct(entries.alias("matrix"), log_determinant.alias("log_determinant"))

    def eliminate(state: Column, axis: Column) -> Column:
        entries = state["matrix"]
        pivot = entries[axis * (size + 1)]

        def update_entry(entry: Column, index: Column) -> Column:
            row = (index / size).cast("int")
            column = index % size
            return (
                when((row == axis) & (column == axis), 1 / pivot)
                .when(row == axis, entry / pivot)
                .when(column == axis, -entry / pivot)
                .otherwise(
                    entry
                    - entries[row * size + axis] * entries[axis * size + column] / pivot
                )
            )

        return build_state(
            transform(entries, update_entry), state["log_determinant"] + log(pivot)
        )

    return aggregate(lit(list(range(size))), build_state(matrix, lit(0.0)), eliminate)
