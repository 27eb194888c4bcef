"""Minimum covariance determinant (MCD) estimation for many cohorts at once, using DataFrame operations.

The estimate is the mean and covariance of the subset of a cohort whose covariance has the smallest
determinant. It is found by concentration steps (Rousseeuw and Van Driessen, 1999): select the points
nearest to the current estimate, refit on them, and repeat. The fit is initialized from both the sample
moments and the medians, and the result with the smaller determinant is kept. A floor on each variance
keeps the covariance invertible when a feature is constant for most points.

Each step is a single pass. Points are pre-aggregated into narrow distance bins before the shuffle, so large
cohorts do not cause skew, and the estimates stay in a DataFrame to scale to any number of cohorts.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.operators.relational import first_per_key
from clickloom.sources.scratch import materialize

_BINS_PER_DOUBLING = 16
_MAX_ITERATIONS = 12
_CONVERGENCE_TOLERANCE = 0.03
_MAX_BROADCAST_ESTIMATES = 100_000
_STANDARD_NORMAL_IQR = 1.349


def fit(
    points: DataFrame, stddev_floors: Sequence[float], support_fraction: float = 0.75
) -> DataFrame:
    """Fit one MCD estimate per ``cohort`` of ``points``, using the feature columns ``x0``, ``x1``, ...

    ``stddev_floors`` holds each feature's minimum standard deviation, and ``support_fraction`` is the fraction
    of a cohort included in the estimate. Use the result with :func:`with_estimates` and :func:`squared_distance`.
    """
    # An initial estimate is not the covariance of a support subset, so its determinant is not comparable.
    initial_metrics = dict.fromkeys(("log_det", "gain"), F.lit(math.inf))
    estimates = materialize(
        _factorize_covariances(
            _compute_initial_estimates(points, len(stddev_floors)), stddev_floors
        ).withColumns(initial_metrics)
    )
    is_improving = F.col("gain") > _CONVERGENCE_TOLERANCE
    for _ in range(_MAX_ITERATIONS):
        if estimates.where(is_improving).isEmpty():
            break
        updated = _factorize_covariances(
            _run_concentration_step(
                points,
                estimates.where(is_improving),
                len(stddev_floors),
                support_fraction,
            ),
            stddev_floors,
        )
        estimates = materialize(
            updated.unionByName(estimates.where(~is_improving)).hint("rebalance")
        )
    return materialize(first_per_key(estimates, ["cohort"], "log_det", "start"))


def with_estimates(points: DataFrame, estimates: DataFrame) -> DataFrame:
    """Join ``estimates`` on ``cohort``, broadcasting them if they are small enough.

    Otherwise use a shuffle join and rely on Spark to split skewed cohorts.
    """
    can_broadcast = estimates.count() <= _MAX_BROADCAST_ESTIMATES
    return points.join(F.broadcast(estimates) if can_broadcast else estimates, "cohort")


def with_cholesky_factors(
    df: DataFrame, stddev_floor_exprs: Sequence[str]
) -> DataFrame:
    """Add the Cholesky factor ``l`` of each row's covariance and its inverse ``w``, with floors given as SQL."""
    n_features = len(stddev_floor_exprs)

    def build_residual_expr(i: int, j: int) -> str:
        return " - ".join([f"c{i}_{j}", *(f"l{i}_{k} * l{j}_{k}" for k in range(j))])

    df = df.drop(*(f"w{i}_{j}" for i, j in _lower_triangle_indices(n_features)))
    for j, floor in enumerate(stddev_floor_exprs):
        df = df.selectExpr(
            "*",
            f"sqrt(greatest({build_residual_expr(j, j)}, 0) + pow({floor}, 2)) AS l{j}_{j}",
        )
        factor_column = (
            f"({build_residual_expr(i, j)}) / l{j}_{j} AS l{i}_{j}"
            for i in range(j + 1, n_features)
        )
        inverse_row = (
            f"-({' + '.join(f'l{j}_{k} * w{k}_{i}' for k in range(i, j))}) / l{j}_{j} AS w{j}_{i}"
            for i in range(j)
        )
        df = df.selectExpr(
            "*", *factor_column, *inverse_row, f"1 / l{j}_{j} AS w{j}_{j}"
        )
    return df


def squared_distance(n_features: int) -> Column:
    """Return the squared Mahalanobis distance between each point and the estimate joined to its row."""
    whitened = (
        " + ".join(f"w{i}_{j} * (x{j} - m{j})" for j in range(i + 1))
        for i in range(n_features)
    )
    return F.expr(" + ".join(f"pow({term}, 2)" for term in whitened))


def _lower_triangle_indices(size: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(size) for j in range(i + 1)]


def _compute_initial_estimates(points: DataFrame, n_features: int) -> DataFrame:
    """Compute two initial estimates per cohort, each with means ``m<i>`` and covariances ``c<i>_<j>``."""
    by_cohort = points.groupBy("cohort")
    moment_estimates = by_cohort.agg(
        *(F.avg(f"x{i}").alias(f"m{i}") for i in range(n_features)),
        *(
            F.expr(f"avg(x{i} * x{j}) - avg(x{i}) * avg(x{j}) AS c{i}_{j}")
            for i, j in _lower_triangle_indices(n_features)
        ),
    )
    # Rounding bounds the number of distinct values that the exact percentile has to track.
    rounded = (F.rint(100 * F.col(f"x{i}")) / 100 for i in range(n_features))
    quartiles = by_cohort.agg(
        *(
            F.percentile(x, [0.25, 0.5, 0.75]).alias(f"q{i}")
            for i, x in enumerate(rounded)
        )
    )
    variances = [
        f"pow((q{i}[2] - q{i}[0]) / {_STANDARD_NORMAL_IQR}D, 2)"
        for i in range(n_features)
    ]
    covariances = (
        f"{variances[i] if i == j else '0D'} AS c{i}_{j}"
        for i, j in _lower_triangle_indices(n_features)
    )
    median_estimates = quartiles.selectExpr(
        "cohort", *(f"q{i}[1] AS m{i}" for i in range(n_features)), *covariances
    )
    estimates = moment_estimates.withColumn("start", F.lit("moments")).unionByName(
        median_estimates.withColumn("start", F.lit("medians"))
    )
    return estimates.withColumn("earlier_log_det", F.lit(None).cast("double"))


def _run_concentration_step(
    points: DataFrame, estimates: DataFrame, n_features: int, support_fraction: float
) -> DataFrame:
    """Compute the moments of each cohort's nearest points. The bin at the support cutoff gets a fractional weight."""
    group_keys = ["cohort", "start", "earlier_log_det"]
    terms = {"n": "1"} | {f"s{i}": f"x{i}" for i in range(n_features)}
    terms |= {
        f"s{i}_{j}": f"x{i} * x{j}" for i, j in _lower_triangle_indices(n_features)
    }
    distance_bin = F.floor(
        _BINS_PER_DOUBLING * F.log2(squared_distance(n_features) + 1e-6)
    ).alias("bin")
    bins = (
        with_estimates(
            points, estimates.withColumnRenamed("log_det", "earlier_log_det")
        )
        .groupBy(*group_keys, distance_bin)
        .agg(*(F.expr(f"sum({term}) AS {name}") for name, term in terms.items()))
    )
    cohort_window = Window.partitionBy(*group_keys)
    remaining_support = F.ceil(support_fraction * F.sum("n").over(cohort_window)) - (
        F.sum("n").over(cohort_window.orderBy("bin")) - F.col("n")
    )
    weighted_bins = bins.withColumn(
        "weight", F.least(remaining_support / F.col("n"), F.lit(1.0))
    ).where("weight > 0")
    averages = (
        F.expr(f"sum(weight * {name}) / sum(weight * n) AS {name}")
        for name in terms
        if name != "n"
    )
    correction = _consistency_factor(n_features, support_fraction)
    return (
        weighted_bins.groupBy(*group_keys)
        .agg(*averages)
        .selectExpr(
            *group_keys,
            *(f"s{i} AS m{i}" for i in range(n_features)),
            *(
                f"{correction}D * (s{i}_{j} - s{i} * s{j}) AS c{i}_{j}"
                for i, j in _lower_triangle_indices(n_features)
            ),
        )
    )


def _factorize_covariances(
    moments: DataFrame, stddev_floors: Sequence[float]
) -> DataFrame:
    """Add the ``log_det`` and inverse Cholesky factor ``w`` of each covariance matrix."""
    n_features = len(stddev_floors)
    moments = with_cholesky_factors(moments, [f"{floor}D" for floor in stddev_floors])
    log_det = " + ".join(f"2 * ln(l{i}_{i})" for i in range(n_features))
    matrix_columns = (
        f"{prefix}{i}_{j}"
        for prefix in "cw"
        for i, j in _lower_triangle_indices(n_features)
    )
    output_columns = [
        "cohort",
        "start",
        *(f"m{i}" for i in range(n_features)),
        *matrix_columns,
    ]
    return moments.selectExpr(
        *output_columns,
        f"{log_det} AS log_det",
        f"earlier_log_det - ({log_det}) AS gain",
    )


def _consistency_factor(n_features: int, support_fraction: float) -> float:
    """Return the factor that corrects the covariance underestimate caused by trimming normally distributed data."""
    if support_fraction >= 1:
        return 1.0
    low, high = 0.0, 10.0 * n_features + 50
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (
            (mid, high)
            if _chi_square_cdf(mid, n_features) < support_fraction
            else (low, mid)
        )
    return support_fraction / _chi_square_cdf(high, n_features + 2)


def _chi_square_cdf(x: float, degrees_of_freedom: int) -> float:
    powers = (degrees_of_freedom / 2 + k for k in range(400))
    return sum(
        math.exp(power * math.log(x / 2) - x / 2 - math.lgamma(power + 1))
        for power in powers
    )
