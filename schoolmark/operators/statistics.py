"""Z-scores, outlier clipping, histograms and least squares.

These operators expect a few large groups, such as academic years. Group statistics are computed with partial
aggregation and broadcast for the join, so the input rows are never shuffled by group.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolmark.functions.numeric import flag, round_float_noise
from schoolmark.operators.joins import broadcast_if_small, lookup
from schoolmark.operators.reshape import union_all
from schoolmark.session import cut_lineage

_BASELINE_TYPE = "struct<mean:double,deviation:double,low:double,high:double>"


def group_zscore(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Add `zscore`, computed from each group's mean and population standard deviation.

    The z-score is null when all values in a group are equal. Group keys must not be null.
    """
    df = cut_lineage(df)
    joined = lookup(df, _compute_baselines(df, keys, value), keys)
    return joined.select(
        *df.columns, _zscore(F.col(value), F.col("_baseline")).alias("zscore")
    )


def standardize_columns(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Return a z-score expression for each column, computed over the whole table. Constant columns yield 0."""
    baselines = [
        F.struct(*map(F.lit, stats))
        for stats in df.agg(*map(_baseline, columns)).first()
    ]
    return [
        F.coalesce(_zscore(F.col(column), baseline.cast(_BASELINE_TYPE)), F.lit(0.0))
        for column, baseline in zip(columns, baselines, strict=True)
    ]


def sigma_clip(
    df: DataFrame, keys: Sequence[str], value: str, limit: float
) -> DataFrame:
    """Compute z-scores within each group before and after iterative sigma clipping.

    Each pass removes values more than `limit` standard deviations from the mean of the remaining values, until
    no outliers remain. Adds `zscore`, `clipped_zscore` and `removed_round` (the pass that removed the row, if any).

    The remaining values always form an interval, so each pass is a single aggregation over the same
    checkpoint, and a group has converged once neither its minimum nor its maximum is an outlier.
    """
    df = cut_lineage(df)
    value_expr = F.col(value)
    baseline = F.col("_baseline")

    def is_outlier(candidate: Column) -> Column:
        return flag(round_float_noise(F.abs(_zscore(candidate, baseline))) > limit) == 1

    passes = [_compute_baselines(df, keys, value)]
    has_outliers = is_outlier(baseline["low"]) | is_outlier(baseline["high"])
    is_inlier = _within_bounds(value_expr, baseline) & ~is_outlier(value_expr)
    while not (unconverged := passes[-1].where(has_outliers)).isEmpty():
        passes.append(
            _compute_baselines(
                lookup(df, unconverged, keys).where(is_inlier), keys, value
            )
        )

    all_baselines = union_all(
        baselines.withColumn("_pass", F.lit(n)) for n, baselines in enumerate(passes)
    )
    sorted_baselines = F.sort_array(F.collect_list(F.struct("_pass", baseline)))[
        "_baseline"
    ]
    histories = broadcast_if_small(
        all_baselines.groupBy(*keys).agg(sorted_baselines.alias("_history"))
    )
    initial_baseline = F.element_at("_history", 1)
    final_baseline = F.element_at("_history", -1)
    pass_count = F.size(
        F.filter(
            "_history", lambda pass_baseline: _within_bounds(value_expr, pass_baseline)
        )
    )
    return lookup(df, histories, keys).select(
        *df.columns,
        _zscore(value_expr, initial_baseline).alias("zscore"),
        F.when(~_within_bounds(value_expr, final_baseline), pass_count).alias(
            "removed_round"
        ),
        _zscore(value_expr, final_baseline).alias("clipped_zscore"),
    )


def histogram(df: DataFrame, value: str, bins: int) -> DataFrame:
    """Count values in equal-width bins between the minimum and maximum, including empty bins.

    Only the last bin includes its upper edge. If all values are equal, the range is that value +/- 0.5.
    """
    value_expr = F.col(value)
    values = cut_lineage(df.select(value).where(value_expr.isNotNull()))
    low, high = values.agg(F.min(value), F.max(value)).first()
    bin_ids = df.sparkSession.range(0 if low is None else bins, numPartitions=1)
    if low == high:
        low = (low or 0.0) - 0.5
        high = (high or 0.0) + 0.5

    bin_id = F.least(
        F.floor(
            round_float_noise(
                F.try_divide(bins * (value_expr - low), F.lit(high - low))
            )
        ),
        F.lit(bins - 1),
    )
    counts = values.groupBy(bin_id.alias("id")).count()
    bin_width = (high - low) / bins
    return bin_ids.join(counts, "id", "left").select(
        (F.col("id") + 1).cast("int").alias("bin_number"),
        round_float_noise(low + F.col("id") * bin_width).alias("bin_low"),
        round_float_noise(low + (F.col("id") + 1) * bin_width).alias("bin_high"),
        F.coalesce("count", F.lit(0)).alias("n"),
    )


def least_squares(df: DataFrame, predictors: Sequence[str], target: str) -> Column:
    """Regress `target` on the predictors with an intercept, and return the fitted value as an expression.

    The covariance matrix is computed in one aggregation. Using the pseudo-inverse gives exact fitted values even for
    constant or collinear predictors, where iterative solvers only approximate them. Inputs must not contain nulls.
    """
    columns = [*predictors, target]
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    means, has_variance, covariances = df.agg(
        F.array(*[F.avg(column) for column in columns]),
        F.array(*[F.min(column) < F.max(column) for column in predictors]),
        F.array(*[F.covar_pop(columns[i], columns[j]) for i, j in pairs]),
    ).first()

    fitted = F.lit(means[-1]).cast("double")
    active_idx = [i for i, is_varying in enumerate(has_variance) if is_varying]
    if not active_idx:
        return fitted

    cov_matrix = np.empty((len(columns), len(columns)))
    for (i, j), covariance in zip(pairs, covariances, strict=True):
        cov_matrix[i, j] = cov_matrix[j, i] = covariance
    scale = np.sqrt(cov_matrix.diagonal()[active_idx])
    correlation = cov_matrix[np.ix_(active_idx, active_idx)] / np.outer(scale, scale)
    slopes = (
        np.linalg.pinv(correlation, rcond=1e-12, hermitian=True)
        @ (cov_matrix[active_idx, -1] / scale)
        / scale
    )
    for i, slope in zip(active_idx, slopes, strict=True):
        fitted += float(slope) * (F.col(columns[i]) - means[i])
    return fitted


def _baseline(value: str) -> Column:
    return F.struct(F.avg(value), F.stddev_pop(value), F.min(value), F.max(value)).cast(
        _BASELINE_TYPE
    )


def _compute_baselines(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    return broadcast_if_small(
        df.groupBy(*keys).agg(_baseline(value).alias("_baseline"))
    )


def _within_bounds(value: Column, baseline: Column) -> Column:
    return value.between(baseline["low"], baseline["high"])


def _zscore(value: Column, baseline: Column) -> Column:
    # Floating-point error can give constant values a non-zero standard deviation, so compare min and max instead.
    has_variance = baseline["low"] < baseline["high"]
    return F.when(
        has_variance,
        F.nanvl(
            F.try_divide(value - baseline["mean"], baseline["deviation"]), F.lit(None)
        ),
    )
