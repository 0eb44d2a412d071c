"""Weighted isotonic regression for many curves at once."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.operators.ranking import running_sum
from dugout.operators.skew import GroupSizes, group_limit
from dugout.storage import materialize


def _pool_violators(
    points: DataFrame, group: Sequence[str], x: str, y: str, weight: str, name: str
) -> DataFrame:
    """Add a non-increasing fit as column ``name`` using pool adjacent violators (PAVA)."""

    def fit_curve(curve: pd.DataFrame) -> pd.DataFrame:
        curve = curve.sort_values(x)
        means, weights, lengths = [], [], []
        for mean, pool_weight in zip(curve[y], curve[weight]):
            length = 1
            while means and means[-1] <= mean:
                prev_weight = weights.pop()
                mean = (means.pop() * prev_weight + mean * pool_weight) / (
                    prev_weight + pool_weight
                )
                pool_weight = prev_weight + pool_weight
                length = lengths.pop() + length
            means.append(mean)
            weights.append(pool_weight)
            lengths.append(length)
        return curve.assign(**{name: np.repeat(means, lengths)})

    return points.groupBy(*group).applyInPandas(
        fit_curve, points.withColumn(name, F.col(y)).schema
    )


def _merge_adjacent_fits(
    pools_df: DataFrame, group: Sequence[str], merge_round: int
) -> DataFrame:
    """Merge each pair of adjacent fits, where each fit covers ``2 ** merge_round`` ranges of x.

    The left fit's lowest pools and the right fit's highest pools merge into one. At the merged
    level, the weighted increase on the left equals the weighted decrease on the right. That level
    is found using running sums ordered by level.
    """
    pair_keys = [*group, "_pair"]
    paired_df = pools_df.withColumn("_pair", F.shiftright("_stretch", merge_round + 1))
    paired_df = paired_df.withColumn(
        "_left", F.shiftright("_stretch", merge_round) % 2 == 0
    )
    sizes = GroupSizes(paired_df, pair_keys)

    cumulative_df = paired_df.selectExpr(
        "*", "if(_left, _weight, -_weight) AS _weights"
    )
    cumulative_df = cumulative_df.withColumn("_masses", F.expr("_weights * _level"))
    for name in ("_weights", "_masses"):
        cumulative_df = materialize(
            running_sum(cumulative_df, pair_keys, ["_level", "_stretch", "_pool"], name)
        )
    right_totals_df = paired_df.groupBy(pair_keys).agg(
        F.expr("sum(if(_left, 0, _weight)) AS _right_weight"),
        F.expr("sum(if(_left, 0, _weight * _level)) AS _right_mass"),
    )
    is_lower_bound = "_level * (_right_weight + _weights) <= _right_mass + _masses"
    lower_bounds_df = (
        sizes.join(cumulative_df, right_totals_df)
        .where(is_lower_bound)
        .groupBy(pair_keys)
        .agg(F.expr("max(_level) _floor"))
    )

    violators_df = sizes.join(paired_df, lower_bounds_df).where(
        "_left = (_level <= _floor)"
    )
    merged_levels_df = violators_df.groupBy(pair_keys).agg(
        F.expr("sum(_weight * _level) / sum(_weight) AS _merged")
    )
    clamped_level = F.expr(
        "if(_left, greatest(_level, _merged), least(_level, _merged))"
    )
    return (
        sizes.join(paired_df, merged_levels_df, "left")
        .withColumn("_level", clamped_level)
        .select(pools_df.columns)
    )


def fit_non_increasing(
    points: DataFrame, group: Sequence[str], x: str, y: str, weight: str, name: str
) -> DataFrame:
    """Add each group's non-increasing least-squares fit of ``y`` on the integer column ``x``.

    ``points`` has one row per group and ``x``. Violators can be pooled in any order, so ranges of
    ``x`` are fitted in parallel and then merged pairwise. The fit is exact, and no task receives
    more rows of a curve than the group limit, regardless of the number of pools.
    """
    points, limit = materialize(points), group_limit(points.sparkSession)
    min_x, max_x = (bound or 0 for bound in points.agg(F.min(x), F.max(x)).first())
    if max_x - min_x < limit:
        return _pool_violators(points, group, x, y, weight, name)
    pool_keys = [*group, "_stretch", "_pool"]
    ranged_df = points.withColumn("_stretch", F.floor((F.col(x) - min_x) / limit))
    fitted_df = materialize(
        _pool_violators(ranged_df, [*group, "_stretch"], x, y, weight, "_pool")
    )
    pools_df = fitted_df.groupBy(pool_keys).agg(
        F.sum(weight).alias("_weight"), F.col("_pool").alias("_level")
    )
    for merge_round in range(((max_x - min_x) // limit).bit_length()):
        pools_df = _merge_adjacent_fits(materialize(pools_df), group, merge_round)
    return fitted_df.join(pools_df, pool_keys).select(
        *points.columns, F.col("_level").alias(name)
    )
