"""Exact ranks and running aggregates within groups of any size.

Small groups use a plain window function. Oversized groups are range-partitioned by their sort
order; each range is ranked independently and then offset by the totals of the preceding ranges.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dugout.operators.lookups import with_join_hint
from dugout.operators.skew import GroupSizes, partition_by_range, spread
from dugout.storage import materialize

Order = Sequence[str | Column]

# Identifies a group's rows within one range. Group keys are packed in a struct for null-safe joins.
_RANGE_KEY = ["_group", "_range"]


@dataclass(frozen=True)
class _Aggregator:
    """An aggregate function and a function that combines two of its partial results."""

    aggregate: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]


_SUM = _Aggregator(F.sum, operator.add)
_MAX = _Aggregator(F.max, F.greatest)


def _running_aggregate_by_range(
    df: DataFrame,
    group: Sequence[str],
    order: Order,
    name: str,
    aggregator: _Aggregator,
    row_count: int,
) -> DataFrame:
    """Replace the column ``name`` with its running aggregate, splitting each group across tasks."""
    ranged_df = partition_by_range(df, [*group, *order], row_count=row_count)
    ranged_df = ranged_df.withColumn("_group", F.struct(*group))
    preceding_window = Window.partitionBy("_group").orderBy("_range")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_agg_df = (
        ranged_df.groupBy(_RANGE_KEY)
        .agg(aggregator.aggregate(name).alias(name))
        .select(
            *_RANGE_KEY,
            aggregator.aggregate(name).over(preceding_window).alias("_carried")
        )
    )
    cumulative_window = (
        Window.partitionBy(_RANGE_KEY)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        ranged_df.join(preceding_agg_df, _RANGE_KEY)
        .withColumn(name, aggregator.aggregate(name).over(cumulative_window))
        .withColumn(
            name, F.coalesce(aggregator.combine(F.col("_carried"), F.col(name)), name)
        )
        .select(df.columns)
    )


@dataclass(frozen=True)
class RowNumber:
    """Numbers rows from 1 by ``order``, which must have no ties. Rows failing ``among`` get null."""

    order: Order
    among: Column | None = None

    def _counts(self) -> Column:
        return F.lit(True) if self.among is None else self.among

    def by_window(self, df: DataFrame, group: Sequence[str], name: str) -> DataFrame:
        window = Window.partitionBy(*group).orderBy(*self.order)
        row_number = F.count_if(self._counts()).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return df.withColumn(name, F.when(self._counts(), row_number))

    def by_ranges(
        self, df: DataFrame, group: Sequence[str], name: str, row_count: int = 0
    ) -> DataFrame:
        partition_keys = [*group, self._counts()]
        ranged_df = partition_by_range(
            df, [*partition_keys, *self.order], serial="_serial", row_count=row_count
        )
        ranged_df = ranged_df.withColumn("_group", F.struct(*partition_keys))
        last_row_number = F.sum("rows").over(
            Window.partitionBy("_group").orderBy("_range")
        )
        offsets_df = (
            ranged_df.groupBy(_RANGE_KEY)
            .agg(F.count("*").alias("rows"), F.max("_serial").alias("last_serial"))
            .select(
                *_RANGE_KEY, (last_row_number - F.col("last_serial")).alias("_shift")
            )
        )
        row_number = F.when(self._counts(), F.expr("_serial + _shift")).alias(name)
        return ranged_df.join(
            with_join_hint(materialize(offsets_df)), _RANGE_KEY
        ).select(*df.columns, row_number)


@dataclass(frozen=True)
class TiedRank:
    """Ranks rows by one column, descending by default. Null values get a null rank.

    Ties get their minimum rank, or their average rank if ``average`` is set. In an oversized group
    only the distinct values are ranked, and the ranks are then joined back to the rows.
    """

    value: str
    ascending: bool = False
    average: bool = False

    def _order(self) -> Column:
        return (
            F.asc_nulls_last(self.value)
            if self.ascending
            else F.desc_nulls_last(self.value)
        )

    def _shared(self, min_rank: Column, max_rank: Column) -> Column:
        rank = (min_rank + max_rank) / 2 if self.average else min_rank
        return F.when(F.isnotnull(self.value), rank)

    def by_window(self, df: DataFrame, group: Sequence[str], name: str) -> DataFrame:
        window = Window.partitionBy(*group).orderBy(self._order())
        min_rank = F.rank().over(window).cast("long")
        return df.withColumn(name, self._shared(min_rank, F.count("*").over(window)))

    def by_ranges(
        self, df: DataFrame, group: Sequence[str], name: str, row_count: int = 0
    ) -> DataFrame:
        ties_df = materialize(
            df.groupBy(*group, self.value).agg(F.count("*").alias("_tied"))
        )
        join_key = F.struct(*group, self.value).alias("_tie")
        counts_df = ties_df.withColumn("_last", F.col("_tied"))
        ranks_df = _running_aggregate_by_range(
            counts_df, group, [self._order()], "_last", _SUM, row_count
        ).select(
            join_key,
            self._shared(F.expr("_last - _tied + 1"), F.col("_last")).alias(name),
        )
        sizes = GroupSizes(ties_df.select(join_key, "_tied"), ["_tie"], weight="_tied")
        return sizes.join(df.select("*", join_key), materialize(ranks_df), "left").drop(
            "_tie"
        )


Rank = RowNumber | TiedRank


def with_ranks(
    df: DataFrame,
    group: Sequence[str],
    ranks: Mapping[str, Rank | Column],
    sizes: GroupSizes | None = None,
    row_count: int = 0,
) -> DataFrame:
    """Add the named rank columns within each group, in the order given.

    A rank may reference earlier columns, and plain column expressions may appear between ranks.
    Integer ranks are bigint and average ranks are double. ``sizes`` may be keyed by any subset of
    ``group`` and is computed from ``df`` if omitted. If ``row_count`` is given, small groups are
    repartitioned with ``spread``, because each rank adds a sort and a task holds all of those sorts
    at once.
    """

    def add_ranks(subset_df: DataFrame, oversized: bool = False) -> DataFrame:
        if row_count and not oversized:
            subset_df = spread(subset_df, *group, row_count=row_count)
        for name, rank in ranks.items():
            if isinstance(rank, Column):
                subset_df = subset_df.withColumn(name, rank)
            elif oversized:
                subset_df = rank.by_ranges(subset_df, group, name, sizes.oversized_rows)
            else:
                subset_df = rank.by_window(subset_df, group, name)
        return subset_df

    sizes = sizes or GroupSizes(df, group)
    return sizes.route(
        df, add_ranks, lambda oversized_df: add_ranks(oversized_df, oversized=True)
    )


def running_max(
    df: DataFrame,
    group: Sequence[str],
    order: Order,
    name: str,
    sizes: GroupSizes | None = None,
) -> DataFrame:
    """Replace the column ``name`` with its running maximum within each group."""
    return _running(df, group, order, name, _MAX, sizes or GroupSizes(df, group))


def running_sum(
    df: DataFrame, group: Sequence[str], order: Order, name: str
) -> DataFrame:
    """Replace the column ``name`` with its running sum within each group."""
    return _running(df, group, order, name, _SUM, GroupSizes(df, group))


def _running(
    df: DataFrame,
    group: Sequence[str],
    order: Order,
    name: str,
    aggregator: _Aggregator,
    sizes: GroupSizes,
) -> DataFrame:
    window = (
        Window.partitionBy(*group)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return sizes.route(
        df,
        lambda small_df: small_df.withColumn(
            name, aggregator.aggregate(name).over(window)
        ),
        lambda oversized_df: _running_aggregate_by_range(
            oversized_df, group, order, name, aggregator, sizes.oversized_rows
        ),
    )


def medians_from_histogram(
    histogram_df: DataFrame, group: Sequence[str], value_col: str, name: str
) -> DataFrame:
    """Compute each group's exact median from one row per distinct value with its ``count``."""
    totals_df = histogram_df.groupBy(*group).agg(F.sum("count").alias("_total"))
    cumulative_df = running_sum(
        histogram_df.withColumn("_last", F.col("count")), group, [value_col], "_last"
    )
    joined_df = GroupSizes(histogram_df, group).join(cumulative_df, totals_df)
    middle_values_df = joined_df.filter(
        "2 * _last >= _total AND 2 * (_last - count) <= _total"
    )
    return middle_values_df.groupBy(*group).agg(F.avg(value_col).alias(name))
