"""Skew handling: detect oversized groups so that no single task has to process one in full.

Nearly all leagues have a dozen members, and one shuffle by league is the cheapest way to handle
them. An open league can hold a third of all rows. Operators therefore count first, with a scan of
the key columns, and distribute only the oversized groups across multiple partitions.
"""

import math
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

from dugout.operators.lookups import with_join_hint
from dugout.sizes import get_row_bound
from dugout.storage import materialize, measure

GROUP_LIMIT_SETTING = "spark.dugout.maxGroupRows"
DEFAULT_GROUP_LIMIT = 250_000
TASK_LIMIT_SETTING = "spark.dugout.rowsPerTask"
DEFAULT_TASK_LIMIT = 500_000
BYTE_LIMIT_SETTING = "spark.dugout.maxFileBytes"
DEFAULT_BYTE_LIMIT = 128 << 20

Transform = Callable[[DataFrame], DataFrame]


def group_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows of one group that a single task may process."""
    return int(spark.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT)))


def byte_limit(spark: SparkSession) -> int:
    """Return the maximum size of a published file in bytes."""
    return int(spark.conf.get(BYTE_LIMIT_SETTING, str(DEFAULT_BYTE_LIMIT)))


def row_weight(df: DataFrame) -> Column:
    """Return each row's weight towards the group limit: 1, or more for rows with large strings."""
    spark, string_exprs = df.sparkSession, []
    for field in df.schema:
        if field.dataType == StringType():
            string_exprs.append(f"`{field.name}`")
        elif (
            isinstance(field.dataType, MapType)
            and field.dataType.valueType == StringType()
        ):
            string_exprs.append(f"array_join(map_values(`{field.name}`), '')")
    text_bytes = " + ".join(
        ["0L", *(f"zeroifnull(octet_length({expr}))" for expr in string_exprs)]
    )
    return F.expr(
        f"greatest(1d, ({text_bytes}) * {group_limit(spark)} / {byte_limit(spark)})"
    )


def num_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _task_count(spark: SparkSession, row_count: int) -> int:
    rows_per_task = int(spark.conf.get(TASK_LIMIT_SETTING, str(DEFAULT_TASK_LIMIT)))
    return max(num_shuffle_partitions(spark), math.ceil(row_count / rows_per_task))


def spread(df: DataFrame, *keys: str | Column, row_count: int = 0) -> DataFrame:
    """Repartition by ``keys`` with an explicit partition count, for small but expensive rows.

    Adaptive execution sizes partitions by bytes and would coalesce such rows into a few tasks. It
    never adds partitions either. If given, ``row_count`` is the number of rows the next step must
    hold. The partition count scales with it so that each task can sort or aggregate in memory.
    """
    return df.repartition(_task_count(df.sparkSession, row_count), *keys)


def partition_by_range(
    df: DataFrame,
    order: Sequence[str | Column],
    serial: str | None = None,
    row_count: int = 0,
) -> DataFrame:
    """Range-partition evenly by ``order`` and add the partition ID as ``_range``.

    If given, ``serial`` names a column of consecutive IDs within each partition, in sort order.
    Range boundaries are sampled, so the result is materialized to keep them stable across uses.
    The partition count scales with ``row_count``, as in ``spread``.
    """
    partitioned = df.repartitionByRange(_task_count(df.sparkSession, row_count), *order)
    if serial:
        partitioned = partitioned.sortWithinPartitions(*order)
        partitioned = partitioned.withColumn(serial, F.monotonically_increasing_id())
    return materialize(partitioned.withColumn("_range", F.spark_partition_id()))


class GroupSizes:
    """Lazily detects the values of ``keys`` whose row count exceeds the group limit.

    ``df`` need not be the DataFrame that is processed later. Any input with proportional group
    sizes works, and the stored source table is the cheapest to count. If ``df`` is pre-aggregated,
    ``weight`` names its count column. Counting is skipped if oversized groups are ruled out by the
    statistics collected when ``df`` was written, or by ``at_most``, an upper bound on group size.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        weight: str | None = None,
        at_most: int | None = None,
    ):
        self.keys = list(keys)
        self.limit = group_limit(df.sparkSession)
        self._counted, self._weight = df, weight
        self._bound = (
            at_most if weight or at_most is not None else get_row_bound(df, keys)
        )

    @property
    def oversized(self) -> DataFrame | None:
        """The oversized keys, with the number of ``_parts`` each needs; None if there are none."""
        return self._census[0]

    @property
    def parts(self) -> int:
        """The total number of partitions needed for all oversized groups."""
        return self._census[1]

    @property
    def oversized_rows(self) -> int:
        """An upper bound on the total number of counted rows in oversized groups."""
        return self.parts * self.limit

    @cached_property
    def _census(self) -> tuple[DataFrame | None, int]:
        if self._bound is not None and self._bound <= self.limit:
            return None, 0
        group_size = F.sum(self._weight) if self._weight else F.count("*")
        num_parts = F.ceil(group_size / self.limit).alias("_parts")
        oversized_groups = (
            self._counted.groupBy(self.keys).agg(num_parts).filter("_parts > 1")
        )
        if oversized_groups.isEmpty():
            return None, 0
        materialized, (total_parts,) = measure(oversized_groups, F.sum("_parts"))
        return with_join_hint(materialized), total_parts

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split ``df`` into regular and oversized groups; the latter is None if there are none."""
        if self.oversized is None:
            return df, None
        regular_df = df.join(self.oversized, self.keys, "left_anti")
        oversized_df = df.join(self.oversized, self.keys, "left_semi")
        return regular_df.select(df.columns), oversized_df.select(df.columns)

    def route(
        self, df: DataFrame, regular: Transform, oversized: Transform
    ) -> DataFrame:
        """Apply one transform to regular groups and an equivalent one to oversized groups."""
        if self.oversized is None:
            return regular(df)
        regular_df, oversized_df = self.split(materialize(df))
        return regular(regular_df).unionByName(oversized(oversized_df))

    def join(
        self,
        df: DataFrame,
        summary: DataFrame,
        how: str = "inner",
        also_on: Sequence[str] = (),
        row_count: int = 0,
    ) -> DataFrame:
        """Join ``df`` to a per-group summary, salting the keys of oversized groups.

        ``how`` may be any join type that drops unmatched summary rows. ``also_on`` lists additional
        join keys. Given the ``row_count`` of ``df``, both sides are repartitioned with ``spread``.
        """

        def join_sides(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
            if row_count:
                left, right = (
                    spread(side, *on, row_count=row_count) for side in (left, right)
                )
            return left.join(right, on, how)

        join_keys = [*self.keys, *also_on]
        if self.oversized is None:
            return join_sides(df, summary, join_keys)
        num_salts = F.coalesce("_parts", F.lit(1))
        hashable_columns = (
            name for name, data_type in df.dtypes if "map<" not in data_type
        )
        salted = df.join(self.oversized, self.keys, "left").withColumn(
            "_salt", F.pmod(F.xxhash64(*hashable_columns), num_salts)
        )
        replicated = summary.join(self.oversized, self.keys, "left").withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return join_sides(salted, replicated, [*join_keys, "_salt"]).drop(
            "_parts", "_salt"
        )
