"""Window operators for short series, such as the gameweeks of one team or one player.

Each series is processed by a single task, so the partition keys must identify a series of bounded
length. Use ``dugout.operators.ranking`` for groups that grow with the data.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def _cumulative_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    window = Window.partitionBy(*keys).orderBy(*order)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def build_spine(df: DataFrame, output_col: str, length: int) -> DataFrame:
    """Repeat each row ``length`` times, numbering the copies from 1 in ``output_col``."""
    return df.withColumn(output_col, F.explode(F.sequence(F.lit(1), F.lit(length))))


def running_sum(value_col: str, keys: Sequence[str], order: Sequence[str]) -> Column:
    """Return the running sum, which is null where ``value_col`` is null and resumes afterwards."""
    return F.when(
        F.isnotnull(value_col), F.sum(value_col).over(_cumulative_window(keys, order))
    )


def forward_fill(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Fill nulls with the last non-null value in the series. Leading nulls are preserved."""
    window = _cumulative_window(keys, order)
    return df.withColumns(
        {name: F.last(name, ignorenulls=True).over(window) for name in columns}
    )


def number_runs(
    df: DataFrame,
    value_col: str,
    keys: Sequence[str],
    order: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Number the runs of consecutive equal, non-null values in each series, starting at 1."""
    previous_value = F.lag(value_col).over(Window.partitionBy(*keys).orderBy(*order))
    flagged_df = df.withColumn(output_col, ~previous_value.eqNullSafe(F.col(value_col)))
    return flagged_df.withColumn(
        output_col,
        F.count_if(output_col).over(_cumulative_window(keys, order)).cast("int"),
    )
