"""Sum expressions that return 0 instead of null for empty input."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(column: str, where: Column | None = None) -> Column:
    """Sum a column, optionally over only the rows that match a condition."""
    return F.zeroifnull(
        F.sum(column if where is None else F.when(where, F.col(column)))
    )


def sum_points_in_range(
    weeks_col: str, start_gw: Column, stop_gw: Column | None = None
) -> Column:
    """Sum an array of (gw, points) from ``start_gw`` (inclusive) to ``stop_gw`` (exclusive).

    The range has no upper bound if ``stop_gw`` is omitted or null.
    """

    def add_if_in_range(acc: Column, week: Column) -> Column:
        in_range = week.gw >= start_gw
        if stop_gw is not None:
            in_range &= stop_gw.isNull() | (week.gw < stop_gw)
        return F.when(in_range, acc + week.points).otherwise(acc)

    return F.zeroifnull(F.aggregate(weeks_col, F.lit(0).cast("long"), add_if_in_range))
