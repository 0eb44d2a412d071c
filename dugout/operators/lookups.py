"""Join hints that broadcast a table only when it is known to be small."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.sizes import get_row_bound_or_count

BROADCAST_LIMIT_SETTING = "spark.dugout.maxBroadcastRows"
DEFAULT_BROADCAST_LIMIT = 1_000_000


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows that may be broadcast."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def with_join_hint(df: DataFrame, no_larger_than: DataFrame | None = None) -> DataFrame:
    """Hint the small side of a join: broadcast if within the row limit, sort-merge otherwise.

    Spark's size estimates ignore the rows added by ``explode``, so without a hint it may mistake
    exploded line-ups for the smaller side. ``no_larger_than`` is a materialized DataFrame whose row
    count is an upper bound for ``df``, which avoids computing ``df`` just to count it.
    """
    limit = broadcast_limit(df.sparkSession)
    df_to_count = df if no_larger_than is None else no_larger_than
    return (
        F.broadcast(df)
        if get_row_bound_or_count(df_to_count) <= limit
        else df.hint("merge")
    )
