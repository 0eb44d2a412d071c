"""Tables bucketed by team, so they can be aggregated and joined without a shuffle.

Picks are by far the largest table, and publishing groups them by team and joins them to league
members. With the same number of buckets, both tables are already co-partitioned for this. The
bucket key is league and team, since bucketing by league alone would put an open league in one task.

A bucketed table is a plain Parquet directory with one marker file, so other jobs can read it as
usual.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from dugout.rules import ENTRY_KEY
from dugout.storage import (
    create_if_absent,
    glob_paths,
    qualify_path,
    get_size_and_mtime,
)


def write_bucketed_by_team(df: DataFrame, path: str, num_buckets: int) -> DataFrame:
    """Write ``df`` as a new table with one file per bucket and return a bucketed scan of it."""
    spark = df.sparkSession
    writer = (
        df.repartition(num_buckets, *ENTRY_KEY)
        .write.bucketBy(num_buckets, *ENTRY_KEY)
        .sortBy(*ENTRY_KEY)
    )
    with _temporary_catalog_table(spark) as table_name:
        writer.saveAsTable(table_name, format="parquet", path=qualify_path(spark, path))
    create_if_absent(
        spark, f"{path}/_buckets-{num_buckets}-{get_size_and_mtime(spark, path)[0]}"
    )
    return read_bucketed_by_team(spark, path, df.schema.toNullable().toDDL())


def read_bucketed_by_team(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a bucketed table, or use a plain scan if it is unbucketed or files were added later.

    Do not union bucketed scans: Spark 4.1 incorrectly treats the result as still bucketed.
    """
    for marker in glob_paths(spark, f"{path}/_buckets-*"):
        num_buckets, expected_size = map(int, marker.rsplit("-", 2)[1:])
        if expected_size == get_size_and_mtime(spark, path)[0]:
            location = (
                qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
            )
            with _temporary_catalog_table(spark) as table_name:
                spark.sql(
                    f"CREATE TABLE {table_name} ({schema}) USING parquet LOCATION '{location}'"
                    f" CLUSTERED BY ({', '.join(ENTRY_KEY)}) INTO {num_buckets} BUCKETS"
                )
                return spark.table(table_name)
    return spark.read.schema(schema).parquet(path)


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark tracks bucketing only in its catalog. The table is external, so its files are kept.
    """
    table_name = f"by_team_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
