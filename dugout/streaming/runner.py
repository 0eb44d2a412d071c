"""Helpers for reading stored tables as streams and writing streams to stored tables."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from dugout.sinks.keyed_table import KeyedTable
from dugout.sources.tables import Table
from dugout.storage import glob_paths, get_size_and_mtime, temporary_tables

BACKFILL_BATCHES = 3
BATCH_LIMIT_SETTING = "spark.dugout.maxBatchBytes"
DEFAULT_BATCH_LIMIT = 64 << 30


def read_table_stream(
    spark: SparkSession,
    table: Table,
    data_dir: str,
    work_dir: str,
    num_batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Stream a stored table in about ``num_batches`` micro-batches, subject to a batch byte limit.

    A directory is streamed in place, so later runs pick up newly added files. A single file cannot
    span micro-batches, so it is split into staging files in ``work_dir`` and restaged whenever it
    changes. The same applies to the current version of a versioned table. Restaging redelivers all
    rows, which is safe because every stream deduplicates its input.
    """
    current_path = stream_path = table.location(spark, data_dir)
    if current_path != table.path(data_dir) or not glob_paths(
        spark, f"{current_path}/*"
    ):
        staging_dir = f"{work_dir}/backlog/{table.name}"
        size, mtime = get_size_and_mtime(spark, current_path)
        current_path = f"{staging_dir}/{mtime}-{size}"
        stream_path = f"{staging_dir}/*"
        if not glob_paths(spark, f"{current_path}/_SUCCESS"):
            df = table.read(spark, data_dir)
            writer = df.write.option(
                "maxRecordsPerFile", math.ceil(df.count() / num_batches)
            )
            writer.parquet(current_path, mode="append")
    max_batch_bytes = int(spark.conf.get(BATCH_LIMIT_SETTING, str(DEFAULT_BATCH_LIMIT)))
    target_batch_bytes = get_size_and_mtime(spark, current_path)[0] // num_batches + 1
    reader = spark.readStream.schema(table.schema)
    return reader.option(
        "maxBytesPerTrigger", min(target_batch_bytes, max_batch_bytes)
    ).parquet(stream_path)


def process_available_batches(
    stream: DataFrame, work_dir: str, batch_fn: Callable[[DataFrame, int], None]
) -> None:
    """Process all data available since the last checkpoint in ``work_dir``, then stop.

    ``batch_fn`` receives each micro-batch's new or updated rows and its batch ID. An interrupted
    batch is replayed with the same ID, so ``batch_fn`` must commit under that ID and read its tables
    as they were before that batch. Anything it materializes is released when the batch ends.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_tables(stream.sparkSession):
            batch_fn(batch_df, batch_id)

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    writer = writer.trigger(availableNow=True)
    writer.start(checkpointLocation=f"{work_dir}/checkpoint").awaitTermination()


def upsert_stream_aggregate(
    agg_df: DataFrame, key_cols: Sequence[str], work_dir: str
) -> DataFrame:
    """Run a streaming aggregation on available data, upsert changes and return the full table."""
    table = KeyedTable(
        agg_df.sparkSession, f"{work_dir}/table", agg_df.schema, key_cols
    )
    process_available_batches(agg_df, work_dir, table.commit)
    return table.read()
