"""Scratch space on shared storage, for results that must survive executor loss."""

import itertools
import tempfile
import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from contextvars import ContextVar
from pathlib import Path

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dugout.sizes import set_row_bound

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_OBSERVATION_SECONDS = 5

_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def _resolve_filesystem(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured except in local mode."""
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share."
        )
    return Path(tempfile.gettempdir()).as_uri()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a directory under the checkpoint directory that is deleted on application exit."""
    scratch_dir = f"{get_checkpoint_dir(spark)}/dugout-{label}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_filesystem(spark, scratch_dir)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return scratch_dir


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, or a new scratch directory for a trial run."""
    return out_dir or create_scratch_dir(spark, "output")


def materialize(df: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``df`` to scratch space and return a scan of it.

    This truncates lineage in a way that survives executor loss. It also gives Spark accurate size
    statistics, so a join broadcasts the data when it fits and shuffles it otherwise. The row count
    is collected during the write for ``dugout.sizes``.
    """
    return measure(df, partition_by=partition_by)[0]


def measure(
    df: DataFrame, *aggregates: Column, partition_by: Sequence[str] = ()
) -> tuple[DataFrame, list]:
    """Like ``materialize``, but also return ``aggregates`` computed during the same write."""
    metrics = [
        metric.alias(f"figure_{n}")
        for n, metric in enumerate([F.count("*"), *aggregates])
    ]
    observation = Observation()
    path = new_temp_table_path(df.sparkSession)
    stored_df = write_table(df.observe(observation, *metrics), path, *partition_by)
    row_count, *values = (
        _get_observed_metrics(observation) or stored_df.agg(*metrics).first()
    )
    return set_row_bound(stored_df, row_count), values


def _get_observed_metrics(observation: Observation) -> list | None:
    """Return the observed metrics, or None if they are empty or time out.

    Spark may drop listener events, in which case ``get`` would block forever.
    """
    future = observation._jo.future()
    deadline = time.monotonic() + _OBSERVATION_SECONDS
    while time.monotonic() < deadline:
        if future.isCompleted():
            return (
                list(observation.get.values())
                if observation._jo.getRow().size()
                else None
            )
        time.sleep(0.002)
    return None


def new_temp_table_path(spark: SparkSession) -> str:
    """Return a new temporary table path, scoped to the innermost ``temporary_tables`` if any."""
    return f"{_temporary_folder.get() or create_scratch_dir(spark, 'stage')}/{uuid.uuid4().hex}"


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that ``materialize`` writes inside this block when the block exits."""
    temp_dir = create_scratch_dir(spark, "temporary")
    token = _temporary_folder.set(temp_dir)
    try:
        yield
    finally:
        _temporary_folder.reset(token)
        file_system, hadoop_path = _resolve_filesystem(spark, temp_dir)
        recursive = True
        file_system.delete(hadoop_path, recursive)
        file_system.cancelDeleteOnExit(hadoop_path)


def write_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write ``df`` as a new Parquet table at ``path`` and return a scan of it."""
    write_with_success_marker(df, path, partition_by)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored_df.select(df.columns) if partition_by else stored_df


def write_with_success_marker(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Write a new Parquet directory, adding a ``_SUCCESS`` marker on completion."""
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    writer.parquet(path, partitionBy=list(partition_by))


def list_paths(spark: SparkSession, path: str) -> list[str]:
    """List a directory's entries, a file's own path, or nothing if ``path`` does not exist."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    statuses = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    return [status.getPath().toString() for status in statuses]


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_filesystem(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def get_size_and_mtime(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the total size in bytes and the modification time of a file or directory."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    size = file_system.getContentSummary(hadoop_path).getLength()
    return size, file_system.getFileStatus(hadoop_path).getModificationTime()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(content)


def create_if_absent(spark: SparkSession, path: str) -> bool:
    """Atomically create an empty file if it is absent. Only one concurrent caller gets True."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    try:
        if file_system.getScheme() == "file":
            # On a local or mounted file system, Hadoop's check-then-create has a race condition.
            local_path = Path(file_system.makeQualified(hadoop_path).toUri().getPath())
            local_path.parent.mkdir(parents=True, exist_ok=True)
            local_path.touch(exist_ok=False)
        else:
            overwrite = False
            file_system.create(hadoop_path, overwrite).close()
    except (FileExistsError, Py4JJavaError):
        if file_system.exists(hadoop_path):
            return False
        raise
    return True


def claim_next_number(spark: SparkSession, claims: str, lowest: int) -> int:
    """Atomically claim the first free number >= ``lowest`` in the ``claims`` directory."""
    return next(
        n for n in itertools.count(lowest) if create_if_absent(spark, f"{claims}/{n}")
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path that includes its file system scheme."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    return file_system.makeQualified(hadoop_path).toString()
