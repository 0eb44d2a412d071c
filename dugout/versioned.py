"""Versioned tables: each run writes a full snapshot without modifying earlier versions.

    <table>/version-0/part-....parquet
    <table>/version-1/_SUCCESS

The current version is the highest one with a ``_SUCCESS`` marker. A failed run therefore leaves the
table unchanged, readers get snapshot isolation, and a run can read the table it is replacing. Older
versions can be expired.
"""

import re

from pyspark.sql import DataFrame, SparkSession

from dugout.storage import claim_next_number, list_paths, glob_paths, write_table


def replace_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write ``df`` as the next version of the table at ``path`` and return a scan of that version.

    Raises FileExistsError, without modifying ``path``, if it holds anything but a versioned table.
    """
    spark = df.sparkSession
    claims_dir = f"{path}/_claims"
    names = [entry.rpartition("/")[2] for entry in list_paths(spark, path)]
    if not all(re.fullmatch(r"_claims|version-\d+", name) for name in names):
        raise FileExistsError(
            f"{path} is not a versioned table; choose another folder."
        )
    version = claim_next_number(
        spark, claims_dir, max(_finished(spark, path), default=-1) + 1
    )
    return write_table(df, f"{path}/version-{version}", *partition_by)


def resolve_current_path(spark: SparkSession, path: str) -> str:
    """Return the path of the table's latest committed version, or ``path`` if there is none."""
    committed_versions = _finished(spark, path)
    return f"{path}/version-{max(committed_versions)}" if committed_versions else path


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """Read the current contents of a versioned or unversioned table."""
    return spark.read.parquet(resolve_current_path(spark, path))


def _finished(spark: SparkSession, path: str) -> list[int]:
    success_markers = glob_paths(spark, f"{path}/version-[0-9]*/_SUCCESS")
    return [int(re.search(r"(\d+)/_SUCCESS$", marker)[1]) for marker in success_markers]
