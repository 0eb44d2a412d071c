"""Helpers for transforming and validating a DataFrame before it is published."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def cast_columns(df: DataFrame, data_type: str, *columns: str) -> DataFrame:
    """Cast the given columns to ``data_type``, preserving column order."""
    return df.withColumns({name: F.col(name).cast(data_type) for name in columns})


def cast_ids_to_string(df: DataFrame, *columns: str) -> DataFrame:
    """Cast numeric IDs to strings so consumers do not round or sum them. Nulls are preserved."""
    return cast_columns(cast_columns(df, "long", *columns), "string", *columns)


def select_available(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select ``columns`` in the given order, skipping any that do not exist."""
    existing_columns = set(df.columns)
    return df.select([name for name in columns if name in existing_columns])


def require_rows(df: DataFrame, description: str) -> DataFrame:
    """Return ``df``, or raise ValueError if it is empty."""
    if df.isEmpty():
        raise ValueError(f"There are no {description} at all.")
    return df


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame the optimizer knows is empty, so it is pruned from joins and unions."""
    return spark.createDataFrame([], schema).filter("false")
