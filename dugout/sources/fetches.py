"""Validation and deduplication of raw API responses.

A *document* is a resource that can be requested, such as one team's line-up in one gameweek. A
*fetch* is one attempt to download it. Documents are fetched repeatedly, attempts can fail in many
ways, and a fetch may be delivered more than once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dugout.functions.documents import is_json_object
from dugout.sizes import inherit_row_bounds
from dugout.sources.tables import LEAGUE_PAYLOADS, SEASON_PAYLOADS, Table
from dugout.storage import materialize

HTTP_OK = 200

# Columns that identify a document. Those that do not apply to its feed are null.
DOCUMENT_KEY = ["source", "feed", "season", "league_id", "entry_id", "gw", "element_id"]

# The same columns with the most selective first, which speeds up sorting.
_SORT_KEY = ["league_id", "entry_id", "gw", "element_id", "season", "feed", "source"]

# Columns that order a document's fetches: ids are not chronological, and timestamps can tie.
VERSION_COLUMNS = ["fetched_at", "fetch_id"]

FETCH_COLUMNS = {
    "source": "string",
    "feed": "string",
    "season": "int",
    "league_id": "bigint",
    "entry_id": "bigint",
    "gw": "int",
    "element_id": "bigint",
    "fetch_id": "bigint",
    "fetched_at": "timestamp",
    "http_status": "int",
    "body": "string",
}
FETCH_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in FETCH_COLUMNS.items()
)


def normalize_payloads(payloads: DataFrame, source: str) -> DataFrame:
    """Conform raw responses to the fetch schema shared by all feeds."""
    tagged_df = payloads.withColumn("source", F.lit(source))
    existing_cols = set(tagged_df.columns)
    return tagged_df.selectExpr(
        *(
            f"CAST({name if name in existing_cols else 'NULL'} AS {data_type}) AS {name}"
            for name, data_type in FETCH_COLUMNS.items()
        )
    )


def read_fetches(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read the fetches from one payload table."""
    return normalize_payloads(table.read(spark, data_dir), table.name)


def read_all_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fetches from both payload tables."""
    league_fetches = read_fetches(spark, data_dir, LEAGUE_PAYLOADS)
    return league_fetches.unionByName(read_fetches(spark, data_dir, SEASON_PAYLOADS))


def rejection_reason() -> Column:
    """Return the reason a fetch is rejected, or null if it is valid."""
    return (
        F.when(F.isnull("http_status"), "no_response")
        .when(F.col("http_status") != HTTP_OK, "http_error")
        .when(F.expr("body IS NULL OR body = ''"), "empty")
        .when(~is_json_object("body"), "malformed")
    )


def filter_valid_fetches(fetches: DataFrame) -> DataFrame:
    """Return successful fetches whose body is a single well-formed JSON object."""
    return fetches.filter((F.col("http_status") == HTTP_OK) & is_json_object("body"))


def get_rejected_fetches(fetches: DataFrame) -> DataFrame:
    """Return invalid fetches, deduplicated, with the rejection reason in ``verdict``."""
    return (
        fetches.withColumn("verdict", rejection_reason())
        .filter("verdict IS NOT NULL")
        .distinct()
    )


def get_latest_fetches(fetches: DataFrame, *extra_keys: str | Column) -> DataFrame:
    """Return the latest fetch per document and ``extra_keys``.

    Each task shuffles only its own latest row per group.
    """
    window = Window.partitionBy(*_SORT_KEY, *extra_keys).orderBy(
        *map(F.desc, VERSION_COLUMNS)
    )
    ranked_df = fetches.withColumn("_age", F.row_number().over(window))
    return ranked_df.filter("_age = 1").drop("_age")


def get_latest_valid_fetches(fetches: DataFrame) -> DataFrame:
    """Return the latest valid fetch for each document."""
    return get_latest_fetches(filter_valid_fetches(fetches))


def split_latest_and_rejected(fetches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Materialize and return the latest valid and the rejected fetches, checking each body once."""
    validated_df = fetches.withColumn("verdict", rejection_reason())
    rejected_id = F.when(F.isnotnull("verdict"), F.col("fetch_id"))
    # Partition the few rejected fetches separately, so reading them scans no valid documents.
    partition_col = F.expr("if(verdict IS NULL, 'current', 'unusable')").alias("pile")
    staged_df = materialize(
        get_latest_fetches(validated_df, "verdict", rejected_id).select(
            "*", partition_col
        ),
        "feed",
        "pile",
    )
    latest_df = inherit_row_bounds(
        staged_df.filter("pile = 'current'").drop("verdict", "pile"), staged_df
    )
    return latest_df, staged_df.filter("pile = 'unusable'").drop("pile")


def filter_newer_than_stored(
    fetches: DataFrame, stored_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return fetches that are newer than the stored version of their key, or have a new key."""
    versions_df = stored_df.select(
        F.struct(*key).alias("_key"), F.struct(*VERSION_COLUMNS).alias("_version")
    )
    is_stale = (F.struct(*key) == F.col("_key")) & (
        F.struct(*VERSION_COLUMNS) <= F.col("_version")
    )
    return fetches.join(versions_df.distinct(), is_stale, "left_anti")
