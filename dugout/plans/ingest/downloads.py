"""Download audits: fetch validation, missing documents and schema drift."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.concurrency import run_concurrently
from dugout.operators.series import build_spine
from dugout.operators.skew import spread
from dugout.rules import ENTRY_KEY, GAMEWEEKS, LEAGUE_KEY
from dugout.sinks.bootstrap import PLAYER_FIELDS
from dugout.sizes import get_row_bound_or_count
from dugout.sources import feeds
from dugout.sources.fetches import (
    DOCUMENT_KEY,
    VERSION_COLUMNS,
    normalize_payloads,
    get_latest_valid_fetches,
    rejection_reason,
    split_latest_and_rejected,
    filter_valid_fetches,
)
from dugout.storage import materialize
from dugout.versioned import replace_table


def validate_and_split_fetches(fetches: DataFrame, out_dir: str) -> DataFrame:
    """Write the latest valid fetches, quarantine invalid ones, and return each fetch's status."""
    latest, rejected = split_latest_and_rejected(fetches)
    current, quarantined = run_concurrently(
        fetches.sparkSession,
        lambda: replace_table(latest, f"{out_dir}/current", "feed", "season"),
        lambda: replace_table(rejected, f"{out_dir}/quarantine/fetches"),
    )
    fetch_key = ["source", "fetch_id"]
    statuses = quarantined.select(*fetch_key, "verdict").union(
        current.select(*fetch_key, F.lit("current"))
    )
    return (
        fetches.groupBy(*fetch_key, "feed", "season")
        .agg(F.count("*").alias("deliveries"))
        .join(statuses, fetch_key, "left")
        .fillna("superseded", ["verdict"])
    )


def list_expected_documents(
    fetches: DataFrame, gameweeks: int = GAMEWEEKS
) -> DataFrame:
    """List the documents expected in a complete download, inferred from the existing fetches."""
    leagues = fetches.filter("league_id IS NOT NULL").select(LEAGUE_KEY).distinct()
    seasons = fetches.select("season").distinct()
    documents = get_latest_valid_fetches(fetches)
    teams = feeds.entries(documents).select(ENTRY_KEY).dropna().distinct()
    players = (
        feeds.classic_players(documents)
        .selectExpr("season", "id AS element_id")
        .distinct()
    )

    def build_document_keys(
        entity_keys: DataFrame, *required_feeds: feeds.Feed
    ) -> DataFrame:
        feed_names = F.explode(F.lit([feed.name for feed in required_feeds]))
        feed_keys = entity_keys.withColumn("feed", feed_names)
        return normalize_payloads(feed_keys, required_feeds[0].table.name).select(
            DOCUMENT_KEY
        )

    return reduce(
        DataFrame.union,
        [
            build_document_keys(
                leagues, feeds.DETAILS, feeds.CHOICES, feeds.TRANSACTIONS
            ),
            build_document_keys(build_spine(teams, "gw", gameweeks), feeds.LINEUPS),
            build_document_keys(seasons, feeds.CATALOGUE, feeds.CLASSIC),
            build_document_keys(build_spine(seasons, "gw", gameweeks), feeds.LIVE),
            build_document_keys(players, feeds.HISTORY),
        ],
    )


def find_missing_documents(fetches: DataFrame, gameweeks: int = GAMEWEEKS) -> DataFrame:
    """Find expected documents with no valid fetch, with their attempt count and last status."""
    attempts = fetches.select(
        *DOCUMENT_KEY,
        *VERSION_COLUMNS,
        "http_status",
        rejection_reason().isNull().alias("usable"),
    )
    expected = materialize(
        list_expected_documents(fetches, gameweeks).withColumn("needed", F.lit(True))
    )
    combined = attempts.unionByName(expected, allowMissingColumns=True)
    return (
        spread(
            combined,
            *DOCUMENT_KEY,
            row_count=get_row_bound_or_count(fetches)
            + get_row_bound_or_count(expected),
        )
        .distinct()
        .groupBy(DOCUMENT_KEY)
        .agg(
            F.count("fetch_id").alias("attempts"),
            F.max_by("http_status", F.struct(VERSION_COLUMNS)).alias("last_status"),
            F.expr("count_if(needed) > 0 AND count_if(usable) = 0 AS missing"),
        )
        .filter("missing")
        .drop("source", "missing")
    )


def compute_field_presence(fetches: DataFrame) -> DataFrame:
    """Count the players with each exported field present and non-null, per catalogue response.

    An explicit schema cannot distinguish missing fields from nulls, so players are parsed as maps.
    """
    items = F.coalesce(
        feeds.extract_body_field("elements", "array<map<string, string>>"), F.array()
    )
    return (
        filter_valid_fetches(feeds.CATALOGUE.only(fetches))
        .distinct()
        .select("fetch_id", "season", items.alias("items"))
        .withColumn("field", F.explode(F.lit(PLAYER_FIELDS)))
        .selectExpr(
            "fetch_id",
            "field",
            "season",
            "bigint(size(items)) AS item_count",
            "bigint(size(filter(items, item -> map_contains_key(item, field)))) AS present_count",
            "bigint(size(filter(items, item -> item[field] IS NOT NULL))) AS filled_count",
        )
        .withColumn("available", F.col("present_count") > 0)
    )
