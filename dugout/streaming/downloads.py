"""Streaming jobs that consume the fetch log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.concurrency import run_concurrently
from dugout.functions.totals import total
from dugout.plans.players.scoring import played_label, player_week_totals
from dugout.rules import LEAGUE_KEY
from dugout.sinks.keyed_table import KeyedTable
from dugout.sources import feeds
from dugout.sources.fetches import (
    DOCUMENT_KEY,
    HTTP_OK,
    VERSION_COLUMNS,
    get_latest_valid_fetches,
    filter_newer_than_stored,
    split_latest_and_rejected,
    get_rejected_fetches,
)
from dugout.streaming.runner import process_available_batches, upsert_stream_aggregate

# The HTTP status that the source API returns for each outcome.
HTTP_STATUS_BY_OUTCOME = {
    "ok": HTTP_OK,
    "expired": 403,
    "not_found": 404,
    "throttled": 429,
}


def upsert_latest_documents(fetches: DataFrame, work_dir: str) -> DataFrame:
    """Upsert each document's latest valid fetch into a table and quarantine rejected fetches."""
    spark = fetches.sparkSession
    documents = KeyedTable(
        spark, f"{work_dir}/table", fetches.schema, DOCUMENT_KEY, by_league=True
    )
    quarantine = KeyedTable(
        spark,
        f"{work_dir}/quarantine",
        get_rejected_fetches(fetches).schema,
        ["fetch_id"],
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_df, rejected_df = split_latest_and_rejected(batch_df)
        updates_df = filter_newer_than_stored(
            latest_df, documents.read_around(latest_df, batch_id), DOCUMENT_KEY
        )
        run_concurrently(
            spark,
            lambda: documents.commit(updates_df, batch_id),
            lambda: quarantine.commit(rejected_df, batch_id),
        )

    process_available_batches(fetches, work_dir, upsert_batch)
    return documents.read()


def _aggregate_week_totals(documents: DataFrame) -> DataFrame:
    """Return each document's totals per player, plus a marker row with a null player.

    The marker records the fetch, so a document with no score lines still replaces its gameweek.
    """
    lines_df = feeds.score_lines(documents, *VERSION_COLUMNS).withColumnRenamed(
        "element_id", "element"
    )
    totals_df = played_label(player_week_totals(lines_df, *VERSION_COLUMNS))
    return totals_df.unionByName(
        documents.select("season", "gw", *VERSION_COLUMNS), allowMissingColumns=True
    )


def upsert_live_scores(fetches: DataFrame, work_dir: str) -> DataFrame:
    """Upsert player totals from the latest scoring document for each gameweek."""
    live_df = feeds.LIVE.addressed(fetches)
    week_key = feeds.LIVE.address
    table = KeyedTable(
        fetches.sparkSession,
        f"{work_dir}/table",
        _aggregate_week_totals(live_df).schema,
        week_key,
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = filter_newer_than_stored(
            get_latest_valid_fetches(batch_df), table.read(before=batch_id), week_key
        )
        table.commit(_aggregate_week_totals(updates_df), batch_id)

    process_available_batches(live_df, work_dir, upsert_batch)
    return table.read().filter("element IS NOT NULL")


def aggregate_hourly_health(fetches: DataFrame, work_dir: str) -> DataFrame:
    """Count fetches by outcome, and leagues with an expired login, per hour and feed.

    The stored counts are grouped by league only for expired logins. This gives an exact distinct
    count of those leagues without collecting them into a set under a single key.
    """
    status = F.col("http_status")
    locked_out_league = F.when(
        status == HTTP_STATUS_BY_OUTCOME["expired"], F.struct(LEAGUE_KEY)
    ).alias("locked_out")
    counts_df = (
        fetches.dropDuplicates(["fetch_id"])
        .groupBy(
            F.window("fetched_at", "1 hour"), "feed", "http_status", locked_out_league
        )
        .count()
    )
    return (
        upsert_stream_aggregate(
            counts_df, ["window", "feed", "http_status", "locked_out"], work_dir
        )
        .groupBy(F.col("window.start").alias("hour_start"), "feed")
        .agg(
            total("count").alias("fetches"),
            *(
                total("count", status == code).alias(outcome)
                for outcome, code in HTTP_STATUS_BY_OUTCOME.items()
            ),
            total(
                "count", ~F.zeroifnull(status).isin(*HTTP_STATUS_BY_OUTCOME.values())
            ).alias("other_failures"),
            F.count("locked_out").alias("leagues_locked_out"),
        )
    )
