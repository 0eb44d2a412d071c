"""Structured Streaming jobs over the stored tables.

Each job processes all available data, stops, and returns its current result. Its checkpoint and
output table live in a dedicated directory under ``out_dir``, from which the next run resumes.
Without ``out_dir``, the job starts from scratch in a temporary directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.rules import LINEUP_KEY
from dugout.sources.fetches import normalize_payloads
from dugout.sources.tables import (
    LEAGUE_PAYLOADS,
    MATCHES,
    PICKS,
    REQUESTS,
    SCORE_LINES,
    SEASON_PAYLOADS,
)
from dugout.storage import resolve_output_dir
from dugout.streaming import downloads, market, standings
from dugout.streaming.runner import read_table_stream


def stream_current_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the latest response for each league document as fetches arrive.

    A failed or older fetch never overwrites a newer valid one. Invalid fetches are written to a
    quarantine table with the rejection reason.
    """
    work_dir = f"{resolve_output_dir(spark, out_dir)}/current_documents"
    fetches = normalize_payloads(
        read_table_stream(spark, LEAGUE_PAYLOADS, data_dir, work_dir),
        LEAGUE_PAYLOADS.name,
    )
    body_bytes = F.octet_length("body").cast("long").alias("body_bytes")
    documents = downloads.upsert_latest_documents(fetches, work_dir)
    return documents.select("fetch_id", "feed", *LINEUP_KEY, "fetched_at", body_bytes)


def stream_live_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert players' gameweek points as provisional, settled and corrected scores arrive.

    A newer scoring document replaces its entire gameweek. ``fetch_id`` identifies each row's source
    document.
    """
    work_dir = f"{resolve_output_dir(spark, out_dir)}/live_scores"
    fetches = normalize_payloads(
        read_table_stream(spark, SEASON_PAYLOADS, data_dir, work_dir),
        SEASON_PAYLOADS.name,
    )
    return downloads.upsert_live_scores(fetches, work_dir).selectExpr(
        "season",
        "gw",
        "element AS element_id",
        "total_points",
        "minutes_played",
        "fetch_id",
    )


def stream_fetch_health(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate hourly fetch metrics to monitor expired logins, throttling and outages.

    Returns one row per feed and UTC hour, with fetch counts by HTTP status. ``leagues_locked_out``
    counts the leagues affected by an expired login.
    """
    work_dir = f"{resolve_output_dir(spark, out_dir)}/fetch_health"
    return downloads.aggregate_hourly_health(
        read_table_stream(spark, LEAGUE_PAYLOADS, data_dir, work_dir), work_dir
    )


def stream_league_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each league's standings as match results arrive.

    Only settled matches count. Teams are ranked by league points, then points scored, then ID.
    """
    work_dir = f"{resolve_output_dir(spark, out_dir)}/league_table"
    return standings.league_tables(
        read_table_stream(spark, MATCHES, data_dir, work_dir), work_dir
    )


def stream_manager_points(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each manager's season points as line-ups arrive.

    Picks are scored against the stored score lines, which are assumed to be final. A line-up may
    span multiple micro-batches.
    """
    work_dir = f"{resolve_output_dir(spark, out_dir)}/manager_totals"
    picks = read_table_stream(spark, PICKS, data_dir, work_dir)
    return standings.upsert_manager_points(
        picks, SCORE_LINES.read(spark, data_dir), work_dir
    )


def stream_player_demand(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count requests per player across all leagues in one-day sliding windows.

    Windows slide every six hours from midnight UTC, so each request falls into four windows.
    """
    work_dir = f"{resolve_output_dir(spark, out_dir)}/player_demand"
    return market.player_demand(
        read_table_stream(spark, REQUESTS, data_dir, work_dir), work_dir
    )


def stream_transfer_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sessionize each manager's requests with a 30-minute inactivity gap.

    Sessions are based on event time, so a late-arriving request can merge two existing sessions.
    """
    work_dir = f"{resolve_output_dir(spark, out_dir)}/transfer_sessions"
    return market.sessionize_requests(
        read_table_stream(spark, REQUESTS, data_dir, work_dir), work_dir
    )


def stream_signing_starts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join transfers to line-ups to find starts by new signings in their first three gameweeks.

    Returns one row per accepted transfer and matching start, regardless of which arrives first.
    """
    work_dir = f"{resolve_output_dir(spark, out_dir)}/signing_slots"
    requests, picks = (
        read_table_stream(spark, table, data_dir, work_dir)
        for table in (REQUESTS, PICKS)
    )
    return market.track_signing_starts(requests, picks, work_dir)
