"""Incrementally merge new responses into stored tables.

Each merge writes only the changed rows to a ``KeyedTable`` in a single commit, so it is atomic and
idempotent. Each returns the merged table with a column that records how the merge affected each
row.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.operators.skew import GroupSizes
from dugout.plans.league.sides import MATCH_VALUES
from dugout.plans.league.standings import standings
from dugout.rules import LEAGUE_KEY
from dugout.sinks.keyed_table import COMMIT, KeyedTable
from dugout.sources import feeds
from dugout.sources.fetches import (
    VERSION_COLUMNS,
    get_latest_valid_fetches,
    filter_newer_than_stored,
)
from dugout.storage import materialize

# Catalogue fields whose changes are reported. The other statistics change every week.
TRACKED_PLAYER_FIELDS = ["web_name", "element_type", "team", "total_points"]


def _commit(table: KeyedTable, changes: DataFrame, flag_col: str) -> DataFrame:
    """Commit ``changes`` and return the full table, with ``flag_col`` true on the written rows."""
    commit_id = table.commit(changes)
    return (
        table.read_with_commits()
        .withColumn(flag_col, F.col(COMMIT) == commit_id)
        .drop(COMMIT)
    )


def upsert_matches(table: KeyedTable, fetches: DataFrame) -> DataFrame:
    """Insert new matches, and update those whose values changed in a later fetch."""
    stored, key = table.read(), list(table.key)
    values = F.struct(MATCH_VALUES)
    previous = stored.select(
        *key, values.alias("was"), F.col("fetched_at").alias("stored_at")
    )
    changes = materialize(
        feeds.matches(get_latest_valid_fetches(fetches), "fetched_at")
        .drop("src_pos")
        .distinct()
        .join(previous, key, "left")
        .filter(
            F.isnull("was")
            | (F.expr("fetched_at > stored_at") & (values != F.col("was")))
        )
        .selectExpr(*stored.columns, "if(was IS NULL, 'inserted', 'updated') AS action")
    )
    table.commit(changes.drop("action"))
    merged = table.read().join(changes.select(*key, "action"), key, "left")
    return merged.fillna("unchanged", ["action"])


def append_requests(table: KeyedTable, fetches: DataFrame) -> DataFrame:
    """Append the requests whose position in their league's list is not yet stored."""
    incoming = feeds.requests(get_latest_valid_fetches(fetches), "fetched_at")
    return _commit(
        table, incoming.join(table.read(), list(table.key), "left_anti"), "is_new"
    )


def replace_score_weeks(table: KeyedTable, fetches: DataFrame) -> DataFrame:
    """Overwrite each gameweek that has score lines in a newer fetch, removing withdrawn points.

    Each row records its source fetch, and ``refetched`` is true if it has one.
    """
    live_fetches = get_latest_valid_fetches(feeds.LIVE.only(fetches))
    table.commit(
        feeds.score_lines(
            filter_newer_than_stored(live_fetches, table.read(), table.key),
            *VERSION_COLUMNS
        )
    )
    return table.read().withColumn("refetched", F.isnotnull("fetch_id"))


def merge_catalogue(table: KeyedTable, fetches: DataFrame) -> DataFrame:
    """Upsert the latest catalogue, retaining departed players so that their names still resolve."""
    stored, key = table.read(), list(table.key)
    incoming = materialize(
        feeds.players(get_latest_valid_fetches(fetches)).select(stored.columns)
    )
    table.commit(incoming.subtract(stored))

    tracked_fields = F.struct(TRACKED_PLAYER_FIELDS)
    action_expr = """CASE WHEN was IS NULL THEN 'inserted' WHEN was != now THEN 'updated'
        WHEN now IS NULL AND refetched THEN 'departed' ELSE 'unchanged' END AS action"""
    return (
        table.read()
        .join(stored.select(*key, tracked_fields.alias("was")), key, "left")
        .join(incoming.select(*key, tracked_fields.alias("now")), key, "left")
        .join(
            incoming.selectExpr("season", "true AS refetched").distinct(),
            "season",
            "left",
        )
        .selectExpr(*stored.columns, action_expr)
    )


def mark_unversioned(df: DataFrame) -> DataFrame:
    """Add null version columns, so that any fetch is treated as newer than these rows."""
    return df.selectExpr(
        "*", "timestamp(NULL) AS fetched_at", "bigint(NULL) AS fetch_id"
    )


def rebuild_standings(table: KeyedTable, fetches: DataFrame) -> DataFrame:
    """Recompute standings only for leagues whose details are newer than their stored rows.

    Each row records its source fetch. Each league also stores a version-only marker row, so that a
    league left without matches has its old rows removed and is not rebuilt on the next run.
    """
    details = get_latest_valid_fetches(feeds.DETAILS.only(fetches))
    updates = materialize(filter_newer_than_stored(details, table.read(), LEAGUE_KEY))
    matches = materialize(feeds.matches(updates))
    entries = materialize(feeds.entries(updates))
    versions = updates.select(*LEAGUE_KEY, *VERSION_COLUMNS)
    versioned = GroupSizes(matches, LEAGUE_KEY).join(
        standings(matches, entries), versions
    )
    changes = versioned.unionByName(versions, allowMissingColumns=True)
    return _commit(table, changes, "rebuilt").filter("gw IS NOT NULL")
