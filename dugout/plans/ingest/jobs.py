"""Jobs that load, merge and audit the downloaded API responses.

Jobs that write output do so under ``out_dir``, or do a dry run in a scratch directory if it is
omitted. The output directory of the ``read_`` jobs can be passed to any other job as ``data_dir``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.functions.totals import total
from dugout.operators.skew import num_shuffle_partitions
from dugout.plans.ingest import downloads, history, integrity, merging
from dugout.plans.ingest.loading import LOADERS
from dugout.plans.league.sides import MATCH_VALUES
from dugout.plans.league.standings import STANDINGS_ORDER, standings
from dugout.plans.squads.scores import get_managed_lineups
from dugout.rules import ENTRY_KEY, LEAGUE_KEY
from dugout.sinks.keyed_table import KeyedTable
from dugout.sources.buckets import write_bucketed_by_team
from dugout.sources.fetches import read_all_fetches, read_fetches
from dugout.sources.landing import land, read_landing
from dugout.sources.tables import (
    CHOICES,
    CLASSIC_PLAYERS,
    CLUBS,
    ENTRIES,
    LEAGUE_PAYLOADS,
    MATCHES,
    PICKS,
    PLAYERS,
    PRICE_HISTORY,
    REQUESTS,
    SCORE_LINES,
    SEASON_PAYLOADS,
    Table,
    read_tables,
)
from dugout.storage import resolve_output_dir, create_scratch_dir
from dugout.versioned import replace_table


def _load(
    spark: SparkSession, data_dir: str, out_dir: str | None, table: Table
) -> DataFrame:
    loader = LOADERS[table]
    landing_dir = create_scratch_dir(spark, "landing")
    land(loader.relevant(read_fetches(spark, data_dir, loader.payloads)), landing_dir)
    loaded = loader.load(
        read_landing(spark, landing_dir), resolve_output_dir(spark, out_dir)
    )
    return loaded.drop("fetched_at")


def read_entries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the league members from each league's latest details response."""
    return _load(spark, data_dir, out_dir, ENTRIES)


def read_matches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load played and unplayed matches from each league's latest details response."""
    return _load(spark, data_dir, out_dir, MATCHES)


def read_lineups(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the picks from the per-team, per-gameweek responses, skipping failed fetches."""
    return _load(spark, data_dir, out_dir, PICKS)


def read_choices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load each league's draft picks in the order they were made."""
    return _load(spark, data_dir, out_dir, CHOICES)


def read_transactions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load each league's transfer requests in the order they were processed."""
    return _load(spark, data_dir, out_dir, REQUESTS)


def read_players(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load each season's player catalogue, preserving source order."""
    return _load(spark, data_dir, out_dir, PLAYERS)


def read_clubs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load each season's clubs. A catalogue without a club list is not an error."""
    return _load(spark, data_dir, out_dir, CLUBS)


def read_score_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load one row per player, fixture and statistic. Raises ValueError if there are no rows."""
    return _load(spark, data_dir, out_dir, SCORE_LINES)


def read_classic_players(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the classic game's players, with their full names."""
    return _load(spark, data_dir, out_dir, CLASSIC_PLAYERS)


def read_price_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the price history of every player listed in the classic game."""
    return _load(spark, data_dir, out_dir, PRICE_HISTORY)


def fetch_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate fetches, quarantine invalid ones and keep the latest valid response per document.

    Returns one row per fetch, deduplicating repeated deliveries. A valid fetch is 'current' or
    'superseded'; an invalid one is 'no_response', 'http_error', 'empty' or 'malformed'.
    """
    return downloads.validate_and_split_fetches(
        read_all_fetches(spark, data_dir), resolve_output_dir(spark, out_dir)
    )


def refetch_plan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the documents still missing, so that a restarted download fetches only those.

    Expected documents are derived from existing responses: teams from the league details, and
    players from the classic game's list. Each row has the attempt count and the latest status.
    """
    missing = downloads.find_missing_documents(read_all_fetches(spark, data_dir))
    return replace_table(missing, f"{resolve_output_dir(spark, out_dir)}/refetch_plan")


def catalogue_field_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: which exported player fields are present in each catalogue response.

    Returns one row per valid response and field. ``present_count`` counts the players that have
    the key, and ``filled_count`` counts those that also have a value.
    """
    return downloads.compute_field_presence(
        read_fetches(spark, data_dir, SEASON_PAYLOADS)
    )


def team_name_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of team names, with a validity period for each version.

    Names are compared exactly, and reverting to an earlier name starts a new version.
    ``valid_to`` is null for the current name.
    """
    name_history = history.build_team_name_history(
        read_fetches(spark, data_dir, LEAGUE_PAYLOADS)
    )
    return replace_table(
        name_history, f"{resolve_output_dir(spark, out_dir)}/team_name_history"
    )


def score_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report changes in players' gameweek points between consecutive score fetches.

    Returns one row per fetch and player whose total changed. A player without score lines counts
    as 0 points, so withdrawn points are also reported.
    """
    return history.detect_point_changes(read_fetches(spark, data_dir, SEASON_PAYLOADS))


def integrity_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count referential integrity and line-up violations, and write them to an audit table.

    These are the rows that publishing would silently drop or duplicate. Returns one row per
    league and violated rule.
    """
    tables = read_tables(
        spark, data_dir, ENTRIES, MATCHES, PICKS, CHOICES, REQUESTS, PLAYERS
    )
    path = f"{resolve_output_dir(spark, out_dir)}/violations"
    violations = replace_table(integrity.find_violations(*tables), path)
    return violations.groupBy(*LEAGUE_KEY, "rule").agg(F.count("*").alias("violations"))


def bucket_teams(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write picks and members bucketed by team, so that publishing joins them without a shuffle.

    Both are written as new tables that replace the unbucketed ones in a table directory. Returns
    one row per member with picks, with counts computed from the bucketed tables.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    num_buckets = num_shuffle_partitions(spark)
    picks, entries = (
        write_bucketed_by_team(
            table.read(spark, data_dir), table.path(output_dir), num_buckets
        )
        for table in (PICKS, ENTRIES)
    )
    aggregates = F.count("*").alias("lineups"), F.sum(F.size("picks")).alias("picks")
    return (
        get_managed_lineups(picks, entries)
        .groupBy(*ENTRY_KEY, "entry_name")
        .agg(*aggregates)
    )


def _get_or_create_table(
    initial_df: DataFrame, out_dir: str | None, name: str, key: Sequence[str], **layout
) -> KeyedTable:
    """Return the merge target table, initializing it with ``initial_df`` if it does not exist."""
    spark = initial_df.sparkSession
    path = f"{resolve_output_dir(spark, out_dir)}/{name}"
    table = KeyedTable(spark, path, initial_df.schema, key, **layout)
    if not table.exists():
        table.commit(initial_df)
    return table


def matches_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert new results and score corrections into the stored matches.

    A match is updated only if a later fetch has different values, and is never deleted.
    ``action`` records whether this run 'inserted' or 'updated' a match or left it 'unchanged'.
    """
    stored = MATCHES.read(spark, data_dir).distinct()
    table = _get_or_create_table(stored, out_dir, MATCHES.name, MATCHES.key)
    merged = merging.upsert_matches(
        table, read_fetches(spark, data_dir, LEAGUE_PAYLOADS)
    )
    return merged.select(*MATCHES.key, *MATCH_VALUES, "action")


def transfers_append(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append only the new requests from each league's append-only transfer list.

    Requests are keyed by list position, so two requests for the same swap are not deduplicated.
    ``is_new`` marks the rows added by this run.
    """
    stored = REQUESTS.read(spark, data_dir).distinct()
    table = _get_or_create_table(stored, out_dir, REQUESTS.name, REQUESTS.key)
    merged = merging.append_requests(
        table, read_fetches(spark, data_dir, LEAGUE_PAYLOADS)
    )
    return merged.drop("fetched_at")


def score_weeks_replace(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the score lines of refetched gameweeks, and return totals per player and week.

    The whole gameweek partition must be overwritten to remove withdrawn points. A response without
    score lines overwrites nothing. ``origin`` is 'refetched' or 'stored'.
    """
    week_key = ["season", "gw"]
    stored = merging.mark_unversioned(SCORE_LINES.read(spark, data_dir).distinct())
    table = _get_or_create_table(
        stored, out_dir, SCORE_LINES.name, week_key, partition_by=week_key
    )
    merged = merging.replace_score_weeks(
        table, read_fetches(spark, data_dir, SEASON_PAYLOADS)
    )
    return merged.groupBy(*week_key, "element_id").agg(
        F.count("*").alias("line_count"),
        total("points").alias("total_points"),
        F.expr("if(bool_or(refetched), 'refetched', 'stored') AS origin"),
    )


def player_catalogue_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the latest catalogue into the stored players, retaining departed players.

    Historical transfers and line-ups still reference them. ``action`` is 'inserted', 'updated',
    'departed' or 'unchanged'.
    """
    table = _get_or_create_table(
        PLAYERS.read(spark, data_dir), out_dir, PLAYERS.name, PLAYERS.key
    )
    merged = merging.merge_catalogue(
        table, read_fetches(spark, data_dir, SEASON_PAYLOADS)
    )
    return merged.select(*PLAYERS.key, *merging.TRACKED_PLAYER_FIELDS, "action")


def standings_incremental(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the stored standings, recomputing only leagues with new details.

    A league is recomputed from its first gameweek, so a corrected score propagates to all later
    totals. ``rebuilt`` marks the rows computed by this run.
    """
    initial_df = merging.mark_unversioned(
        standings(*read_tables(spark, data_dir, MATCHES, ENTRIES))
    )
    table = _get_or_create_table(
        initial_df, out_dir, "standings", LEAGUE_KEY, large_keys=True
    )
    return merging.rebuild_standings(
        table, read_fetches(spark, data_dir, LEAGUE_PAYLOADS)
    ).select(
        *LEAGUE_KEY,
        *STANDINGS_ORDER,
        "team",
        "team_name",
        "team_result",
        "cumulative_team_points",
        "cumulative_result_points",
        "rebuilt",
    )
