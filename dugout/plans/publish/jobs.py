"""Jobs that write the files consumed by dashboards and web pages.

Each job writes under ``out_dir``, or to a scratch directory as a trial run if it is omitted.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.plans.publish.changes import plan_refresh_since, compute_changes_since
from dugout.plans.publish.refresh import refresh, refresh_site
from dugout.plans.publish.source_fields import publish_with_extras
from dugout.plans.publish.sync import read_back, sync_site
from dugout.plans.publish.tables import (
    CALENDAR,
    DRAFT_BOARD,
    PLAYER_SCORES,
    STANDINGS,
    TRANSFERS,
    TableBuilder,
    Options,
    PublishedTable,
)
from dugout.rules import LEAGUE_KEY
from dugout.sinks.audit import audit_site
from dugout.sinks.bootstrap import read_bootstrap, write_bootstrap
from dugout.sinks.site import Site
from dugout.sources import feeds
from dugout.sources.fetches import get_latest_valid_fetches, read_all_fetches
from dugout.sources.landing import land
from dugout.sources.published import declared_fields, numbered_records
from dugout.sources.tables import CLUBS, PLAYERS
from dugout.storage import materialize, resolve_output_dir, create_scratch_dir


def _publish(
    table: PublishedTable,
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    only: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    site = Site(spark, resolve_output_dir(spark, out_dir))
    return table.publish(TableBuilder.of_folder(spark, data_dir), site, only)


def _publish_bootstrap(
    players: DataFrame, clubs: DataFrame, out_dir: str | None
) -> DataFrame:
    site = Site(players.sparkSession, resolve_output_dir(players.sparkSession, out_dir))
    files = write_bootstrap(players, clubs, site.new_version(), seasons=players)
    site.commit(files)
    return read_bootstrap(files)


def _read_current_documents(
    spark: SparkSession, data_dir: str, *wanted: feeds.Feed
) -> DataFrame:
    feed_names = [feed.name for feed in wanted]
    return materialize(
        get_latest_valid_fetches(
            read_all_fetches(spark, data_dir).filter(F.col("feed").isin(feed_names))
        )
    )


def _default_cutoff() -> Column:
    return F.expr("make_timestamp(season + 1, 1, 1, 0, 0, 0, 'UTC')")


def _filter_league_fetches_before(
    fetches: DataFrame, moment: datetime | None
) -> DataFrame:
    return fetches.filter(
        F.isnull("league_id") | (F.col("fetched_at") < (moment or _default_cutoff()))
    )


def league_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build every league's eleven files from the logged responses and report on their contents.

    Lands the responses and runs ``refresh``. The report has one row per league and file, with the
    record count and points read back from it, or a single 'failed' row for a league missing a
    required document. Only leagues whose documents have changed are rebuilt.
    """
    landing_dir = create_scratch_dir(spark, "landing")
    land(read_all_fetches(spark, data_dir), landing_dir)
    return refresh(spark, landing_dir, resolve_output_dir(spark, out_dir)).drop(
        "action"
    )


def site_sync(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    moment: datetime | None = None,
) -> DataFrame:
    """Sync every league's eleven files to stable paths, preserving the source fields.

    A new site is first seeded with the league data fetched before ``moment``, which defaults to
    January 1 (UTC) of each season. Returns one row per file, read back from its ``path``, showing
    whether the sync 'added', 'rebuilt' or 'kept' its league.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    fetches = read_all_fetches(spark, data_dir)
    if not Site(spark, out_dir).exists():
        sync_site(_filter_league_fetches_before(fetches, moment), out_dir)
    return read_back(sync_site(fetches, out_dir), out_dir)


def site_versions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    moment: datetime | None = None,
) -> DataFrame:
    """Refresh a site and report how much of each version is still current.

    A new site is first seeded as in ``site_sync``. A version whose ``state`` is 'dead' has no
    current files and can be expired; ``dead_bytes`` is the space file-level expiry would free.

    Versions are retained until expired, so a new site stores its tables compressed. An existing
    site keeps its compression setting for compatibility with its readers.
    """
    site = Site(spark, resolve_output_dir(spark, out_dir))
    fetches = read_all_fetches(spark, data_dir)
    options = Options(compress=not site.exists() or site.is_compressed())
    if not site.exists():
        refresh_site(
            _filter_league_fetches_before(fetches, moment), site.folder, options
        )
    refresh_site(fetches, site.folder, options)
    return site.versions()


def site_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Verify that every current file and pointer of a site exists and is unmodified.

    A new site is first seeded from the logged responses. The ``finding`` for each file is 'intact',
    'missing' or 'altered'.
    """
    site = Site(spark, resolve_output_dir(spark, out_dir))
    if not site.exists():
        refresh_site(read_all_fetches(spark, data_dir), site.folder)
    return audit_site(site).drop("path")


def refresh_plan(
    spark: SparkSession, data_dir: str, moment: datetime | None = None
) -> DataFrame:
    """Report which leagues a refresh would add, rebuild, keep or fail on, without building them.

    Assumes the site was last refreshed at ``moment``, which defaults to January 1 of each season.
    """
    return plan_refresh_since(
        read_all_fetches(spark, data_dir), moment or _default_cutoff()
    )


def gw_and_team(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the member-by-gameweek calendar, including the members' alphabetical order.

    Unplayed weeks are included so that charts have a continuous axis. A missing member name
    defaults to 'Average'.
    """
    return _publish(CALENDAR, spark, data_dir, out_dir)[0]


def match_standings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish both sides of every match with running totals, league position and score ranks.

    Results depend only on scores, so an unplayed 0-0 is a draw. A missing score makes the result
    'Unknown' and leaves that week's totals null. Positions are unique; tied scores get the average
    rank.
    """
    return _publish(STANDINGS, spark, data_dir, out_dir)[0]


def player_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each player's owner per gameweek, with slot, score and price as of that week.

    Only members' picks of catalogue players appear. ``status`` distinguishes starters from the
    bench, and ``minutes_played`` shows whether the player played. A week with two price records
    produces two rows for the pick.
    """
    return _publish(PLAYER_SCORES, spark, data_dir, out_dir)[0]


def transfer_values(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each transfer request with the points both players later scored in that league.

    Denied requests are valued too. Only weeks in which the player was owned in the league count.
    Ids are assigned before incomplete and lapsed requests are filtered out, so they have gaps.
    """
    return _publish(TRANSFERS, spark, data_dir, out_dir)[0]


def draft_picks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each league's draft board, comparing draft slots with season points by position.

    Every catalogue player is on every league's board, drafted or not. A positive rank difference
    means that the player outperformed their draft slot.
    """
    return _publish(DRAFT_BOARD, spark, data_dir, out_dir)[0]


def bootstrap_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each season's bootstrap document of players and clubs, and read back its items.

    Players are in catalogue order with string ids; clubs are in id order. ``field_names`` lists
    each item's keys as written, omitting fields that have no column in the source table.
    """
    players = PLAYERS.read_present(spark, data_dir)
    clubs = CLUBS.read(spark, data_dir)
    return _publish_bootstrap(players, clubs, out_dir).drop("null_fields")


def bootstrap_from_catalogue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each season's bootstrap document directly from the fields in its catalogue response.

    A player field is omitted if no player in the current catalogue has it, even as an explicit
    null. Returns the items as read back, with the number of ``null_fields`` in each.
    """
    catalogues = _read_current_documents(spark, data_dir, feeds.CATALOGUE)
    players = feeds.players(catalogues).join(
        feeds.collect_player_field_names(catalogues), "season", "left"
    )
    return _publish_bootstrap(players, feeds.clubs(catalogues), out_dir)


def publish_source_fields(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the calendar and draft board from the responses, passing through undeclared fields.

    A field on both a choice and a player is written twice, suffixed ``_x`` and ``_y``. Returns one
    row per record read back from the JSON files, with its non-null ``extras`` as name=value.
    """
    documents = _read_current_documents(
        spark, data_dir, feeds.DETAILS, feeds.CHOICES, feeds.CATALOGUE
    )
    return publish_with_extras(
        documents, Site(spark, resolve_output_dir(spark, out_dir))
    )


def refresh_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    moment: datetime | None = None,
) -> DataFrame:
    """Count and store the records added to and removed from each league's five tables.

    The baseline is built from the responses fetched before ``moment``, which defaults to
    January 1 (UTC) of each season.
    """
    fetches = read_all_fetches(spark, data_dir)
    return compute_changes_since(
        fetches, moment or _default_cutoff(), resolve_output_dir(spark, out_dir)
    )


def csv_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the calendar as CSV only, and read it back to show that order and text round-trip."""
    df, files = _publish(CALENDAR, spark, data_dir, out_dir, only=CALENDAR.csv_name)
    report_schema = df.select(
        "gw", "team", "entry_id", "team_name", "waiver_pick"
    ).schema
    records = numbered_records(files, *declared_fields(report_schema))
    return records.select(*LEAGUE_KEY, "record_no", *report_schema.names)


def json_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write standings as JSON only, and read them back to show that order and nulls round-trip."""
    df, files = _publish(STANDINGS, spark, data_dir, out_dir, only=STANDINGS.json_name)
    report_columns = [
        "gw",
        "team",
        "team_entry_id",
        "team_name",
        "team_points",
        "gw_team_points_rank",
    ]
    field_count = F.size("names").alias("field_count")
    records = numbered_records(
        files, field_count, *declared_fields(df.select(report_columns).schema)
    )
    return records.select(*LEAGUE_KEY, "record_no", "field_count", *report_columns)
