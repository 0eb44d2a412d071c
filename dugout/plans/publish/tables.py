"""Definitions of the five published tables, including their inputs and output files."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache, cached_property
from threading import Lock
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from dugout.concurrency import run_concurrently
from dugout.operators.folding import CompactRows
from dugout.plans.draft.board import BOARD_ORDER, build_published_board
from dugout.plans.league.members import build_member_calendar
from dugout.plans.league.standings import STANDINGS_ORDER, standings
from dugout.plans.players import prices
from dugout.plans.players.catalogue import build_crosswalk
from dugout.plans.squads.scores import (
    SCORE_ORDER,
    SCORE_COLUMN_ALIASES,
    as_picks,
    build_owned_scores,
    build_priced_weeks,
    materialize_lineups,
)
from dugout.plans.transfers.values import (
    compute_league_earnings,
    build_published_transfers,
)
from dugout.rules import GAMEWEEKS, LEAGUE_KEY, PICKS_PER_ROUND, STARTERS
from dugout.sinks.bootstrap import BOOTSTRAP_NAME
from dugout.sinks.formats import FileFormat, csv_format, json_format
from dugout.sinks.league_files import write_league_files
from dugout.sinks.site import Site
from dugout.sources import feeds
from dugout.sources.buckets import read_bucketed_by_team
from dugout.sources.tables import (
    CHOICES,
    CLASSIC_PLAYERS,
    ENTRIES,
    MATCHES,
    PICKS,
    PLAYERS,
    PRICE_HISTORY,
    REQUESTS,
    SCORE_LINES,
    Table,
)


@dataclass(frozen=True)
class Options:
    """Options that affect the published files. Existing dashboards expect the defaults.

    ``one_price_per_week`` keeps only each week's last price record to avoid double counting.
    ``link_prices_by_name`` matches prices to players by name instead of by id.
    ``keep_lapsed_transfers`` also publishes requests whose player was owned only beforehand.
    ``source_fields`` makes a refresh follow the source schema: the calendar and draft board pass
    through undeclared fields, and the bootstrap document omits absent ones.
    ``compress`` stores the tables in a site's versions as ``<name>.zst``.
    """

    gameweeks: int = GAMEWEEKS
    starters: int = STARTERS
    picks_per_round: int = PICKS_PER_ROUND
    one_price_per_week: bool = False
    link_prices_by_name: bool = False
    keep_lapsed_transfers: bool = False
    source_fields: bool = False
    compress: bool = False


@dataclass(frozen=True)
class TableBuilder:
    """Builds the published tables from one set of flat source tables and options.

    Each table is returned materialized in its most compact form. ``load_by_team`` may return picks
    and members bucketed for a shuffle-free join, and picks grouped into whole line-ups.
    """

    load: Callable[[Table], DataFrame]
    options: Options = Options()
    load_by_team: Callable[[Table], DataFrame] | None = None
    _building_weeks: Lock = field(default_factory=Lock, init=False, repr=False)
    _loading_teams: Lock = field(default_factory=Lock, init=False, repr=False)

    @classmethod
    def of_folder(
        cls, spark: SparkSession, data_dir: str, options: Options = Options()
    ) -> Self:
        return cls(
            cache(lambda table: table.read(spark, data_dir)),
            options,
            lambda table: read_bucketed_by_team(
                spark, table.location(spark, data_dir), table.schema
            ),
        )

    def _tables(self, *tables: Table) -> list[DataFrame]:
        return [self.load(table) for table in tables]

    def price_records(self) -> DataFrame:
        players, classic_players, history = self._tables(
            PLAYERS, CLASSIC_PLAYERS, PRICE_HISTORY
        )
        if self.options.one_price_per_week:
            history = prices.get_closing_prices(history)
        records = prices.price_records(history, classic_players)
        if self.options.link_prices_by_name:
            records = prices.map_to_catalogue_ids(
                records, build_crosswalk(players, classic_players)
            )
        return records

    @cached_property
    def _weeks(self) -> DataFrame:
        players, score_lines = self._tables(PLAYERS, SCORE_LINES)
        return build_priced_weeks(
            players, score_lines, self.price_records(), self.options.gameweeks
        )

    def weeks(self) -> DataFrame:
        """Return the player-weeks for all seasons, shared across concurrent table builds."""
        with self._building_weeks:
            return self._weeks

    @cached_property
    def _teams(self) -> list[DataFrame]:
        return [(self.load_by_team or self.load)(table) for table in (PICKS, ENTRIES)]

    def teams(self) -> list[DataFrame]:
        """Return the picks and members, shared across concurrent table builds."""
        with self._loading_teams:
            return self._teams

    def calendar(self) -> CompactRows:
        return build_member_calendar(self.load(ENTRIES), self.options.gameweeks)

    def standings(self) -> CompactRows:
        return CompactRows(standings(*self._tables(MATCHES, ENTRIES))).stored()

    def player_scores(self) -> CompactRows:
        players = self.load(PLAYERS)
        lineups, player_weeks = run_concurrently(
            players.sparkSession, lambda: materialize_lineups(*self.teams()), self.weeks
        )
        return build_owned_scores(lineups, players, player_weeks, self.options.starters)

    def earnings(self) -> DataFrame:
        picks, entries = self.teams()
        return compute_league_earnings(
            as_picks(picks), entries, self.weeks(), self.options.gameweeks
        )

    def transfers(self) -> CompactRows:
        keep_lapsed = self.options.keep_lapsed_transfers
        requests, players = self._tables(REQUESTS, PLAYERS)
        transfers = build_published_transfers(
            requests, players, self.earnings(), keep_lapsed
        )
        return CompactRows(transfers).stored()

    def draft_board(self) -> CompactRows:
        return build_published_board(
            *self._tables(CHOICES, PLAYERS), self.options.picks_per_round
        )


@dataclass(frozen=True)
class PublishedTable:
    """A published table, with output files for each league that appears in ``source``.

    ``hidden`` columns are used only for sorting, and ``titles`` maps columns to their names in the
    files. ``points_column`` is summed when the files are validated. ``reads`` lists every feed the
    table depends on: a refresh rebuilds it only if one of them has changed.
    ``divided_by`` is a SQL expression that derives a published column from a compact row, used to
    partition a league into small groups of records.
    """

    build: Callable[[TableBuilder], CompactRows]
    source: Table
    reads: Sequence[feeds.Feed]
    csv_name: str
    json_name: str
    order: Sequence[str]
    divided_by: str
    points_column: str | None = None
    hidden: Sequence[str] = ()
    titles: Mapping[str, str] = field(default_factory=dict)

    @property
    def name(self) -> str:
        return self.json_name.removesuffix(".json")

    @property
    def outputs(self) -> list[str]:
        return [self.csv_name, self.json_name]

    def formats(self, table: CompactRows, only: str | None = None) -> list[FileFormat]:
        """Return both file formats for a ``build`` result, or ``only`` the one with that name."""
        schema = table.rows.drop(*LEAGUE_KEY, *self.hidden).schema
        format_factories = {self.csv_name: csv_format, self.json_name: json_format}
        names = [only] if only else format_factories
        return [
            format_factories[name](name, schema, self.titles, table.fragments)
            for name in names
        ]

    def write(
        self,
        table: CompactRows,
        version: str,
        leagues: DataFrame,
        only: str | None = None,
        compress: bool = False,
    ) -> DataFrame:
        """Write the result of ``build`` to a site version and return the list of files."""
        formats = self.formats(table, only)
        return write_league_files(
            table, self.order, formats, version, leagues, compress
        )

    def publish(
        self, builder: TableBuilder, site: Site, only: str | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Write the table and commit its files to the site. Return its rows and those files."""
        table = self.build(builder)
        leagues = builder.load(self.source)
        files = self.write(
            table, site.new_version(), leagues, only, builder.options.compress
        )
        site.commit(files)
        return table.rows.drop(*self.hidden), files


_SCORE_FEEDS = (feeds.DETAILS, feeds.LINEUPS, *feeds.SEASON_FEEDS)

CALENDAR = PublishedTable(
    TableBuilder.calendar,
    source=ENTRIES,
    reads=[feeds.DETAILS],
    csv_name="gw_and_team.csv",
    json_name="gw_and_team.json",
    order=["gw", "alphabetic_order"],
    divided_by="id",
)
STANDINGS = PublishedTable(
    TableBuilder.standings,
    source=MATCHES,
    reads=[feeds.DETAILS],
    csv_name="matches.csv",
    json_name="matches.json",
    order=STANDINGS_ORDER,
    divided_by="team",
    points_column="team_points",
)
PLAYER_SCORES = PublishedTable(
    TableBuilder.player_scores,
    source=PICKS,
    reads=_SCORE_FEEDS,
    csv_name="player_scores.csv",
    json_name="player_scores.json",
    order=SCORE_ORDER,
    divided_by="CAST(entry_id AS string)",
    points_column="total_points",
    hidden=["catalogue_pos", "price_pos"],
    titles=SCORE_COLUMN_ALIASES,
)
TRANSFERS = PublishedTable(
    TableBuilder.transfers,
    source=REQUESTS,
    reads=[feeds.TRANSACTIONS, *_SCORE_FEEDS],
    csv_name="transfers.csv",
    json_name="transfers.json",
    order=["id"],
    divided_by="id",
    points_column="total_points_in",
)
DRAFT_BOARD = PublishedTable(
    TableBuilder.draft_board,
    source=CHOICES,
    reads=[feeds.CHOICES, feeds.CATALOGUE],
    csv_name="original_draft_picks.csv",
    json_name="draft_picks.json",
    order=BOARD_ORDER,
    divided_by="entry",
    points_column="total_points",
    hidden=BOARD_ORDER,
)
PUBLISHED_TABLES = (CALENDAR, STANDINGS, PLAYER_SCORES, TRANSFERS, DRAFT_BOARD)
OUTPUTS = [
    *(name for table in PUBLISHED_TABLES for name in table.outputs),
    BOOTSTRAP_NAME,
]

# Maps each output to the field that is summed when its files are validated.
POINTS_FIELDS = {BOOTSTRAP_NAME: "total_points"} | {
    name: table.points_column
    for table in PUBLISHED_TABLES
    if table.points_column
    for name in table.outputs
}


def get_dependent_outputs(feed: feeds.Feed) -> list[str]:
    """Return the outputs that may be affected by a change to one of the feed's documents."""
    outputs = [
        name
        for table in PUBLISHED_TABLES
        if feed in table.reads
        for name in table.outputs
    ]
    return [*outputs, BOOTSTRAP_NAME] if feed == feeds.CATALOGUE else outputs
