"""Build the published player scores: each player's weekly owner, slot, score and price."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.functions.game import is_starter
from dugout.operators.columns import cast_ids_to_string
from dugout.operators.folding import CompactRows
from dugout.operators.lookups import with_join_hint
from dugout.operators.skew import spread
from dugout.plans.league.members import managed_entries, name_entries
from dugout.plans.players import prices
from dugout.plans.players.catalogue import build_player_dimension
from dugout.plans.players.scoring import build_dense_week_stats
from dugout.plans.squads.ownership import get_owned_players
from dugout.rules import (
    ENTRY_KEY,
    GAMEWEEKS,
    LEAGUE_KEY,
    LEAGUE_WEEK_KEY,
    LINEUP_KEY,
    PLAYER_KEY,
    PLAYER_WEEK_KEY,
    STARTERS,
)
from dugout.sinks.formats import label_fragment, with_fragments
from dugout.storage import materialize

SCORE_COLUMNS = (
    """team_id entry_name player_first_name player_last_name gw number position
    total_points minutes_played first_name second_name web_name element_type team status
    player_name price""".split()
)

SCORE_COLUMN_ALIASES = {"player_name": "Player Name", "price": "Price"}

# Groups of adjacent output columns that are constant per lineup, or per player-week across leagues.
_LINEUP_FRAGMENTS = {
    "_team": "team_id entry_name player_first_name player_last_name".split()
}
_WEEK_FRAGMENTS = {
    "_week": """total_points minutes_played first_name second_name web_name element_type
        team""".split(),
    "_price": ["player_name", "price"],
}

# Sort by gameweek and catalogue order, then by owner and price record.
SCORE_ORDER = ["gw", "catalogue_pos", "number", "team_id", "price_pos"]


def score_defaults(player_weeks: DataFrame) -> DataFrame:
    """Default weeks without score lines to zero points and no appearance."""
    return player_weeks.fillna({"total_points": 0, "minutes_played": "no"})


def build_priced_weeks(
    players: DataFrame,
    score_lines: DataFrame,
    price_records: DataFrame,
    gameweeks: int = GAMEWEEKS,
) -> DataFrame:
    """Build weekly scores for every catalogue player, with prices from ``price_records``.

    All leagues share these rows, so they are computed once per season and materialized. A week with
    two price records has two rows, each with the full week's points.
    """
    stats = build_dense_week_stats(score_lines, players, gameweeks)
    stats = score_defaults(stats).select(
        *PLAYER_WEEK_KEY, "total_points", "minutes_played"
    )
    return materialize(
        prices.carry_price_forward(prices.attach_price(stats, price_records))
    )


def ensure_lineups(picks: DataFrame) -> DataFrame:
    """Aggregate to one row per lineup with its distinct ``picks``, unless already aggregated."""
    if "picks" in picks.columns:
        return picks
    return picks.groupBy(LINEUP_KEY).agg(
        F.collect_set(F.struct("element", "position")).alias("picks")
    )


def as_picks(lineups: DataFrame) -> DataFrame:
    """Explode lineups into one row per pick, unless already exploded."""
    if "picks" not in lineups.columns:
        return lineups
    return lineups.select("*", F.inline("picks")).drop("picks")


def get_managed_lineups(picks: DataFrame, entries: DataFrame) -> DataFrame:
    """Return league members' lineups with their distinct ``picks`` and team and manager names."""
    managers = managed_entries(name_entries(entries)).select(
        *ENTRY_KEY, "entry_name", "player_first_name", "player_last_name"
    )
    return ensure_lineups(picks).join(managers, ENTRY_KEY)


def materialize_lineups(picks: DataFrame, entries: DataFrame) -> CompactRows:
    """Materialize ``get_managed_lineups`` as compact rows that expand to one row per pick."""
    return CompactRows(
        get_managed_lineups(picks, entries), as_picks, "size(picks)"
    ).stored()


def attach_manager(picks: DataFrame, entries: DataFrame) -> DataFrame:
    """Return league members' deduplicated picks with team and manager names."""
    return materialize_lineups(picks, entries).rows


def attach_owner(
    player_weeks: DataFrame, picks: DataFrame, leagues: DataFrame
) -> DataFrame:
    """Return every player-week per league: one row per pick, or one with a null owner if unowned.

    ``picks`` must contain only picks from ``leagues``. Most rows have no owner, so they are
    generated from each league's weekly owned-player sets to avoid shuffling them in an outer join.
    """
    owned_by_week = F.map_from_entries(F.collect_list(F.struct("gw", "owned"))).alias(
        "held"
    )
    league_ownership = get_owned_players(picks).groupBy(LEAGUE_KEY).agg(owned_by_week)
    unowned = (
        spread(
            leagues.select(LEAGUE_KEY)
            .distinct()
            .join(league_ownership, LEAGUE_KEY, "left"),
            "league_id",
        )
        .join(with_join_hint(player_weeks.select("season", "gw").distinct()), "season")
        .selectExpr(*LEAGUE_WEEK_KEY, "coalesce(held[gw], array()) AS held")
        .join(with_join_hint(player_weeks), ["season", "gw"])
        .filter("NOT array_contains(held, element)")
        .select(
            *LEAGUE_KEY, "element", "gw", *player_weeks.drop(*PLAYER_WEEK_KEY).columns
        )
    )
    return unowned.unionByName(
        owned_only(player_weeks, picks), allowMissingColumns=True
    )


def owned_only(player_weeks: DataFrame, picks: DataFrame) -> DataFrame:
    """Return the owned rows of ``attach_owner`` without generating the unowned ones."""
    return picks.join(with_join_hint(player_weeks), PLAYER_WEEK_KEY)


def attach_player(df: DataFrame, players: DataFrame) -> DataFrame:
    """Add the player's names, playing position and club."""
    return df.join(
        with_join_hint(
            build_player_dimension(players).drop("code"), no_larger_than=players
        ),
        PLAYER_KEY,
    )


def lineup_status(picks: DataFrame, starter_count: int = STARTERS) -> DataFrame:
    """Add ``status``: 'played' for a starting slot, whether or not the player appeared."""
    return picks.withColumn(
        "status", F.when(is_starter(starter_count), "played").otherwise("benched")
    )


def build_owned_scores(
    lineups: CompactRows,
    players: DataFrame,
    player_weeks: DataFrame,
    starter_count: int = STARTERS,
) -> CompactRows:
    """Build the published score rows with sort-only columns appended. See ``build_priced_weeks``."""
    enriched_weeks = with_fragments(
        attach_player(player_weeks, players), _WEEK_FRAGMENTS, SCORE_COLUMN_ALIASES
    )
    enriched_weeks = with_join_hint(enriched_weeks, no_larger_than=player_weeks)
    label_fragments = {"_number": ["number"], "_status": ["status"]}

    def expand_lineups(compact_df: DataFrame) -> DataFrame:
        team_lineups = cast_ids_to_string(compact_df, "entry_id").withColumnRenamed(
            "entry_id", "team_id"
        )
        scored_picks = as_picks(with_fragments(team_lineups, _LINEUP_FRAGMENTS)).join(
            enriched_weeks, PLAYER_WEEK_KEY
        )
        output_df = cast_ids_to_string(
            lineup_status(scored_picks, starter_count), "element"
        )
        return output_df.withColumnRenamed("element", "number").select(
            *LEAGUE_KEY,
            *SCORE_COLUMNS,
            "catalogue_pos",
            "price_pos",
            *_LINEUP_FRAGMENTS,
            *_WEEK_FRAGMENTS,
            *(
                label_fragment(field).alias(name)
                for name, (field,) in label_fragments.items()
            ),
        )

    return replace(
        lineups,
        unfold=expand_lineups,
        fragments=_LINEUP_FRAGMENTS | _WEEK_FRAGMENTS | label_fragments,
    )
