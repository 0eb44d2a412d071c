"""Squad composition metrics: cost and club concentration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.functions.game import price_in_millions
from dugout.functions.totals import total
from dugout.operators.ranking import TiedRank, with_ranks
from dugout.operators.skew import GroupSizes
from dugout.plans.players.catalogue import with_player_fields
from dugout.plans.players.prices import with_price_as_of
from dugout.plans.squads.lineups import get_distinct_starts, build_squads
from dugout.rules import ENTRY_KEY, LEAGUE_WEEK_KEY, LINEUP_KEY


def compute_squad_costs(picks: DataFrame, price_history: DataFrame) -> DataFrame:
    """Compute each squad's cost as of its gameweek and rank it within the league."""
    squad_players = build_squads(picks).select(
        *LINEUP_KEY, F.explode("squad").alias("element")
    )
    costs = (
        with_price_as_of(squad_players, price_history)
        .groupBy(LINEUP_KEY)
        .agg(
            F.count("tenths").alias("priced"),
            F.count_if(F.isnull("tenths")).alias("unpriced"),
            total("tenths").alias("tenths"),
        )
    )
    rank_specs = {"value_rank": TiedRank("tenths")}
    return with_ranks(
        costs, LEAGUE_WEEK_KEY, rank_specs, GroupSizes(picks, LEAGUE_WEEK_KEY)
    ).select(
        *LINEUP_KEY,
        "priced",
        "unpriced",
        price_in_millions("tenths").alias("squad_value"),
        F.col("value_rank").cast("int"),
    )


def compute_club_concentration(
    picks: DataFrame, players: DataFrame, clubs: DataFrame
) -> DataFrame:
    """Compute each team's top club by starts and its Herfindahl index across clubs."""
    starts_by_club = (
        with_player_fields(get_distinct_starts(picks), players, "team AS club")
        .filter("club IS NOT NULL")
        .groupBy(*ENTRY_KEY, "club")
        .agg(F.count("*").alias("n"))
    )
    team_stats = starts_by_club.groupBy(ENTRY_KEY).agg(
        F.sum("n").alias("starts"),
        F.count("*").alias("club_count"),
        F.expr("min_by(club, struct(-n, club)) AS top_club"),
        F.expr("max(n) / sum(n) AS top_share"),
        F.expr("sum(n * n) / (sum(n) * sum(n)) AS concentration"),
    )
    club_names = clubs.selectExpr(
        "season", "id AS top_club", "short_name AS top_club_name"
    )
    return team_stats.join(club_names, ["season", "top_club"], "left").select(
        *ENTRY_KEY,
        "starts",
        "club_count",
        "top_club",
        "top_club_name",
        "top_share",
        "concentration",
    )
