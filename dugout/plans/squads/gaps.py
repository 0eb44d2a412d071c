"""Reconstruct squads for gameweeks whose line-up was never fetched."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.functions.game import is_accepted
from dugout.operators.skew import GroupSizes
from dugout.plans.league.members import managed_entries
from dugout.plans.squads.lineups import build_squads
from dugout.rules import ENTRY_KEY, GAMEWEEKS, LEAGUE_KEY, LINEUP_KEY
from dugout.storage import materialize


def find_missing_lineups(picks: DataFrame, entries: DataFrame) -> DataFrame:
    """Find weeks where a member has no picks, within the league's range of weeks with picks.

    ``base_gw`` is the week of the team's most recent earlier line-up, or 0 if there is none.
    """
    lineup_weeks = materialize(
        picks.groupBy(ENTRY_KEY).agg(F.collect_set("gw").alias("fielded"))
    )
    week_range = F.sequence(
        F.min(F.array_min("fielded")), F.max(F.array_max("fielded"))
    )
    teams = managed_entries(entries).select(ENTRY_KEY).distinct()
    return (
        GroupSizes(entries, LEAGUE_KEY)
        .join(teams, lineup_weeks.groupBy(LEAGUE_KEY).agg(week_range.alias("span")))
        .join(lineup_weeks, ENTRY_KEY, "left")
        .withColumn(
            "gw", F.expr("explode(array_except(span, coalesce(fielded, array())))")
        )
        .selectExpr(
            *LINEUP_KEY,
            "zeroifnull(array_max(filter(fielded, week -> week < gw))) AS base_gw",
        )
    )


def reconstruct_squads(
    picks: DataFrame,
    entries: DataFrame,
    choices: DataFrame,
    requests: DataFrame,
    gameweeks: int = GAMEWEEKS,
) -> DataFrame:
    """Return one row per player in each missing line-up, with the ``origin`` of that player.

    Requests do not need to be replayed in sequence. A player's latest move determines whether they
    are in the squad, and players with no moves carry over from the base squad.
    """
    picks = picks.filter(F.col("gw").between(1, gameweeks))
    draft_picks = choices.filter("entry IS NOT NULL").selectExpr(
        *LEAGUE_KEY, "entry", "0", "element"
    )
    base_squads = build_squads(
        picks.select(*LINEUP_KEY, "element").union(draft_picks)
    ).toDF(*ENTRY_KEY, "base_gw", "squad")
    is_latest_move = "get(applied, place + 1).element IS DISTINCT FROM move.element"
    reconstructed = (
        find_missing_lineups(picks, entries)
        .join(base_squads, [*ENTRY_KEY, "base_gw"], "left")
        .join(_get_latest_weekly_moves(requests, gameweeks), ENTRY_KEY, "left")
        .withColumn(
            "applied",
            F.expr(
                "coalesce(filter(moves, m -> m.event > base_gw AND m.event <= gw), array())"
            ),
        )
        .withColumn(
            "signed",
            F.expr(
                f"filter(applied, (move, place) -> move.joins AND {is_latest_move})"
            ),
        )
        .withColumn(
            "stayed", F.expr("array_except(coalesce(squad, array()), applied.element)")
        )
        .selectExpr("*", "explode(concat(signed.element, stayed)) AS element")
    )
    origin_expr = """CASE WHEN array_contains(signed.element, element) THEN 'request'
        WHEN base_gw = 0 THEN 'draft' ELSE 'lineup' END AS origin"""
    return reconstructed.selectExpr(*LINEUP_KEY, "element", "base_gw", origin_expr)


def _get_latest_weekly_moves(requests: DataFrame, gameweeks: int) -> DataFrame:
    """Collect each team's latest move per player and week; ``joins`` is true for a transfer in.

    Regardless of request volume, ``moves`` has at most one item per player and week, in that order.
    """
    accepted = requests.filter(is_accepted() & F.col("event").between(1, gameweeks))
    unpivot_expr = "stack(2, element_out, false, element_in, true) AS (element, joins)"
    return (
        accepted.filter("entry IS NOT NULL")
        .selectExpr(*LEAGUE_KEY, "entry AS entry_id", "event", "src_pos", unpivot_expr)
        .groupBy(*ENTRY_KEY, "element", "event")
        .agg(F.max(F.struct("src_pos", "joins"))["joins"].alias("joins"))
        .groupBy(ENTRY_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("element", "event", "joins"))).alias(
                "moves"
            )
        )
    )
