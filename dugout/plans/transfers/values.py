"""Transfer valuation: three measures of the points gained and lost."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout.functions.game import is_accepted, is_waiver
from dugout.functions.totals import sum_points_in_range
from dugout.operators.columns import cast_columns, cast_ids_to_string
from dugout.operators.lookups import with_join_hint
from dugout.operators.ranking import RowNumber, TiedRank, with_ranks
from dugout.operators.skew import GroupSizes
from dugout.plans.league.members import managed_entries
from dugout.plans.players.catalogue import with_web_name
from dugout.plans.players.scoring import with_points_history
from dugout.rules import (
    ENTRY_KEY,
    GAMEWEEKS,
    LEAGUE_KEY,
    MANAGER_KEY,
    PLAYER_KEY,
    to_sort_key,
)
from dugout.sources.tables import REQUESTS
from dugout.storage import materialize

TRANSFER_COLUMNS = (
    """id element_in element_out entry event kind result web_name_x web_name_y
    total_points_in total_points_out""".split()
)

_DESCRIPTIVE_COLUMNS = ["entry", "event", "kind", "result"]
_SIDES = ("in", "out")


def number_transfers(requests: DataFrame) -> DataFrame:
    """Deduplicate requests and assign a 1-based ``id`` per league, in the order they were settled."""
    deduplicated = REQUESTS.distinct(
        requests, *_DESCRIPTIVE_COLUMNS, "element_in", "element_out"
    )
    ranks = {"id": RowNumber(["src_pos"])}
    numbered = with_ranks(
        deduplicated, to_sort_key(LEAGUE_KEY), ranks, GroupSizes(requests, LEAGUE_KEY)
    )
    return cast_columns(numbered, "int", "id").drop("src_pos")


def transfer_names(
    transfers: DataFrame, players: DataFrame, name_in_col: str, name_out_col: str
) -> DataFrame:
    """Add both players' display names, defaulting to 'Unknown' for players who have left the game."""
    named = with_web_name(transfers, players, "element_in", name_in_col)
    return with_web_name(named, players, "element_out", name_out_col)


def compute_league_earnings(
    picks: DataFrame,
    entries: DataFrame,
    player_weeks: DataFrame,
    num_gameweeks: int = GAMEWEEKS,
) -> DataFrame:
    """Compute the points owners ``earned`` per gameweek, for each league and player ever owned in it.

    The totals match the published player scores: they include every owner and benched players, and
    count a gameweek once per row in ``player_weeks``. The gameweeks in which a team owned a player
    are aggregated into a bitmask, which deduplicates picks and keeps the shuffle small.
    """
    if num_gameweeks >= 64:
        raise ValueError("A season can have at most 63 gameweeks.")

    def sum_by_gameweek(template: str) -> Column:
        sums = (
            f"bigint(sum({template.format(gw=gw)}))"
            for gw in range(1, num_gameweeks + 1)
        )
        return F.expr(f"array({', '.join(sums)})")

    points = player_weeks.groupBy(PLAYER_KEY).agg(
        sum_by_gameweek("if(gw = {gw}, total_points, 0)").alias("worth")
    )
    return materialize(
        picks.filter(F.col("gw").between(1, num_gameweeks))
        .groupBy(*ENTRY_KEY, "element")
        .agg(
            F.expr("bit_or(shiftleft(1L, gw)) AS held"), F.max("gw").alias("last_held")
        )
        .join(managed_entries(entries), ENTRY_KEY, "left_semi")
        .join(with_join_hint(points, no_larger_than=player_weeks), PLAYER_KEY)
        .groupBy(*LEAGUE_KEY, "element")
        .agg(
            sum_by_gameweek("getbit(held, {gw}) * worth[{gw} - 1]").alias("earned"),
            F.max("last_held").alias("last_held"),
        )
    )


def scores_since(
    transfers: DataFrame,
    earnings: DataFrame,
    requests: DataFrame,
    sides: Sequence[str] = _SIDES,
) -> DataFrame:
    """Add the points earned by the 'in' and 'out' players from the transfer's gameweek onwards.

    The sum is stored in ``total_points_<side>``. ``lapsed_<side>`` flags a player who was owned in
    the league, but only before that gameweek.
    """
    slice_expr = "slice(earned, greatest(event, 1), if(event IS NULL, 0, size(earned)))"
    total_points = F.expr(
        f"zeroifnull(aggregate({slice_expr}, 0d, (sum, week) -> sum + week))"
    )
    is_lapsed = F.expr("coalesce(last_held < event, false)")
    for side in sides:
        player_col = f"element_{side}"
        transfers = (
            GroupSizes(requests, [*LEAGUE_KEY, player_col])
            .join(transfers, earnings.withColumnRenamed("element", player_col), "left")
            .withColumns(
                {f"total_points_{side}": total_points, f"lapsed_{side}": is_lapsed}
            )
            .drop("earned", "last_held")
        )
    return transfers


def with_points_in(
    requests: DataFrame, earnings: DataFrame, keep_lapsed: bool = False
) -> DataFrame:
    """Number the requests and add the incoming player's points from the request's gameweek onwards.

    Drops incomplete requests and, unless ``keep_lapsed`` is set, those with a lapsed incoming player.
    """
    complete = number_transfers(requests).dropna(subset=_DESCRIPTIVE_COLUMNS)
    valued = scores_since(complete, earnings, requests, ["in"])
    return valued if keep_lapsed else valued.filter("NOT lapsed_in")


def with_points_out(
    requests: DataFrame, earnings: DataFrame, keep_lapsed: bool = False
) -> DataFrame:
    """Apply ``with_points_in``, then the same valuation and filter for the outgoing player."""
    valued = scores_since(
        with_points_in(requests, earnings, keep_lapsed), earnings, requests, ["out"]
    )
    return valued if keep_lapsed else valued.filter("NOT lapsed_out")


def build_published_transfers(
    requests: DataFrame,
    players: DataFrame,
    earnings: DataFrame,
    keep_lapsed: bool = False,
) -> DataFrame:
    """Build the published rows: each request, accepted or not, with both players' subsequent points.

    Ids are assigned before filtering. Incomplete requests are then dropped and, unless
    ``keep_lapsed`` is set, so are those with a player owned in the league only before the transfer.
    """
    transfers = with_points_out(requests, earnings, keep_lapsed)
    named = transfer_names(transfers, players, "web_name_x", "web_name_y")
    return cast_ids_to_string(named, "element_in", "element_out").select(
        *LEAGUE_KEY, *TRANSFER_COLUMNS
    )


def rank_managers_by_net_points(transfers: DataFrame, requests: DataFrame) -> DataFrame:
    """Rank a league's managers by the net points of their accepted, published transfers."""
    totals = (
        transfers.filter(is_accepted())
        .withColumn("gain", F.expr("total_points_in - total_points_out"))
        .groupBy(MANAGER_KEY)
        .agg(
            F.count("*").alias("transfers"),
            F.count_if(is_waiver()).alias("waivers"),
            F.expr("count_if(gain > 0) AS gainful"),
            F.sum("gain").alias("net_points"),
            F.expr("min_by(id, struct(-gain, id)) AS best_id"),
            F.expr("min_by(id, struct(gain, id)) AS worst_id"),
        )
    )
    ranks = {"net_rank": TiedRank("net_points")}
    ranked = with_ranks(totals, LEAGUE_KEY, ranks, GroupSizes(requests, LEAGUE_KEY))
    return cast_columns(ranked, "int", "net_rank")


def _with_net_points(
    transfers: DataFrame, score_lines: DataFrame, stop: str | None
) -> DataFrame:
    """Add both players' points from ``event`` to column ``stop`` (exclusive), and the difference."""
    points = sum_points_in_range("weeks", F.col("event"), F.col(stop) if stop else None)
    for side in _SIDES:
        transfers = (
            with_points_history(transfers, score_lines, f"element_{side}", "weeks")
            .withColumn(f"points_{side}", F.when(F.isnotnull("event"), points))
            .drop("weeks")
        )
    return transfers.withColumn("net_points", F.expr("points_in - points_out"))


def value_rest_of_season(
    requests: DataFrame, score_lines: DataFrame, players: DataFrame
) -> DataFrame:
    """Value every request by its players' points from its gameweek onwards, regardless of ownership."""
    named = transfer_names(number_transfers(requests), players, "name_in", "name_out")
    return _with_net_points(named, score_lines, stop=None).select(
        *LEAGUE_KEY,
        "id",
        *_DESCRIPTIVE_COLUMNS,
        *(
            f"{prefix}_{side}"
            for prefix in ("element", "name", "points")
            for side in _SIDES
        ),
        "net_points",
    )


def value_while_held(requests: DataFrame, score_lines: DataFrame) -> DataFrame:
    """Value every accepted transfer over the gameweeks until the incoming player was released."""
    accepted = requests.filter(is_accepted()).dropna(subset=["entry", "event"])
    join_key = [*MANAGER_KEY, "element_in"]
    # Keep only the last release per gameweek: it is enough to tell whether any follows a signing.
    releases = (
        accepted.groupBy(
            *MANAGER_KEY, F.col("element_out").alias("element_in"), "event"
        )
        .agg(F.max("src_pos").alias("src_pos"))
        .groupBy(join_key)
        .agg(F.collect_list(F.struct("event", "src_pos")).alias("releases"))
    )
    transfers = REQUESTS.distinct(
        accepted, "entry", "event", "element_in", "element_out"
    )
    next_release_expr = (
        "array_min(filter(releases, r -> r > struct(event, src_pos))).event"
    )
    ownership_periods = GroupSizes(accepted, join_key).join(transfers, releases, "left")
    ownership_periods = ownership_periods.withColumn(
        "released_gw", F.expr(next_release_expr)
    )
    return _with_net_points(ownership_periods, score_lines, stop="released_gw").select(
        *transfers.columns, "released_gw", "points_in", "points_out", "net_points"
    )
