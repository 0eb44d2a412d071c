"""Aggregate transfer market metrics: demand, competition and acceptance rates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dugout.functions.game import is_accepted, is_waiver
from dugout.functions.totals import sum_points_in_range
from dugout.operators.fixed_point import solve_with_broadcast
from dugout.plans.players.catalogue import with_player_fields, with_web_name
from dugout.plans.players.scoring import with_points_history
from dugout.rules import LEAGUE_KEY, MANAGER_KEY, PLAYER_KEY
from dugout.sources.tables import REQUESTS
from dugout.storage import materialize

_SWAP_KEY = ["season", "element_out", "element_in"]


def find_contested_waivers(
    requests: DataFrame, score_lines: DataFrame, num_weeks: int = 4
) -> DataFrame:
    """Find players claimed by multiple managers in a week, with points over the next ``num_weeks``."""
    waivers = requests.filter(is_waiver()).dropna(subset=["entry", "event"])
    contested = (
        REQUESTS.distinct(waivers, "entry", "event", "element_in", "result", "added")
        .groupBy(*LEAGUE_KEY, "event", "element_in")
        .agg(
            F.count("*").alias("claims"),
            F.count_distinct("entry").alias("claimants"),
            F.min_by("entry", F.when(is_accepted(), F.col("src_pos"))).alias("winner"),
            F.min_by("entry", F.struct("added", "src_pos")).alias("first_asker"),
        )
        .filter("claimants > 1")
    )
    next_points = sum_points_in_range(
        "weeks", F.col("event"), F.col("event") + num_weeks
    )
    return with_points_history(contested, score_lines, "element_in", "weeks").select(
        *contested.columns, next_points.alias("next_points")
    )


def rank_most_transferred_players(
    requests: DataFrame, players: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` most signed and most dropped players per gameweek."""
    accepted = requests.filter(is_accepted() & F.isnotnull("event"))
    rank_window = Window.partitionBy("season", "event", "chart").orderBy(
        F.desc("moves"), "element"
    )
    ranked = (
        REQUESTS.distinct(accepted, "event", "element_in", "element_out")
        .unpivot(["season", "event"], ["element_in", "element_out"], "side", "element")
        .groupBy("season", "event", "element")
        .agg(
            F.expr("count_if(side = 'element_in') AS adds"),
            F.expr("count_if(side = 'element_out') AS drops"),
        )
        .selectExpr("*", "stack(2, 'added', adds, 'dropped', drops) AS (chart, moves)")
        .filter("moves > 0")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
    )
    return with_web_name(ranked, players).select(
        "season", "event", "chart", "place", "element", "web_name", "adds", "drops"
    )


def outcome_rollup(requests: DataFrame, players: DataFrame) -> DataFrame:
    """Roll up request, acceptance and manager counts by season, kind and playing position."""
    dimensions = ["season", "kind", "element_type"]
    deduplicated = REQUESTS.distinct(requests, "entry", "kind", "result", "element_in")
    # Pre-aggregate by manager, because a rollup replicates its input once per grouping set.
    per_manager = (
        with_player_fields(deduplicated, players, "element_type", player="element_in")
        .groupBy(*MANAGER_KEY, "kind", "element_type")
        .agg(
            F.count("*").alias("requests"), F.count_if(is_accepted()).alias("accepted")
        )
        .withColumn("manager", F.when(F.isnotnull("entry"), F.struct(MANAGER_KEY)))
        .withColumns(
            {
                name: F.expr(f"coalesce(string({name}), 'unknown')")
                for name in dimensions
            }
        )
    )
    return (
        per_manager.rollup(dimensions)
        .agg(
            (len(dimensions) - F.bit_count(F.grouping_id())).alias("depth"),
            F.sum("requests").alias("requests"),
            F.sum("accepted").alias("accepted"),
            F.count_distinct("manager").alias("managers"),
        )
        .fillna("all", dimensions)
        .selectExpr(
            "depth",
            *dimensions,
            "requests",
            "accepted",
            "accepted / requests AS accepted_share",
            "managers",
        )
    )


def _count_swaps(requests: DataFrame) -> DataFrame:
    """Count requests per season and ordered player pair. The player count bounds the output size."""
    deduplicated = REQUESTS.distinct(requests, "element_out", "element_in")
    return deduplicated.groupBy(_SWAP_KEY).agg(F.count("*").alias("requests"))


def find_frequent_swaps(requests: DataFrame, one_in_n: int = 2000) -> DataFrame:
    """Find swaps that make up at least 1 / ``one_in_n`` of a season's requests, using exact counts."""
    swaps = _count_swaps(requests)
    season_totals = swaps.groupBy("season").agg(
        F.sum("requests").alias("season_requests")
    )
    return swaps.join(season_totals, "season").filter(
        f"requests * {one_in_n} >= season_requests"
    )


def compute_swap_pagerank(requests: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute PageRank over each season's accepted swaps, with edges from dropped to signed player.

    Dangling nodes (players who were never dropped) distribute their score uniformly. This only
    scales all scores by a constant factor, so the solver omits it and the result is normalised.
    """
    accepted = requests.filter(is_accepted()).filter("element_in != element_out")
    swaps = materialize(_count_swaps(accepted))
    transfer_counts = (
        swaps.unpivot(
            ["season", "requests"], ["element_in", "element_out"], "side", "element"
        )
        .groupBy(PLAYER_KEY)
        .agg(
            F.expr("sum(if(side = 'element_in', requests, 0)) AS signed"),
            F.expr("sum(if(side = 'element_out', requests, 0)) AS dropped"),
        )
    )
    transition_prob = F.col("requests") / F.sum("requests").over(
        Window.partitionBy("season", "element_out")
    )
    edges = swaps.withColumn("weight", damping * transition_prob).selectExpr(
        "season", "element_in AS node", "element_out AS source", "weight"
    )
    nodes = transfer_counts.selectExpr("season", "element AS node", "1d AS constant")
    raw_scores = solve_with_broadcast(nodes, edges, ["season"])
    score = F.col("value") / F.sum("value").over(Window.partitionBy("season"))
    scores = raw_scores.select(
        "season", F.col("node").alias("element"), score.alias("score")
    )
    return transfer_counts.join(scores, PLAYER_KEY)
