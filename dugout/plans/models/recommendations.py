"""Recommend free agents to each manager.

The score is the player's ``appeal`` (the probability of a request in a league where they are a free
agent) times the manager's position preference (the share of their requests for that position).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dugout.functions.totals import total
from dugout.operators.lookups import with_join_hint
from dugout.operators.skew import GroupSizes
from dugout.plans.models.training import LinearModel
from dugout.plans.players.scoring import aggregate_week_points
from dugout.plans.squads.ownership import get_owned_players, count_owning_leagues
from dugout.rules import (
    ENTRY_KEY,
    LEAGUE_KEY,
    LEAGUE_WEEK_KEY,
    PLAYER_KEY,
    PLAYER_WEEK_KEY,
    PLAYING_POSITIONS,
)
from dugout.sources.tables import REQUESTS
from dugout.storage import materialize

CUTOFF_GAMEWEEK = 25
HORIZON = 4

# Pseudocount of requests per playing position, so a manager's preferences start out uniform.
_POSITION_PREFERENCE_PRIOR = 20

DEMAND_MODEL = LinearModel(
    {
        "last_points": "log1p(greatest(last_points, 0))",
        "recent_points": "log1p(greatest(recent_points, 0))",
        "mean_points": "season_points / gw",
        "owned_share": "owning / leagues",
        "recent_demand": "ln((recent_requests + 1) / (leagues - owning + 1))",
    },
    label="was_asked",
    logistic=True,
    weight="times",
)


def build_player_features(
    ownership: DataFrame,
    requests: DataFrame,
    catalogue: DataFrame,
    score_lines: DataFrame,
) -> DataFrame:
    """Return catalogue players' form, ownership and demand as of each gameweek in ``ownership``."""
    league_counts = materialize(
        ownership.groupBy("season", "gw").agg(F.count("*").alias("leagues"))
    )
    request_counts = requests.groupBy(*PLAYER_KEY, "event").agg(
        F.count("*").alias("requests")
    )
    weekly_points = aggregate_week_points(score_lines).withColumnRenamed("gw", "event")
    is_recent = F.col("event") > F.col("gw") - HORIZON
    history = (
        weekly_points.unionByName(request_counts, allowMissingColumns=True)
        .join(league_counts, "season")
        .filter("event <= gw")
        .groupBy(PLAYER_WEEK_KEY)
        .agg(
            total("points").alias("season_points"),
            total("points", is_recent).alias("recent_points"),
            total("points", F.expr("event = gw")).alias("last_points"),
            total("requests", is_recent).alias("recent_requests"),
        )
    )
    features = catalogue.join(league_counts, "season").join(
        history, PLAYER_WEEK_KEY, "left"
    )
    return features.join(
        count_owning_leagues(ownership), PLAYER_WEEK_KEY, "left"
    ).fillna(0)


def build_training_examples(
    features: DataFrame, ownership: DataFrame, requests: DataFrame, last_gw: int
) -> DataFrame:
    """Count the leagues that did and did not request each player, per gameweek up to ``last_gw``.

    Includes only leagues where the player was a free agent and the next ``HORIZON`` weeks' requests.
    """
    requesting_leagues = (
        requests.withColumn(
            "gw", F.expr(f"explode(sequence(event - {HORIZON}, event - 1))")
        )
        .groupBy(LEAGUE_WEEK_KEY)
        .agg(F.collect_set("element").alias("asked"))
        .join(ownership, LEAGUE_WEEK_KEY)
        .select(
            "season", "gw", F.explode(F.array_except("asked", "owned")).alias("element")
        )
        .groupBy(PLAYER_WEEK_KEY)
        .agg(F.count("*").alias("asking"))
    )
    labels_expr = (
        "stack(2, true, asking, false, leagues - owning - asking) AS (was_asked, times)"
    )
    examples = (
        features.filter(F.col("gw") <= last_gw)
        .join(requesting_leagues, PLAYER_WEEK_KEY, "left")
        .fillna(0)
    )
    return examples.selectExpr("*", labels_expr).filter("times > 0")


def _select_candidates(
    demand_scores: DataFrame, ownership: DataFrame, top_n: int
) -> DataFrame:
    """Return an array per league of its ``top_n`` free agents in each playing position.

    Preference scales all scores in a position equally, so these include every manager's top players.
    """
    rankings = demand_scores.groupBy("season", "role").agg(
        F.expr(
            "sort_array(collect_list(struct(-appeal, element))).element AS by_appeal"
        )
    )
    rankings = rankings.groupBy("season").agg(
        F.collect_list("by_appeal").alias("charts")
    )
    candidates_expr = f"flatten(transform(charts, chart -> slice(array_except(chart, owned), 1, {top_n})))"
    return ownership.join(
        with_join_hint(rankings, no_larger_than=demand_scores), "season"
    ).selectExpr(*LEAGUE_KEY, f"{candidates_expr} AS free")


def recommend(
    picks: DataFrame,
    requests: DataFrame,
    players: DataFrame,
    score_lines: DataFrame,
    model_dir: str,
    cutoff_gw: int = CUTOFF_GAMEWEEK,
    top_n: int = 10,
) -> DataFrame:
    """Return the ``top_n`` free agents for each team with a line-up in gameweek ``cutoff_gw``.

    No data after the cutoff is used. The demand model is trained on every earlier gameweek whose
    next ``HORIZON`` weeks are known by then.
    """
    catalogue = players.selectExpr(
        "season", "id AS element", "zeroifnull(element_type) AS role"
    )
    requests = REQUESTS.distinct(
        requests.filter(F.col("event") <= cutoff_gw), "entry", "event", "element_in"
    ).withColumnsRenamed({"entry": "entry_id", "element_in": "element"})
    ownership = materialize(
        get_owned_players(picks.filter(F.col("gw").between(1, cutoff_gw)))
    )
    features = materialize(
        build_player_features(ownership, requests, catalogue, score_lines)
    )

    examples = build_training_examples(
        features, ownership, requests, last_gw=cutoff_gw - HORIZON
    )
    model_path = DEMAND_MODEL.fit(materialize(examples), model_dir)
    is_cutoff_gw = F.col("gw") == cutoff_gw
    demand_scores = DEMAND_MODEL.predict(
        features.filter(is_cutoff_gw), model_path, "appeal"
    )
    demand_scores = materialize(demand_scores.select(*PLAYER_KEY, "role", "appeal"))

    position_request_counts = (
        requests.join(catalogue, PLAYER_KEY)
        .groupBy(*ENTRY_KEY, "role")
        .count()
        .groupBy(ENTRY_KEY)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("role", "count"))).alias(
                "by_role"
            ),
            F.sum("count").alias("in_all"),
        )
    )
    preference_expr = f"""(zeroifnull(by_role[role]) + {_POSITION_PREFERENCE_PRIOR})
        / (zeroifnull(in_all) + {_POSITION_PREFERENCE_PRIOR * len(PLAYING_POSITIONS)})"""
    teams = picks.filter(is_cutoff_gw).select(ENTRY_KEY).distinct()
    score_window = Window.partitionBy(ENTRY_KEY).orderBy(F.desc("score"), "element")
    return (
        GroupSizes(picks.filter(is_cutoff_gw), LEAGUE_KEY)
        .join(
            teams,
            _select_candidates(demand_scores, ownership.filter(is_cutoff_gw), top_n),
        )
        .join(position_request_counts, ENTRY_KEY, "left")
        .withColumn("element", F.explode("free"))
        .join(with_join_hint(demand_scores), PLAYER_KEY)
        .withColumn("score", F.expr(f"appeal * ({preference_expr})"))
        .select(
            *ENTRY_KEY,
            F.row_number().over(score_window).alias("place"),
            "element",
            "score",
        )
        .filter(F.col("place") <= top_n)
    )
