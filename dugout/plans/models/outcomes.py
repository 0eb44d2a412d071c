"""Predict match win probabilities and waiver claim acceptance probabilities."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dugout.functions.game import is_accepted, is_waiver
from dugout.operators.ranking import TiedRank, with_ranks
from dugout.operators.skew import GroupSizes
from dugout.plans.league.sides import deduplicate_matches, is_settled, stack_sides
from dugout.plans.models.training import LinearModel, split_off_latest_season
from dugout.rules import LEAGUE_KEY, MANAGER_KEY, TEAM_KEY
from dugout.sources.tables import MATCHES, REQUESTS
from dugout.storage import materialize

# The difference in mean scores gains weight as the shorter of the two teams' histories grows.
MATCH_MODEL = LinearModel(
    {
        "season_gap": "season_gap * history / (history + 8)",
        "recent_gap": "recent_gap * history / (history + 8)",
    },
    label="first_won",
    logistic=True,
)

# In a busy open league many managers can acquire the same player, so queue position matters less.
CLAIM_MODEL = LinearModel(
    {
        "is_fallback": "release_no > 1",
        "wish": "ln(wish_no)",
        "is_behind": "queue_no > 1",
        "queue": "ln(queue_no)",
        "crowd": "ln(crowd)",
        "is_behind_in_crowd": "if(queue_no > 1, ln(crowd), 0)",
    },
    label="accepted",
    logistic=True,
)


def build_match_features(matches: DataFrame) -> DataFrame:
    """Return each match's outcome and prior mean score differences (first side minus second)."""
    match_cols = [*MATCHES.key, "league_entry_2", "first_won"]
    outcome = F.when(
        is_settled(), F.expr("league_entry_1_points > league_entry_2_points")
    )
    sides = stack_sides(
        deduplicate_matches(matches).withColumn("first_won", outcome), *match_cols[2:]
    )
    score = F.expr("if(first_won IS NULL, NULL, team_points)")
    sign = F.expr("if(team = league_entry_1, 1, -1)")
    team_window = Window.partitionBy(TEAM_KEY).orderBy("gw")
    history_window = team_window.rangeBetween(Window.unboundedPreceding, -1)
    team_form = sides.select(
        *match_cols,
        F.count(score).over(history_window).alias("history"),
        (sign * F.avg(score).over(history_window)).alias("season_mean"),
        (sign * F.avg(score).over(team_window.rangeBetween(-6, -1))).alias(
            "recent_mean"
        ),
    )
    return team_form.groupBy(match_cols).agg(
        F.min("history").alias("history"),
        F.expr("if(count(season_mean) = 2, sum(season_mean), NULL) AS season_gap"),
        F.expr("if(count(recent_mean) = 2, sum(recent_mean), NULL) AS recent_gap"),
    )


def predict_win_probabilities(matches: DataFrame, model_dir: str) -> DataFrame:
    """Train on earlier seasons and predict first-side win probabilities for the latest season."""
    train_df, latest_df = split_off_latest_season(
        materialize(build_match_features(matches))
    )
    model_path = MATCH_MODEL.fit(train_df.filter("first_won IS NOT NULL"), model_dir)
    predictions = MATCH_MODEL.predict(latest_df, model_path, "win_probability")
    return predictions.select(
        *MATCHES.key, "league_entry_2", "first_won", "win_probability"
    )


def build_claim_features(requests: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each waiver claim's outcome and its pre-settlement ranks among the week's claims.

    ``wish_no`` is its rank among the manager's claims and ``release_no`` among those that drop
    the same player. ``queue_no`` is its rank among all claims for the player, ordered by
    ``wish_no`` and then waiver pick. ``crowd`` is the number of claims in the league that week.
    """
    week_key = [*LEAGUE_KEY, "event"]
    waivers = requests.filter(is_waiver()).dropna(subset=["entry", "event", "result"])
    claim_cols = ["entry", "event", "element_in", "element_out", "result", "added"]
    deduplicated = REQUESTS.distinct(waivers, *claim_cols)
    waiver_picks = entries.selectExpr(*LEAGUE_KEY, "entry_id AS entry", "waiver_pick")
    claims = deduplicated.join(waiver_picks, MANAGER_KEY, "left")

    sizes = GroupSizes(waivers, week_key)
    time_rank = TiedRank("added", ascending=True)
    claims = sizes.join(
        claims, deduplicated.groupBy(week_key).agg(F.count("*").alias("crowd"))
    )
    claims = with_ranks(claims, [*week_key, "entry"], {"wish_no": time_rank}, sizes)
    claims = with_ranks(
        claims, [*week_key, "entry", "element_out"], {"release_no": time_rank}, sizes
    )
    queue_specs = {
        "priority": F.struct("wish_no", F.isnull("waiver_pick"), "waiver_pick"),
        "queue_no": TiedRank("priority", ascending=True),
    }
    claims = with_ranks(claims, [*week_key, "element_in"], queue_specs, sizes)
    return claims.withColumn("accepted", is_accepted()).drop("priority")


def predict_claim_probabilities(
    requests: DataFrame, entries: DataFrame, model_dir: str
) -> DataFrame:
    """Train on earlier seasons and predict claim acceptance probabilities for the latest season."""
    train_df, latest_df = split_off_latest_season(
        materialize(build_claim_features(requests, entries))
    )
    model_path = CLAIM_MODEL.fit(train_df, model_dir)
    predictions = CLAIM_MODEL.predict(latest_df, model_path, "probability")
    return predictions.select(
        *REQUESTS.key, "entry", "event", "element_in", "accepted", "probability"
    )
