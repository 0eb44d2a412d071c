"""Forecast a player's gameweek points from their previous gameweeks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dugout.functions.totals import total
from dugout.plans.models.training import LinearModel, split_off_latest_season
from dugout.plans.players.prices import with_price_as_of
from dugout.plans.players.scoring import deduplicate_score_lines
from dugout.rules import PLAYER_KEY, PLAYER_WEEK_KEY
from dugout.storage import materialize

# Season means add a pseudocount of three fixtures, which shrinks short histories towards zero.
# `novelty` is the shrinkage weight, which lets the model compensate using the price.
MODEL = LinearModel(
    {
        "season_points": "points_so_far / (fixtures_so_far + 3)",
        "season_minutes": "minutes_so_far / (fixtures_so_far + 3)",
        "recent_points": "recent_points",
        "recent_minutes": "recent_minutes",
        "novelty": "3 / (fixtures_so_far + 3)",
        "price": "tenths",
        "price_if_new": "tenths * 3 / (fixtures_so_far + 3)",
        "unpriced": "tenths IS NULL",
    },
    label="actual_points",
)


def build_forecast_features(
    score_lines: DataFrame, price_history: DataFrame
) -> DataFrame:
    """Return actual points and lagged features for each player-week that has score lines."""
    weekly_stats = (
        deduplicate_score_lines(score_lines)
        .groupBy(PLAYER_WEEK_KEY)
        .agg(
            total("points").alias("actual_points"),
            total("value", F.col("stat") == "minutes").alias("minutes"),
            F.count_distinct("fixture_seq").alias("fixtures"),
        )
    )
    player_window = Window.partitionBy(PLAYER_KEY).orderBy("gw")
    history_window = player_window.rowsBetween(Window.unboundedPreceding, -1)
    recent_window = player_window.rowsBetween(-4, -1)
    features = weekly_stats.select(
        *PLAYER_KEY,
        (F.col("gw") - 1).alias("gw"),
        "actual_points",
        F.sum("actual_points").over(history_window).alias("points_so_far"),
        F.sum("minutes").over(history_window).alias("minutes_so_far"),
        F.zeroifnull(F.sum("fixtures").over(history_window)).alias("fixtures_so_far"),
        F.expr("avg(actual_points / fixtures)")
        .over(recent_window)
        .alias("recent_points"),
        F.expr("avg(minutes / fixtures)").over(recent_window).alias("recent_minutes"),
    )
    # Use the previous week's price to avoid target leakage: a week's price is set with its result.
    return with_price_as_of(features, price_history).withColumn("gw", F.col("gw") + 1)


def forecast_points(
    score_lines: DataFrame, price_history: DataFrame, model_dir: str
) -> DataFrame:
    """Train on earlier seasons and forecast points for every player-week in the latest season."""
    train_df, latest_df = split_off_latest_season(
        materialize(build_forecast_features(score_lines, price_history))
    )
    model_path = MODEL.fit(train_df, model_dir)
    return MODEL.predict(latest_df, model_path, "predicted_points").selectExpr(
        "season", "gw", "element AS element_id", "actual_points", "predicted_points"
    )
