"""Machine learning jobs that train on the stored tables.

Jobs that fit a model save it under ``out_dir``, or in scratch space if none is given, and predict
with the saved model.
"""

from pyspark.sql import DataFrame, SparkSession

from dugout.plans.models import forecast, outcomes, recommendations, segments
from dugout.sources.tables import (
    ENTRIES,
    MATCHES,
    PICKS,
    PLAYERS,
    PRICE_HISTORY,
    REQUESTS,
    SCORE_LINES,
    read_tables,
)
from dugout.storage import resolve_output_dir


def player_points_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Forecast weekly points in the latest season from each player's earlier weeks and prices.

    Trains a linear regression on earlier seasons. Each row contains both the predicted and the
    actual points.
    """
    tables = read_tables(spark, data_dir, SCORE_LINES, PRICE_HISTORY)
    return forecast.forecast_points(
        *tables, f"{resolve_output_dir(spark, out_dir)}/models/points"
    )


def match_win_probability(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict the first side's win probability for each match in the latest season, played or not.

    Trains a logistic regression on earlier seasons, using both teams' previous scores. A draw does
    not count as a win, and ``first_won`` is null until a match is settled.
    """
    matches = MATCHES.read(spark, data_dir)
    return outcomes.predict_win_probabilities(
        matches, f"{resolve_output_dir(spark, out_dir)}/models/matches"
    )


def waiver_success_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict the acceptance probability of each waiver claim in the latest season.

    Trains a logistic regression on earlier seasons. Features are limited to what was known before
    the week's claims were settled: competing claims, waiver order and the manager's other claims.
    """
    tables = read_tables(spark, data_dir, REQUESTS, ENTRIES)
    return outcomes.predict_claim_probabilities(
        *tables, f"{resolve_output_dir(spark, out_dir)}/models/claims"
    )


def manager_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign managers to four market activity segments, from inactive (0) to most active (3).

    The segments are k-means clusters over waiver claims, free-agent requests, active weeks and the
    last active week.
    """
    return segments.segment_managers(*read_tables(spark, data_dir, ENTRIES, REQUESTS))


def free_agent_recommendations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recommend ten free agents to each manager as of gameweek 25.

    Players are scored by form and by demand across all leagues, and weighted towards the positions
    the manager tends to request. No data after that gameweek is used.
    """
    tables = read_tables(spark, data_dir, PICKS, REQUESTS, PLAYERS, SCORE_LINES)
    return recommendations.recommend(
        *tables, f"{resolve_output_dir(spark, out_dir)}/models/appeal"
    )
