"""Tests for model accuracy on held-out data, temporal data leakage and edge-case inputs."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from dugout.plans.models import forecast, jobs, outcomes, recommendations
from dugout.plans.models.segments import segment_managers
from dugout.plans.models.training import LinearModel
from dugout.plans.squads.ownership import get_owned_players
from dugout.sources import tables
from tests.support import (
    assert_rows_equal,
    dicts,
    make_df,
    group_by_columns,
    limited_session,
    query_duckdb,
    collect_sorted_tuples,
)


def area_under_roc(labels, scores):
    labels = labels.astype(bool)
    mean_rank = scores.rank()[labels].mean()
    return (mean_rank - (labels.sum() + 1) / 2) / (~labels).sum()


def test_forecast_rmse_beats_mean_baseline(spark, small_tables):
    predictions = pd.DataFrame(dicts(jobs.player_points_forecast(spark, small_tables)))
    rmse = np.sqrt(
        ((predictions.predicted_points - predictions.actual_points) ** 2).mean()
    )
    assert set(predictions.season) == {2024}
    assert rmse < 0.95 * predictions.actual_points.std()


def test_win_probabilities_are_informative_and_calibrated(spark, large_tables):
    predictions = pd.DataFrame(
        dicts(jobs.match_win_probability(spark, large_tables))
    ).dropna()
    assert area_under_roc(predictions.first_won, predictions.win_probability) > 0.54
    assert predictions.win_probability.mean() == pytest.approx(
        predictions.first_won.mean(), abs=0.02
    )


def test_claim_probabilities_separate_accepted_from_denied(spark, medium_tables):
    claims = pd.DataFrame(dicts(jobs.waiver_success_model(spark, medium_tables)))
    assert area_under_roc(claims.accepted, claims.probability) > 0.9


def test_segments_have_low_inertia_and_are_ordered_by_activity(spark, medium_tables):
    managers = pd.DataFrame(dicts(jobs.manager_segments(spark, medium_tables)))
    log_counts = np.log1p(managers[["waivers", "free_agents"]])
    features = log_counts.join(managers[["active_weeks", "last_active"]])
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(managers.segment).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.sum(axis=1).sort_values().index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == managers.segment).mean() > 0.97
    assert (
        squared_distances[managers.index, managers.segment].sum() < 0.3 * features.size
    )


def test_recommended_players_are_unowned_and_often_requested_later(
    spark, medium_tables
):
    team_key = "season league_id entry_id"
    recs_by_team = group_by_columns(
        dicts(jobs.free_agent_recommendations(spark, medium_tables)), team_key
    )
    picks = query_duckdb(medium_tables, "FROM lineup_picks WHERE gw = 25")
    owned = group_by_columns(picks, "season league_id element")
    assert recs_by_team.keys() == group_by_columns(picks, team_key).keys()
    for (season, league, _), rows in recs_by_team.items():
        rows.sort(key=lambda row: (-row["score"], row["element"]))
        assert [row["place"] for row in rows] == list(range(1, 11))
        assert (
            len({(season, league, row["element"]) for row in rows} - owned.keys()) == 10
        )

    holdout_sql = "SELECT *, entry AS entry_id FROM transfer_requests WHERE event BETWEEN 26 AND 29"
    hits = [
        bool(
            {row["element"] for row in recs_by_team[key]}
            & {row["element_in"] for row in requests}
        )
        for key, requests in group_by_columns(
            query_duckdb(medium_tables, holdout_sql), team_key
        ).items()
        if key in recs_by_team
    ]
    assert np.mean(hits) > 0.35


def perturb_from_week(df, week_column, start_week, column, replacement):
    perturbed = F.when(F.col(week_column) >= start_week, F.expr(replacement)).otherwise(
        F.col(column)
    )
    return df.withColumn(column, perturbed)


def test_forecast_features_ignore_current_and_future_weeks(spark, odd_tables):
    lines, prices = tables.read_tables(
        spark, odd_tables, tables.SCORE_LINES, tables.PRICE_HISTORY
    )
    perturbed_lines = perturb_from_week(lines, "gw", 3, "points", "50")
    perturbed_lines = perturb_from_week(perturbed_lines, "gw", 3, "value", "1")
    perturbed_prices = perturb_from_week(prices, "round", 3, "value", "9")
    feature_dfs = (
        forecast.build_forecast_features(*inputs).where("gw <= 3").drop("actual_points")
        for inputs in ((lines, prices), (perturbed_lines, perturbed_prices))
    )
    assert_rows_equal(*map(dicts, feature_dfs))


def test_match_features_ignore_unsettled_and_future_matches(spark, odd_tables):
    matches = tables.MATCHES.read(spark, odd_tables)
    score_expr = "if(event >= 5 OR finished IS NOT TRUE, 99, league_entry_1_points)"
    perturbed_matches = matches.withColumn("league_entry_1_points", F.expr(score_expr))
    feature_dfs = (
        outcomes.build_match_features(df).where("event <= 5").drop("first_won")
        for df in (matches, perturbed_matches)
    )
    assert_rows_equal(*map(dicts, feature_dfs))


def test_claim_features_ignore_results_and_processing_order(spark, odd_tables):
    requests, entries = tables.read_tables(
        spark, odd_tables, tables.REQUESTS, tables.ENTRIES
    )
    perturbed_requests = requests.withColumns(
        {"src_pos": -F.col("src_pos"), "result": F.upper("result")}
    )
    feature_dfs = (
        outcomes.build_claim_features(claims, entries).drop(
            "src_pos", "result", "accepted"
        )
        for claims in (requests, perturbed_requests)
    )
    assert_rows_equal(*map(dicts, feature_dfs))


def test_recommendations_ignore_data_after_cutoff(spark, odd_tables, tmp_path):
    sources = (tables.PICKS, tables.REQUESTS, tables.PLAYERS, tables.SCORE_LINES)
    picks, requests, players, lines = full_inputs = tables.read_tables(
        spark, odd_tables, *sources
    )
    inputs_at_cutoff = [
        picks.where("gw <= 25"),
        requests.where("event <= 25"),
        players.select("season", "id", "element_type", "team"),
        lines.where("gw <= 25"),
    ]
    recommendation_dfs = (
        recommendations.recommend(*inputs, str(tmp_path))
        for inputs in (full_inputs, inputs_at_cutoff)
    )
    assert_rows_equal(*map(dicts, recommendation_dfs))


@pytest.mark.parametrize(
    ("job", "cases"),
    [
        (
            jobs.player_points_forecast,
            "SELECT DISTINCT season, gw, element_id FROM score_lines",
        ),
        (jobs.match_win_probability, "SELECT DISTINCT * FROM league_matches"),
        (
            jobs.waiver_success_model,
            """SELECT DISTINCT * FROM transfer_requests
            WHERE kind = 'w' AND entry NOTNULL AND event NOTNULL AND result NOTNULL""",
        ),
    ],
    ids=["points", "matches", "claims"],
)
def test_every_edge_case_in_latest_season_gets_finite_prediction(
    spark, odd_tables, job, cases
):
    predictions = [list(row.values())[-1] for row in dicts(job(spark, odd_tables))]
    assert len(predictions) == len(
        query_duckdb(odd_tables, f"FROM ({cases}) WHERE season = 2031")
    )
    assert np.isfinite(predictions).all()


@pytest.mark.parametrize(
    "job", [jobs.waiver_success_model, jobs.free_agent_recommendations]
)
def test_predictions_are_the_same_when_leagues_are_oversized(spark, odd_tables, job):
    baseline_df, oversized_df = (
        job(session, odd_tables) for session in (spark, limited_session(spark, 3))
    )
    columns = " ".join(baseline_df.columns)
    expected = [
        pytest.approx(row, 1e-4) for row in collect_sorted_tuples(baseline_df, columns)
    ]
    assert collect_sorted_tuples(oversized_df, columns) == expected


def test_training_examples_cover_every_week_with_known_label(spark):
    picks = make_df(
        spark, tables.PICKS, "entry_id gw element", *((1, gw, 1) for gw in range(1, 9))
    )
    requests = make_df(spark, tables.REQUESTS, "event element_in", (6, 2))
    requests = requests.withColumnRenamed("element_in", "element")
    owned = get_owned_players(picks)
    states = owned.selectExpr(
        "season", "gw", "2L AS element", "1L AS leagues", "0L AS owning"
    )
    examples = recommendations.build_training_examples(
        states, owned, requests, last_gw=6
    )
    assert collect_sorted_tuples(examples, "gw was_asked") == [
        (gw, 2 <= gw <= 5) for gw in range(1, 7)
    ]


def test_clustering_warns_at_max_iterations(spark, small_tables):
    entries, requests = tables.read_tables(
        spark, small_tables, tables.ENTRIES, tables.REQUESTS
    )
    with pytest.warns(RuntimeWarning, match="stopped at 1 iterations"):
        segment_managers(entries, requests, max_iterations=1)


@pytest.mark.parametrize("logistic", [False, True])
def test_model_with_empty_training_set_predicts_prior(spark, tmp_path, logistic):
    model = LinearModel({"x": "id"}, "id > 0", logistic)
    df = spark.range(2)
    saved_model = model.fit(df.where("false"), str(tmp_path))
    predictions = collect_sorted_tuples(
        model.predict(df, saved_model, "guess"), "guess"
    )
    assert predictions == [pytest.approx((0.5,))] * 2


@pytest.mark.parametrize("managers", [0, 1, 3])
def test_inactive_managers_share_one_segment(spark, managers):
    entries = make_df(
        spark, tables.ENTRIES, "entry_id", *((n,) for n in range(managers))
    )
    segments = segment_managers(entries, make_df(spark, tables.REQUESTS, "entry"))
    assert collect_sorted_tuples(segments, "waivers segment") == [(0, 0)] * managers
