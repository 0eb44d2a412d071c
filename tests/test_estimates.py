"""Check iterative solvers, sketches and similarity search against brute-force results."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from dugout.plans.draft.jobs import similar_squads
from dugout.plans.draft.similarity import find_similar_squads
from dugout.plans.league.jobs import approx_score_quantiles, schedule_adjusted_strength
from dugout.plans.squads.jobs import approx_distinct_owners
from dugout.plans.squads.ownership import estimate_distinct_owners
from dugout.plans.transfers.chains import trace_chains
from dugout.plans.transfers.jobs import player_swap_rank
from dugout.sources.tables import CHOICES, REQUESTS
from tests.support import (
    assert_rows_equal,
    dicts,
    make_df,
    group_by_columns,
    limited_session,
    query_duckdb,
    run_statement,
    write_test_table,
    collect_sorted_tuples,
)


@pytest.fixture(params=["odd_tables", "medium_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_colley_ratings_satisfy_every_teams_equation(spark, folder):
    ratings = {
        row["team"]: row for row in dicts(schedule_adjusted_strength(spark, folder))
    }
    matches = group_by_columns(run_statement(folder, "settled_sides"), "team")
    assert len(ratings) == len(matches)
    for (team,), sides in matches.items():
        row, results = ratings[team], Counter(side["team_result"] for side in sides)
        opponent_rating_sum = sum(ratings[side["opponent"]]["rating"] for side in sides)
        assert row["played"] == len(sides)
        assert (row["won"], row["lost"]) == (results["Win"], results["Lose"])
        assert row["schedule_strength"] == pytest.approx(
            opponent_rating_sum / len(sides)
        )
        rhs = 1 + (row["won"] - row["lost"]) / 2 + opponent_rating_sum
        assert (2 + len(sides)) * row["rating"] == pytest.approx(rhs, rel=1e-10)


def test_swap_rank_equals_dense_power_iteration(spark, folder):
    accepted = (
        row for row in run_statement(folder, "requests_once") if row["result"] == "a"
    )
    swaps = group_by_columns(
        (row for row in accepted if row["element_in"] != row["element_out"]), "season"
    )
    ranked = group_by_columns(dicts(player_swap_rank(spark, folder)), "season")
    assert ranked.keys() == swaps.keys()
    for season, rows in ranked.items():
        player_index = {row["element"]: i for i, row in enumerate(rows)}
        n = len(rows)
        weights = np.zeros((n, n))
        for swap in swaps[season]:
            weights[
                player_index[swap["element_in"]], player_index[swap["element_out"]]
            ] += 1
        drop_counts = weights.sum(axis=0)
        transition_matrix = np.where(
            drop_counts > 0, weights / np.maximum(drop_counts, 1), 1 / n
        )
        score = np.full(n, 1 / n)
        for _ in range(300):
            score = 0.15 / n + 0.85 * transition_matrix @ score
        assert [row["score"] for row in rows] == pytest.approx(score, rel=1e-10)
        assert [row["signed"] for row in rows] == list(weights.sum(axis=1))
        assert [row["dropped"] for row in rows] == list(drop_counts)


def test_approx_quantiles_are_observed_scores_within_rank_tolerance(spark, folder):
    weeks = group_by_columns(run_statement(folder, "settled_sides"), "season gw")
    rows = dicts(approx_score_quantiles(spark, folder))
    assert len(rows) == len(weeks)
    for row in rows:
        scores = np.array(
            [side["team_points"] for side in weeks[row["season"], row["gw"]]]
        )
        assert row["score_count"] == len(scores)
        assert (row["lowest"], row["highest"]) == (min(scores), max(scores))
        for percentile in (10, 50, 90, 99):
            value = row[f"p{percentile}"]
            assert value in scores
            assert (scores < value).mean() <= percentile / 100 + 0.005
            assert (scores <= value).mean() >= percentile / 100 - 0.005


def test_owner_estimates_are_close_to_exact_counts(spark, folder):
    exact_sql = """SELECT season, element, count(DISTINCT (league_id, entry_id)) AS managers,
        count(DISTINCT league_id) AS leagues, min(gw) AS first_gw, max(gw) AS last_gw
        FROM lineup_picks GROUP BY ALL ORDER BY ALL"""
    estimates = dicts(
        approx_distinct_owners(spark, folder).orderBy("season", "element")
    )
    for estimate, exact in zip(estimates, query_duckdb(folder, exact_sql), strict=True):
        approx_counts = {
            name: pytest.approx(exact[name], rel=0.03)
            for name in ("managers", "leagues")
        }
        assert estimate == exact | approx_counts


def test_owner_estimates_are_accurate_at_high_cardinality(spark):
    picks = spark.range(600_000).selectExpr(
        "1 AS season",
        "1 AS element",
        "1 AS gw",
        "id div 20 AS league_id",
        "id div 2 AS entry_id",
    )
    (counts,) = collect_sorted_tuples(
        estimate_distinct_owners(picks), "managers leagues"
    )
    assert counts == pytest.approx((300_000, 30_000), rel=0.03)


def test_long_transfer_chain_with_repeated_players_is_traced_to_root(spark):
    swaps = [(1, "a", n % 3, (n + 1) % 3) for n in range(100)]
    chain = trace_chains(
        make_df(spark, REQUESTS, "entry result element_out element_in", *swaps)
    )
    assert collect_sorted_tuples(
        chain, "src_pos root_src_pos origin_element depth is_last"
    ) == [(n, 0, 0, n + 1, n == 99) for n in range(100)]


@pytest.fixture
def crowded_drafts(tmp_path):
    """Write variants of a few base squads: a third are identical, and half are in one league."""
    rng, choices = Random(1), []
    base_squads = [rng.sample(range(200), 15) for _ in range(40)]
    for entry in range(900):
        variant = rng.sample(rng.choice(base_squads), 12) + rng.sample(range(200), 3)
        owner = {"league_id": rng.choice((7, 100 + entry // 20)), "entry": entry}
        choices += [
            owner | {"element": player}
            for player in (variant if entry % 3 else base_squads[0])
        ]
    write_test_table(tmp_path, CHOICES, choices)
    return str(tmp_path)


def test_incomplete_squads_are_matched_independently_of_other_seasons(
    spark, crowded_drafts
):
    partial_picks = [(1000, n, n) for n in range(40)]
    partial_picks += [(1001, n, n + k) for n in range(40) for k in (0, 50)]
    season_df = make_df(spark, CHOICES, "league_id entry element", *partial_picks)
    season_df = season_df.union(CHOICES.read(spark, crowded_drafts))
    baseline = dicts(find_similar_squads(season_df))
    assert [row["similarity"] for row in baseline if row["league_id"] >= 1000] == [
        0.5
    ] * 80
    next_season_df = season_df.withColumns(
        {"season": F.lit(2031), "entry": F.col("src_pos") % 999}
    )
    assert_rows_equal(
        dicts(
            find_similar_squads(season_df.union(next_season_df)).filter("season = 2030")
        ),
        baseline,
    )


def test_colley_ratings_are_the_same_when_solved_by_joins(spark, odd_tables):
    join_ratings = schedule_adjusted_strength(
        limited_session(spark, group_rows=3), odd_tables
    )
    assert_rows_equal(
        dicts(join_ratings), dicts(schedule_adjusted_strength(spark, odd_tables))
    )


@pytest.mark.parametrize(
    ("drafts", "group_rows"),
    [
        ("odd_tables", 10**6),
        ("large_tables", 10**6),
        ("crowded_drafts", 10**6),
        ("crowded_drafts", 60),
    ],
)
def test_similar_squads_have_exact_jaccard_and_are_mostly_near_optimal(
    request, spark, drafts, group_rows
):
    folder = request.getfixturevalue(drafts)
    choices = query_duckdb(folder, "FROM draft_choices WHERE entry IS NOT NULL")
    choices_by_entry = group_by_columns(choices, "season league_id entry")
    rows = dicts(similar_squads(limited_session(spark, group_rows), folder))
    assert len(rows) == len(choices_by_entry)
    near_optimal = []
    for (season,), season_rows in group_by_columns(rows, "season").items():
        squads = {
            key[1:]: {choice["element"] for choice in entry_choices}
            for key, entry_choices in choices_by_entry.items()
            if key[0] == season
        }
        for row in season_rows:
            squad = squads[row["league_id"], row["entry"]]
            candidates = (
                (key, other)
                for key, other in squads.items()
                if key[0] != row["league_id"]
            )
            similarity = {
                key: len(squad & other) / len(squad | other)
                for key, other in candidates
            }
            assert row["squad_size"] == len(squad)
            assert row["similarity"] == similarity.get(
                (row["twin_league_id"], row["twin_entry"])
            )
            assert row["twin_entry"] is None or row["similarity"] >= 0.4
            if (max_similarity := max(similarity.values())) >= 0.5:
                near_optimal.append((row["similarity"] or 0) >= max_similarity - 0.1)
    assert np.mean(near_optimal) >= 0.95
