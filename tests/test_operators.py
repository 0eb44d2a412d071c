"""Check generic operators against brute-force results, for both regular and oversized groups."""

from collections import Counter
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from dugout.operators import isotonic
from dugout.operators.fixed_point import optimal_momentum, solve_by_group
from dugout.operators.isotonic import fit_non_increasing
from dugout.operators.lookups import BROADCAST_LIMIT_SETTING, with_join_hint
from dugout.operators.ranking import RowNumber, TiedRank, running_max, with_ranks
from dugout.operators.skew import GroupSizes, partition_by_range
from tests.support import (
    dicts,
    group_by_columns,
    limited_session,
    physical_plan,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module", params=[10_000, 20], ids=["ordinary", "oversized"])
def session(request, spark):
    return limited_session(spark, group_rows=request.param)


def make_skewed_df(session):
    """Build a DataFrame with one hot key, partially null composite keys, ties and null values."""
    rng = Random(1)
    leagues = [0] * 20 + [1, 2]
    values = [None, 1, 1, 2, 7]
    rows = [
        (rng.choice(leagues), rng.choice([None, 1]), n, rng.choice(values))
        for n in range(300)
    ]
    return session.createDataFrame(rows, "league int, part int, n int, value int")


def test_ranks_match_pandas(session):
    df = make_skewed_df(session)
    ranks = {
        "first": RowNumber([F.desc("value"), "n"], among=F.isnotnull("value")),
        "min": TiedRank("value"),
        "average": TiedRank("value", average=True),
    }
    ranked_df = with_ranks(df, ["league", "part"], ranks, GroupSizes(df, ["league"]))
    result = pd.DataFrame(dicts(ranked_df)).sort_values("n")
    values = result.groupby(["league", "part"], dropna=False)["value"]
    assert len(result) == 300
    for method in ranks:
        np.testing.assert_array_equal(
            result[method], values.rank(method=method, ascending=False)
        )


def test_running_max_ignores_nulls(session):
    df = make_skewed_df(session).withColumn(
        "best", F.expr("if(value = 7, n * 37 % 101, NULL)")
    )
    expected = []
    for group in group_by_columns(dicts(df), "league").values():
        for row in group:
            window_values = [
                r["best"] for r in group if r["n"] <= row["n"] and r["best"] is not None
            ]
            expected.append((row["n"], max(window_values, default=None)))
    assert collect_sorted_tuples(
        running_max(df, ["league"], ["n"], "best"), "n best"
    ) == sorted(expected)


def test_range_partitioning_distributes_single_group_evenly(spark):
    partitioned_df = partition_by_range(
        spark.range(4000).withColumn("league", F.lit(7)), ["league", "id"]
    )
    sizes = [
        size
        for (size,) in collect_sorted_tuples(
            partitioned_df.groupBy("_range").count(), "count"
        )
    ]
    assert len(sizes) == 4 and max(sizes) < 1500


def test_salted_join_distributes_hot_key_without_dropping_or_duplicating_rows(spark):
    session = limited_session(spark, group_rows=20)
    session.conf.set("spark.sql.adaptive.enabled", "false")
    df = make_skewed_df(session)
    lookup_df = session.createDataFrame(
        [(0, "open"), (1, "small")], "league int, name string"
    )
    joined_df = GroupSizes(df, ["league"]).join(df, lookup_df, "left")
    assert collect_sorted_tuples(joined_df, "n name") == collect_sorted_tuples(
        df.join(lookup_df, "league", "left"), "n name"
    )
    partitions = joined_df.select("name", F.spark_partition_id()).distinct()
    assert partitions.where("name = 'open'").count() > 2


def test_splitting_oversized_groups_does_not_shuffle_by_key(spark):
    session = limited_session(spark, group_rows=20)
    session.conf.unset(BROADCAST_LIMIT_SETTING)
    df = make_skewed_df(session)
    small_df, large_df = GroupSizes(df, ["league"]).split(df)
    counts = Counter(collect_sorted_tuples(df, "league"))
    assert Counter(collect_sorted_tuples(small_df, "league")) == {
        key: n for key, n in counts.items() if n <= 20
    }
    assert Counter(collect_sorted_tuples(large_df, "league")) == {
        key: n for key, n in counts.items() if n > 20
    }
    assert "hashpartitioning" not in physical_plan(small_df.union(large_df))


def test_lookup_is_broadcast_only_within_the_limit(spark):
    for session, strategy in (
        (spark, "BroadcastHashJoin"),
        (limited_session(spark, 5), "SortMergeJoin"),
    ):
        assert strategy in physical_plan(
            session.range(10).join(with_join_hint(session.range(100)), "id")
        )


def test_fixed_point_iteration_solves_linear_system(session):
    rng = np.random.default_rng(1)
    nodes, edges, expected = [], [], []
    for league, size in enumerate((1, 3, 8)):
        weights, constants = rng.random((size, size)), rng.random(size)
        weights = (weights + weights.T) / (4 * size)
        nodes += [
            (league, node, float(constant)) for node, constant in enumerate(constants)
        ]
        edges += [
            (league, *pair, float(weight)) for pair, weight in np.ndenumerate(weights)
        ]
        expected += list(np.linalg.solve(np.eye(size) - weights, constants))
    nodes = session.createDataFrame(nodes, "league int, node long, constant double")
    edges = session.createDataFrame(
        edges, "league int, node long, source long, weight double"
    )
    solution_df = solve_by_group(
        nodes, edges, GroupSizes(edges, ["league"]), optimal_momentum(0.5)
    )
    values = [
        value for *_, value in collect_sorted_tuples(solution_df, "league node value")
    ]
    assert values == pytest.approx(expected, rel=1e-11)


def test_isotonic_fit_matches_min_max_formula(session):
    rng = Random(1)
    points = [
        (x, rng.randrange(60) - x / 2, rng.randint(1, 4)) for x in range(-5, 70, 2)
    ]
    df = session.createDataFrame(
        [(1, *p) for p in points], "g int, x long, y double, w long"
    )

    def weighted_mean(first, last):
        block = points[first : last + 1]
        return sum(y * w for _, y, w in block) / sum(w for _, _, w in block)

    expected = [
        min(
            max(weighted_mean(first, last) for last in range(i, len(points)))
            for first in range(i + 1)
        )
        for i in range(len(points))
    ]
    fitted = fit_non_increasing(df, ["g"], "x", "y", "w", "fit")
    assert [fit for _, fit in collect_sorted_tuples(fitted, "x fit")] == pytest.approx(
        expected
    )


def test_isotonic_fit_pools_outlier_across_chunks_with_bounded_task_size(
    spark, monkeypatch
):
    original_pool = isotonic._pool_violators
    max_group_sizes = []

    def pool_spy(points, group_columns, *columns):
        max_group_sizes.append(
            points.groupBy(*group_columns).count().agg(F.max("count")).first()[0]
        )
        return original_pool(points, group_columns, *columns)

    monkeypatch.setattr(isotonic, "_pool_violators", pool_spy)
    decreasing = [-float(x) for x in range(60)]
    curves = {1: decreasing, 2: [*decreasing[:-1], 1166.0], 3: [5.0] * 60, 4: [1.0]}
    expected = {**curves, 2: [*decreasing[:10], *[-10.0] * 50]}
    points = [(g, x, y, 1) for g, curve in curves.items() for x, y in enumerate(curve)]
    df = limited_session(spark, group_rows=30).createDataFrame(
        points, "g int, x long, y double, w long"
    )
    fitted = collect_sorted_tuples(
        fit_non_increasing(df, ["g"], "x", "y", "w", "fit"), "g x fit"
    )
    assert [fit for *_, fit in fitted] == pytest.approx(sum(expected.values(), []))
    assert max(max_group_sizes) <= 30
