"""Streaming updates to league standings and manager points.

Each team's row stores the latest version of each of its matches or picks, so its size is bounded by
the season length. Duplicates count once, corrections replace earlier values, and an older fetch
never overwrites a newer one. Each micro-batch reads only the buckets of the leagues it contains.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout.functions.game import is_starter
from dugout.operators.columns import cast_columns
from dugout.operators.lookups import with_join_hint
from dugout.operators.ranking import RowNumber, with_ranks
from dugout.operators.skew import GroupSizes, spread
from dugout.plans.league.sides import (
    is_settled,
    match_outcomes,
    with_match_points,
    stack_sides,
)
from dugout.plans.players.scoring import aggregate_week_points
from dugout.rules import ENTRY_KEY, LEAGUE_KEY, PLAYER_WEEK_KEY, TEAM_KEY
from dugout.sinks.keyed_table import KeyedTable, league_partition_aggs
from dugout.sizes import get_row_bound_or_count
from dugout.storage import materialize, measure
from dugout.streaming.runner import process_available_batches


def _collect_team_versions(
    df: DataFrame, team_cols: list[str], key: Column, *value_cols: str | Column
) -> DataFrame:
    """Collect ``versions`` into one row per team. ``collect_set`` deduplicates before the shuffle."""
    version = F.struct(key.alias("key"), "fetched_at", *value_cols)
    return df.groupBy(team_cols).agg(F.collect_set(version).alias("versions"))


def _merge_latest_versions(
    incoming: DataFrame, existing: DataFrame, team_cols: list[str]
) -> DataFrame:
    """Merge both inputs' ``versions`` into one row per team, keeping the latest fetch per key."""
    sorted_versions = F.sort_array(F.flatten(F.collect_list("versions")), asc=False)
    teams = (
        incoming.union(existing.select(incoming.columns))
        .groupBy(team_cols)
        .agg(sorted_versions.alias("pooled"))
    )
    latest_versions = "filter(pooled, (version, n) -> if(n = 0, true, pooled[n - 1].key != version.key))"
    return teams.selectExpr(*team_cols, f"{latest_versions} AS versions")


def league_tables(matches: DataFrame, work_dir: str) -> DataFrame:
    """Upsert each team's record and position, re-ranking only the leagues in each micro-batch."""

    def collect_match_versions(batch_df: DataFrame) -> DataFrame:
        sides = stack_sides(
            batch_df.withColumn("settled", is_settled()), "settled", "fetched_at"
        )
        sides = with_match_points(match_outcomes(sides))
        return _collect_team_versions(
            sides, TEAM_KEY, F.col("gw"), "settled", "team_points", "result_points"
        )

    def compute_team_totals(teams: DataFrame) -> DataFrame:
        settled_sides = F.expr("filter(versions, side -> side.settled)")
        return teams.withColumn("sides", settled_sides).selectExpr(
            *TEAM_KEY,
            "bigint(size(sides)) AS played",
            "aggregate(sides, 0L, (sum, side) -> sum + side.team_points) AS points_for",
            "aggregate(sides, 0L, (sum, side) -> sum + side.result_points) AS league_points",
            "array_max(sides.key) AS last_gw",
            "versions",
        )

    schema = (
        compute_team_totals(collect_match_versions(matches))
        .withColumn("league_position", F.lit(0))
        .schema
    )
    table = KeyedTable(
        matches.sparkSession, f"{work_dir}/table", schema, TEAM_KEY, by_league=True
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming, partitions = measure(
            collect_match_versions(batch_df), *league_partition_aggs()
        )
        existing = table.read_partitions(*partitions, before=batch_id)
        league_sizes = GroupSizes(
            existing.select(LEAGUE_KEY).union(incoming.select(LEAGUE_KEY)), LEAGUE_KEY
        )
        affected_teams = league_sizes.join(
            existing, incoming.select(LEAGUE_KEY).distinct(), "left_semi"
        )
        order_by = [F.desc("league_points"), F.desc("points_for"), "team"]
        rank_specs = {"league_position": RowNumber(order_by, among=F.col("played") > 0)}
        ranked = with_ranks(
            compute_team_totals(
                _merge_latest_versions(incoming, affected_teams, TEAM_KEY)
            ),
            LEAGUE_KEY,
            rank_specs,
            league_sizes,
        )
        table.commit(cast_columns(ranked, "int", "league_position"), batch_id)

    process_available_batches(matches, work_dir, upsert_batch)
    return table.read().filter("played > 0").drop("versions")


def upsert_manager_points(
    picks: DataFrame, score_lines: DataFrame, work_dir: str
) -> DataFrame:
    """Upsert each team's season points for starters and bench, using the static ``score_lines``.

    A team's picks are stored as a struct of arrays, which shuffles far fewer bytes than an array of
    structs. They are merged with each micro-batch's picks in a single shuffle.
    """
    points = with_join_hint(materialize(aggregate_week_points(score_lines)))
    fields = ["gw", "element", "fetched_at", "started", "points"]

    def collect_pick_versions(df: DataFrame, *extra_aggs: Column) -> DataFrame:
        scored = df.join(points, PLAYER_WEEK_KEY, "left").fillna(0, ["points"])
        teams = scored.withColumn("started", is_starter()).groupBy(ENTRY_KEY)
        version = F.when(F.col("is_new"), F.struct(*fields))
        return teams.agg(F.collect_set(version).alias("versions"), *extra_aggs)

    def compute_team_totals(teams: DataFrame) -> DataFrame:
        return teams.selectExpr(
            *ENTRY_KEY,
            "bigint(size(array_distinct(versions.gw))) AS weeks",
            "array_max(versions.gw) AS last_gw",
            "aggregate(versions, 0L, (s, p) -> s + if(p.started, p.points, 0)) AS starter_points",
            "aggregate(versions, 0L, (s, p) -> s + if(p.started, 0, p.points)) AS bench_points",
            "size(versions) AS pick_count",
            f"struct({', '.join(f'versions.{field} AS {field}' for field in fields)}) AS packed",
        )

    schema = compute_team_totals(
        collect_pick_versions(picks.withColumn("is_new", F.lit(True)))
    ).schema
    table = KeyedTable(
        picks.sparkSession, f"{work_dir}/table", schema, ENTRY_KEY, by_league=True
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming, partitions = measure(
            batch_df.withColumn("is_new", F.lit(True)), *league_partition_aggs()
        )
        existing = table.read_partitions(*partitions, before=batch_id)
        row_count = get_row_bound_or_count(incoming) + (
            existing.agg(F.sum("pick_count")).first()[0] or 0
        )
        combined = incoming.unionByName(
            existing.select(*ENTRY_KEY, "packed"), allowMissingColumns=True
        )
        packed = F.first("packed", ignorenulls=True).alias("packed")
        teams = collect_pick_versions(
            spread(combined, *ENTRY_KEY, row_count=row_count), packed
        ).filter("size(versions) > 0")
        existing_versions = F.coalesce(F.arrays_zip(*fields), F.array())
        sorted_versions = F.sort_array(
            F.concat("versions", existing_versions), asc=False
        )
        teams = teams.select(*ENTRY_KEY, "versions", "packed.*").select(
            *ENTRY_KEY, sorted_versions.alias("pooled")
        )
        is_duplicate = (
            "pooled[n - 1].gw <=> pick.gw AND pooled[n - 1].element <=> pick.element"
        )
        latest_versions = f"filter(pooled, (pick, n) -> if(n = 0, true, NOT ({is_duplicate}))) AS versions"
        table.commit(
            compute_team_totals(teams.selectExpr(*ENTRY_KEY, latest_versions)), batch_id
        )

    process_available_batches(picks, work_dir, upsert_batch)
    return table.read().drop("pick_count", "packed")
