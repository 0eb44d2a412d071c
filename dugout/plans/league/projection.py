"""Project final league tables with a Monte Carlo simulation of the remaining matches.

Each trial samples a team's score from its past scores. The random seed depends only on the team
and the gameweek, so the samples are identical across tasks and reruns.
"""

from collections.abc import Iterator
from itertools import groupby, islice
from operator import attrgetter
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dugout.operators.ranking import RowNumber, with_ranks
from dugout.operators.skew import (
    GroupSizes,
    group_limit,
    num_shuffle_partitions,
    spread,
)
from dugout.plans.league.results import (
    filter_member_sides,
    compute_current_standings,
    get_remaining_sides,
)
from dugout.plans.league.sides import settled_sides
from dugout.rules import DRAW, LEAGUE_KEY, RESULT_POINTS, TEAM_KEY, WIN
from dugout.shipping import ship_package
from dugout.sizes import get_row_bound_or_count
from dugout.storage import materialize

# Enough trials to keep the standard error of a title probability below 0.008.
TRIALS = 4096

# Number of one team's trials that count as one row towards the group size limit.
_TRIALS_PER_ROW = 16
_TEAMS_PER_BLOCK = 512
_TEAM_SCHEMA = "season int, league_id bigint, team bigint"
_OUTCOME_SCHEMA = f"{_TEAM_SCHEMA}, titles long, places long"
_BLOCK_SCHEMA = "season int, league_id bigint, first_trial int, teams int, cells binary"


def project_season(
    matches: DataFrame, entries: DataFrame, trials: int = TRIALS
) -> DataFrame:
    """Project title probability, expected points and expected position for teams in started leagues.

    Expected points are exact. A normal-sized league is simulated in one task. In an oversized one,
    teams are simulated separately and trials are distributed across tasks, with the same result.
    """
    ship_package(matches.sparkSession)
    teams = materialize(_build_simulation_inputs(matches, entries))
    weight = F.lit(max(1, trials // _TRIALS_PER_ROW))
    outcomes = GroupSizes(
        teams.withColumn("weight", weight), LEAGUE_KEY, "weight"
    ).route(
        teams,
        lambda small: _rank_in_tasks(small, trials),
        lambda oversized: _rank_oversized_leagues(oversized, trials),
    )
    return (
        _compute_expected_points(teams)
        .join(outcomes.hint("merge"), TEAM_KEY)
        .selectExpr(
            *TEAM_KEY,
            "remaining",
            f"titles / {trials} AS title_probability",
            "expected_points",
            f"places / {trials} AS expected_position",
        )
    )


def _compute_expected_points(teams: DataFrame) -> DataFrame:
    """Compute each team's ``remaining`` match count and ``expected_points`` over all score pairs."""
    schema_ddl = f"{_TEAM_SCHEMA}, remaining long, expected_points double"
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def project_team(team: dict) -> dict:
        team_scores = np.array(team["scores"])[:, None]
        future_points = 0.0
        for fixture in team["fixtures"]:
            points = _result_points(team_scores, np.array(fixture["scores"]))
            future_points += points.sum() / points.size
        final_points = team["league_points"] + future_points
        return team | {
            "remaining": len(team["fixtures"]),
            "expected_points": final_points,
        }

    def project_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                list(map(project_team, batch.to_pylist())), schema
            )

    return spread(teams, *TEAM_KEY).mapInArrow(project_batches, schema_ddl)


def _result_points(scored: np.ndarray, conceded: np.ndarray) -> np.ndarray:
    return RESULT_POINTS[WIN] * (scored > conceded) + RESULT_POINTS[DRAW] * (
        scored == conceded
    )


def _build_simulation_inputs(matches: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each team's record, ``scores`` ([0] if none) and ``fixtures`` with opponent scores."""
    member_sides = filter_member_sides(settled_sides(matches), entries)
    scores = materialize(
        member_sides.groupBy(TEAM_KEY).agg(
            F.sort_array(F.collect_list("team_points")).alias("scores")
        )
    )
    scores_col = F.coalesce("scores", F.array(F.lit(0))).alias("scores")
    fixtures = (
        get_remaining_sides(matches, entries)
        .join(
            scores.withColumnRenamed("team", "opponent"),
            [*LEAGUE_KEY, "opponent"],
            "left",
        )
        .groupBy(TEAM_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("gw", "opponent", scores_col))).alias(
                "fixtures"
            )
        )
    )
    record_cols = [*TEAM_KEY, "team_name", "league_points", "points_for"]
    return (
        GroupSizes(entries, LEAGUE_KEY)
        .join(
            compute_current_standings(matches, entries),
            scores.select(LEAGUE_KEY).distinct(),
            "left_semi",
        )
        .join(scores, TEAM_KEY, "left")
        .join(fixtures, TEAM_KEY, "left")
        .select(
            *record_cols,
            scores_col,
            F.coalesce("fixtures", F.array()).alias("fixtures"),
        )
    )


def _simulate_team(team, trials: int) -> tuple[np.ndarray, np.ndarray]:
    """Simulate a team's final league points and points scored in each trial."""

    def sample_scores(team_id: int, gw: int, scores: np.ndarray) -> np.ndarray:
        seed = np.array([team.season, team.league_id, team_id, gw], np.int64).view(
            np.uint64
        )
        return np.random.default_rng(seed).choice(scores, trials)

    points = np.full(trials, team.league_points)
    scored = np.full(trials, team.points_for)
    for fixture in team.fixtures:
        team_scores = sample_scores(team.team, fixture["gw"], team.scores)
        opponent_scores = sample_scores(
            fixture["opponent"], fixture["gw"], fixture["scores"]
        )
        points += _result_points(team_scores, opponent_scores)
        scored += team_scores
    return points, scored


def _aggregate_trial_outcomes(
    points: np.ndarray, scored: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each team's title count and sum of positions across trials.

    The inputs have one row per trial and one column per team, in name order.
    """
    order = np.lexsort((-scored, -points))
    positions = np.empty_like(order)
    np.put_along_axis(positions, order, np.arange(1, order.shape[1] + 1), axis=1)
    return (positions == 1).sum(axis=0), positions.sum(axis=0)


def _rank_in_tasks(teams: DataFrame, trials: int) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(_OUTCOME_SCHEMA))

    def simulate_leagues(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        members = (
            SimpleNamespace(**team) for batch in batches for team in batch.to_pylist()
        )
        for _, (*league,) in groupby(members, attrgetter(*LEAGUE_KEY)):
            # With no fixtures remaining all trials are identical, so run one and scale the result.
            num_runs, scale = (
                (trials, 1) if any(team.fixtures for team in league) else (1, trials)
            )
            totals = np.stack(
                [_simulate_team(team, num_runs) for team in league], axis=2
            )
            for team, titles, position_sum in zip(
                league, *_aggregate_trial_outcomes(*totals)
            ):
                yield vars(team) | {
                    "titles": titles * scale,
                    "places": position_sum * scale,
                }

    def rank_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        outcomes = simulate_leagues(batches)
        while chunk := list(islice(outcomes, _TEAMS_PER_BLOCK)):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    order = [*LEAGUE_KEY, F.asc_nulls_last("team_name"), "team"]
    return (
        spread(teams, *LEAGUE_KEY)
        .sortWithinPartitions(*order)
        .mapInArrow(rank_partition, _OUTCOME_SCHEMA)
    )


def _rank_oversized_leagues(teams: DataFrame, trials: int) -> DataFrame:
    """Rank a batch of trials per task, or range-partition if one trial is too large for a task."""
    single_trial = teams.withColumn("weight", F.lit(1 / _TRIALS_PER_ROW))
    return GroupSizes(single_trial, LEAGUE_KEY, "weight").route(
        teams,
        lambda large: _rank_in_blocks(large, trials),
        lambda very_large: _rank_by_shuffle(very_large, trials),
    )


def _rank_in_blocks(teams: DataFrame, trials: int) -> DataFrame:
    """Rank simulated totals, shuffling them as team-by-trial blocks instead of individual rows.

    A block's ``cells`` matrix has one column per team, holding its rank by name, its id, its league
    points in each trial and then its points scored in each trial.
    """
    max_league_size = (
        teams.groupBy(LEAGUE_KEY).count().agg(F.max("count")).first()[0] or 1
    )
    max_task_trials = (
        group_limit(teams.sparkSession) * _TRIALS_PER_ROW // max_league_size
    )
    block_trials = max(
        1, min(max_task_trials, trials // num_shuffle_partitions(teams.sparkSession))
    )

    def simulate_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for key, league in (
            league for batch in batches for league in batch.groupby(LEAGUE_KEY)
        ):
            for start in range(0, len(league), _TEAMS_PER_BLOCK):
                chunk = league.iloc[start : start + _TEAMS_PER_BLOCK]
                header = chunk[["by_name", "team"]].to_numpy().T
                totals = np.stack(
                    [_simulate_team(team, trials) for team in chunk.itertuples()],
                    axis=2,
                )
                blocks = (
                    (
                        offset,
                        np.vstack(
                            [header, *totals[:, offset : offset + block_trials]],
                            dtype=np.int64,
                        ),
                    )
                    for offset in range(0, trials, block_trials)
                )
                rows = [
                    (*key, offset, len(chunk), cells.tobytes())
                    for offset, cells in blocks
                ]
                yield pd.DataFrame(
                    rows, columns=[*LEAGUE_KEY, "first_trial", "teams", "cells"]
                )

    def rank_blocks(key: tuple, blocks: pd.DataFrame) -> pd.DataFrame:
        buffers = zip(blocks["cells"], blocks["teams"])
        cells = np.hstack(
            [np.frombuffer(buffer, np.int64).reshape(-1, n) for buffer, n in buffers]
        )
        cells = cells[:, cells[0].argsort()]
        titles, position_sums = _aggregate_trial_outcomes(*np.split(cells[2:], 2))
        outcomes = {"team": cells[1], "titles": titles, "places": position_sums}
        return pd.DataFrame(dict(zip(LEAGUE_KEY, key)) | outcomes)

    name_ranked = with_ranks(
        teams, LEAGUE_KEY, {"by_name": RowNumber(["team_name", "team"])}
    )
    blocks, group_key = spread(name_ranked, *TEAM_KEY).mapInPandas(
        simulate_blocks, _BLOCK_SCHEMA
    ), [*LEAGUE_KEY, "first_trial"]
    blocks = spread(
        blocks,
        *group_key,
        row_count=get_row_bound_or_count(teams) * trials // _TRIALS_PER_ROW,
    )
    ranked = blocks.groupBy(group_key).applyInPandas(rank_blocks, _OUTCOME_SCHEMA)
    return ranked.groupBy(TEAM_KEY).agg(
        *(F.sum(name).alias(name) for name in ("titles", "places"))
    )


def _rank_by_shuffle(teams: DataFrame, trials: int) -> DataFrame:
    def simulate_trials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for team in batch.itertuples():
                points, scored = _simulate_team(team, trials)
                team_fields = {
                    name: getattr(team, name) for name in (*TEAM_KEY, "by_name")
                }
                totals = {"trial": range(trials), "points": points, "scored": scored}
                yield pd.DataFrame(team_fields | totals)

    name_ranked = with_ranks(
        teams, LEAGUE_KEY, {"by_name": RowNumber(["team_name", "team"])}
    )
    schema = f"{_TEAM_SCHEMA}, by_name long, trial long, points long, scored long"
    totals = spread(name_ranked, *TEAM_KEY).mapInPandas(simulate_trials, schema)
    rank_spec = {"place": RowNumber([F.desc("points"), F.desc("scored"), "by_name"])}
    ranked = with_ranks(
        totals, [*LEAGUE_KEY, "trial"], rank_spec, GroupSizes(teams, LEAGUE_KEY)
    )
    return ranked.groupBy(TEAM_KEY).agg(
        F.count_if(F.col("place") == 1).alias("titles"), F.sum("place").alias("places")
    )
