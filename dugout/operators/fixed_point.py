"""Fixed-point solvers for linear systems defined by weighted graphs, for many graphs at once."""

import math
from collections import deque
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.operators.lookups import broadcast_limit
from dugout.operators.skew import GroupSizes
from dugout.storage import materialize

TOLERANCE = 1e-13
MAX_STEPS = 10_000
_CHECKPOINT_INTERVAL = 10
_ANDERSON_HISTORY_SIZE = 20
_NOT_CONVERGED_MESSAGE = f"The values did not settle within {MAX_STEPS} steps."


def optimal_momentum(spectral_radius: float) -> float:
    """Return the fastest-converging momentum for a link weight matrix with real eigenvalues.

    ``spectral_radius`` must bound the absolute values of the eigenvalues.
    """
    return 2 / (1 + math.sqrt(1 - spectral_radius**2)) - 1


def solve_by_group(
    nodes: DataFrame, links: DataFrame, sizes: GroupSizes, momentum: float = 0.0
) -> DataFrame:
    """Solve value(node) = constant + sum(weight * value(source)) in each group of ``sizes``.

    ``nodes`` has the group keys, ``node`` and ``constant``; ``links`` has the keys, ``node``,
    ``source`` and ``weight``. The weights must form a contraction. Returns a materialized DataFrame
    of the keys, ``node`` and ``value``. Small groups are each solved in a single task, and
    oversized groups with iterative joins.
    """
    solution_df = sizes.route(
        _build_terms(nodes, links),
        lambda small_df: _solve_in_tasks(small_df, sizes.keys, momentum),
        lambda oversized_df: _solve_by_joins(oversized_df, sizes.keys, momentum),
    )
    return materialize(solution_df)


def solve_with_broadcast(
    nodes: DataFrame, links: DataFrame, group: Sequence[str]
) -> DataFrame:
    """Solve the same system as ``solve_by_group`` for a few graphs with many links but few nodes.

    The links stay distributed, and each iteration broadcasts the value vector. Anderson
    acceleration greatly reduces the number of iterations. Falls back to iterative joins if the node
    count exceeds the broadcast limit.
    """
    spark = nodes.sparkSession
    node_keys = [*group, "node"]
    nodes = materialize(nodes)
    if nodes.count() > broadcast_limit(spark):
        return materialize(
            _solve_by_joins(_build_terms(nodes, links), group, momentum=0.0)
        )
    node_table = nodes.toArrow().sort_by([(name, "ascending") for name in node_keys])
    node_indices = np.arange(len(node_table))
    constant = node_table["constant"].to_numpy()

    def create_df(**columns: np.ndarray) -> DataFrame:
        return spark.createDataFrame(pa.table(columns))

    node_index_df = F.broadcast(
        create_df(**{name: node_table[name] for name in node_keys}, place=node_indices)
    )
    links = materialize(
        links.join(node_index_df.toDF(*node_keys, "target"), node_keys)
        .join(node_index_df.toDF(*group, "source", "place"), [*group, "source"])
        .select("target", "place", "weight")
    )

    def step(value: np.ndarray) -> np.ndarray:
        links_by_target = links.join(
            F.broadcast(create_df(place=node_indices, value=value)), "place"
        ).groupBy("target")
        weighted_sums = links_by_target.agg(
            F.expr("sum(weight * value) AS flow")
        ).toArrow()
        return constant + np.bincount(
            weighted_sums["target"], weighted_sums["flow"], len(constant)
        )

    return create_df(
        **{name: node_table[name] for name in node_keys},
        value=_solve_with_anderson_acceleration(step, constant),
    )


def _solve_with_anderson_acceleration(
    step: Callable[[np.ndarray], np.ndarray], value: np.ndarray
) -> np.ndarray:
    """Find the fixed point of ``step``, combining recent iterates to minimize the residual."""
    iterates = deque(maxlen=_ANDERSON_HISTORY_SIZE)
    residuals = deque(maxlen=_ANDERSON_HISTORY_SIZE)
    for _ in range(MAX_STEPS):
        iterates.append(step(value))
        residuals.append(iterates[-1] - value)
        if np.all(np.abs(residuals[-1]) <= TOLERANCE * np.maximum(np.abs(value), 1)):
            return iterates[-1]
        coefficients = np.linalg.lstsq(np.diff(residuals, axis=0).T, residuals[-1])[0]
        value = iterates[-1] - coefficients @ np.diff(iterates, axis=0)
    raise ArithmeticError(_NOT_CONVERGED_MESSAGE)


def _build_terms(nodes: DataFrame, links: DataFrame) -> DataFrame:
    self_loops_df = nodes.withColumns({"source": F.col("node"), "weight": F.lit(0.0)})
    return self_loops_df.unionByName(links.withColumn("constant", F.lit(0.0)))


def _solve_in_tasks(
    terms_df: DataFrame, group: Sequence[str], momentum: float
) -> DataFrame:
    def solve_group(key: tuple, graph: pd.DataFrame) -> pd.DataFrame:
        nodes, target_indices = np.unique(graph["node"], return_inverse=True)
        source_indices = np.searchsorted(nodes, graph["source"])
        weight = graph["weight"].to_numpy()
        constant = np.bincount(target_indices, graph["constant"])
        value = previous = constant
        for _ in range(MAX_STEPS):
            updated = constant + np.bincount(
                target_indices, weight * value[source_indices]
            )
            if np.all(
                np.abs(updated - value) <= TOLERANCE * np.maximum(np.abs(value), 1)
            ):
                return pd.DataFrame(
                    {**dict(zip(group, key)), "node": nodes, "value": updated}
                )
            value, previous = updated + momentum * (updated - previous), value
        raise ArithmeticError(_NOT_CONVERGED_MESSAGE)

    schema = terms_df.selectExpr(*group, "node", "constant AS value").schema
    return terms_df.groupBy(*group).applyInPandas(solve_group, schema)


def _solve_by_joins(
    terms_df: DataFrame, group: Sequence[str], momentum: float
) -> DataFrame:
    terms_df = materialize(terms_df)

    def step(state_df: DataFrame) -> DataFrame:
        # Force a sort-merge join. Otherwise Spark broadcasts a side it estimates to be small,
        # sending it through the driver on every iteration.
        sources_df = state_df.withColumnRenamed("node", "source").hint("merge")
        # Each node's self-loop supplies its last two values, so the state is joined only once.
        return (
            terms_df.join(sources_df, [*group, "source"])
            .groupBy(*group, "node")
            .agg(
                F.expr("sum(constant + weight * value) AS implied"),
                F.expr("max(if(node = source, value, NULL)) AS latest"),
                F.expr("max(if(node = source, previous, NULL)) AS older"),
            )
            .selectExpr(
                *group,
                "node",
                f"implied + double({momentum}) * (implied - older) AS value",
                "latest AS previous",
                f"abs(implied - latest) <= {TOLERANCE} * greatest(abs(latest), 1) AS settled",
            )
        )

    state_df = terms_df.groupBy(*group, "node").agg(F.sum("constant").alias("value"))
    state_df = state_df.withColumn("previous", F.col("value"))
    for _ in range(0, MAX_STEPS, _CHECKPOINT_INTERVAL):
        for _ in range(_CHECKPOINT_INTERVAL):
            state_df = step(state_df)
        state_df = materialize(state_df)
        if state_df.where("NOT settled").isEmpty():
            return state_df.select(*group, "node", "value")
    raise ArithmeticError(_NOT_CONVERGED_MESSAGE)
