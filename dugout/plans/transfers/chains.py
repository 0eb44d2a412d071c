"""Transfer chains: the sequence of players who occupied the same squad slot."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.functions.game import is_accepted
from dugout.operators.ranking import running_max
from dugout.operators.skew import GroupSizes
from dugout.rules import LEAGUE_KEY, MANAGER_KEY
from dugout.sources.tables import REQUESTS
from dugout.storage import materialize

_REQUEST_KEY = [*LEAGUE_KEY, "src_pos"]


def with_parents(requests: DataFrame) -> DataFrame:
    """Link each accepted transfer to its ``parent``, the latest prior signing of its outgoing player."""
    accepted = requests.filter(is_accepted() & F.isnotnull("entry"))
    transfers = REQUESTS.distinct(accepted, "entry", "element_in", "element_out")
    unpivot_expr = """stack(2, element_out, false, NULL, element_in, true, src_pos)
        AS (element, arrives, parent)"""
    linked_moves = running_max(
        transfers.selectExpr("*", unpivot_expr),
        group=[*MANAGER_KEY, "element"],
        order=["src_pos", "arrives"],
        name="parent",
        sizes=GroupSizes(accepted, MANAGER_KEY),
    )
    return linked_moves.filter("NOT arrives").drop("element", "arrives")


def _pointer_jump(unresolved: DataFrame, all_paths: DataFrame) -> DataFrame:
    """Extend each unresolved path with the path of the ancestor that ``next`` points to."""
    ancestors = all_paths.selectExpr(
        *LEAGUE_KEY,
        "src_pos AS next",
        "next AS further",
        "depth AS further_depth",
        "root_src_pos",
        "origin_element",
    )
    return (
        unresolved.drop("root_src_pos", "origin_element")
        .join(ancestors, [*LEAGUE_KEY, "next"])
        .withColumns(
            {"next": F.col("further"), "depth": F.expr("depth + further_depth")}
        )
        .select(unresolved.columns)
    )


def trace_chains(requests: DataFrame) -> DataFrame:
    """Return each accepted transfer with the root of its chain and its depth in that chain.

    Uses pointer jumping: each transfer stores a path towards its root, and ``next`` points to the
    next ancestor to visit. Path lengths double in each iteration, so a chain of n swaps takes
    log2(n) joins, and only unresolved paths are rewritten.
    """
    linked = materialize(with_parents(requests))
    parents = linked.selectExpr(
        *LEAGUE_KEY, "parent AS src_pos", "false AS is_last"
    ).distinct()
    paths = linked.selectExpr(
        *_REQUEST_KEY,
        "entry",
        "element_in",
        "src_pos AS root_src_pos",
        "element_out AS origin_element",
        "1 AS depth",
        "parent AS next",
    )
    resolved = [paths.filter("next IS NULL")]
    while not (unresolved := paths.filter("next IS NOT NULL")).isEmpty():
        paths = materialize(
            _pointer_jump(unresolved, reduce(DataFrame.union, resolved, unresolved))
        )
        resolved.append(paths.filter("next IS NULL"))
    chains = reduce(DataFrame.union, resolved).drop("next")
    return chains.join(parents, _REQUEST_KEY, "left").fillna(True, ["is_last"])
