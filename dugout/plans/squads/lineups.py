"""Aggregate picks into lineups.

Picks are by far the largest table. Aggregating each lineup into one row before the shuffle removes
duplicates and shuffles a fifteenth of the rows; the plans explode lineups again after the shuffle.
A lineup is a set of players, so its size is bounded by the number of players in the game.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.functions.game import is_starter
from dugout.operators.skew import spread
from dugout.rules import ENTRY_KEY, LINEUP_KEY
from dugout.sizes import get_row_bound_or_count


def repartition_by_team(picks: DataFrame) -> DataFrame:
    """Repartition picks by team, for plans that must sort individual picks.

    The partition count scales with the row count to avoid spills. Later per-team steps need no
    further shuffle.
    """
    return spread(picks, *ENTRY_KEY, row_count=get_row_bound_or_count(picks))


def build_squads(picks: DataFrame) -> DataFrame:
    """Return one row per team and gameweek, with its players in the ``squad`` array."""
    return picks.groupBy(LINEUP_KEY).agg(F.collect_set("element").alias("squad"))


def build_lineups(picks: DataFrame) -> DataFrame:
    """Return one row per team and gameweek, with ``starting`` and ``bench`` player arrays."""
    is_starting = is_starter()
    element = F.col("element")
    return picks.groupBy(LINEUP_KEY).agg(
        F.collect_set(F.when(is_starting, element)).alias("starting"),
        F.collect_set(F.when(~is_starting, element)).alias("bench"),
    )


def unfold(lineups: DataFrame) -> DataFrame:
    """Explode lineups into one row per pick, with ``element`` and a ``started`` flag."""
    return (
        lineups.selectExpr(
            "*", "posexplode(concat(starting, bench)) AS (_place, element)"
        )
        .withColumn("started", F.expr("_place < size(starting)"))
        .drop("starting", "bench", "_place")
    )


def get_distinct_starts(picks: DataFrame) -> DataFrame:
    """Return deduplicated starting picks, shuffled as one row per team and player."""
    grouped_starts = picks.filter(is_starter()).groupBy(*ENTRY_KEY, "element")
    start_weeks = grouped_starts.agg(F.collect_set("gw").alias("weeks"))
    return start_weeks.select(*ENTRY_KEY, "element", F.explode("weeks").alias("gw"))
