"""Checks for broken references and invalid line-ups that silently drop or duplicate output rows."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.plans.league.sides import stack_sides
from dugout.rules import (
    ENTRY_KEY,
    LEAGUE_KEY,
    LEAGUE_WEEK_KEY,
    LINEUP_KEY,
    PLAYER_KEY,
    SQUAD_SIZE,
    TEAM_KEY,
)
from dugout.sources.tables import CHOICES, MATCHES, PICKS, REQUESTS


def _find_match_violations(
    matches: DataFrame, entries: DataFrame
) -> dict[str, DataFrame]:
    members = entries.selectExpr(*LEAGUE_KEY, "id AS team")
    orphaned = stack_sides(matches, "event", "league_entry_1").join(
        members, TEAM_KEY, "left_anti"
    )
    is_unscored = (
        "finished AND (league_entry_1_points IS NULL OR league_entry_2_points IS NULL)"
    )
    return {
        "match_unknown_member": MATCHES.distinct(orphaned),
        "match_missing_score": MATCHES.distinct(matches.filter(is_unscored)),
    }


def _find_pick_violations(
    picks: DataFrame, entries: DataFrame, player_keys: DataFrame
) -> dict[str, DataFrame]:
    valid_slot = F.when(F.col("position").between(1, SQUAD_SIZE), F.col("position"))
    lineups = picks.groupBy(LINEUP_KEY).agg(
        F.collect_set("element").alias("squad"),
        F.collect_set(valid_slot).alias("slots"),
    )
    orphaned = lineups.join(entries, ENTRY_KEY, "left_anti")
    owners = picks.groupBy(*LEAGUE_WEEK_KEY, "element").agg(
        F.expr("min(entry_id) != max(entry_id) AS several")
    )
    has_invalid_size = f"size(squad) != {SQUAD_SIZE} OR size(slots) != {SQUAD_SIZE}"
    return {
        "pick_unknown_entry": orphaned.select(
            *LINEUP_KEY, F.explode("squad").alias("element")
        ),
        "pick_unknown_player": PICKS.distinct(
            picks.join(player_keys, PLAYER_KEY, "left_anti")
        ),
        "lineup_bad_slots": lineups.filter(has_invalid_size).select(LINEUP_KEY),
        "player_many_owners": owners.filter("several").drop("several"),
    }


def _find_request_violations(
    requests: DataFrame, player_keys: DataFrame
) -> dict[str, DataFrame]:
    exploded = requests.withColumn(
        "element", F.explode(F.array("element_in", "element_out"))
    )
    has_null_key = "entry IS NULL OR event IS NULL OR kind IS NULL OR result IS NULL"
    return {
        "request_unknown_player": REQUESTS.distinct(
            exploded.join(player_keys, PLAYER_KEY, "left_anti")
        ),
        "request_null_key": REQUESTS.distinct(requests.filter(has_null_key)),
    }


def find_violations(
    entries: DataFrame,
    matches: DataFrame,
    picks: DataFrame,
    choices: DataFrame,
    requests: DataFrame,
    players: DataFrame,
) -> DataFrame:
    """Return one row per ``rule`` violation, with its key within the league as ``offender``."""
    player_keys = players.selectExpr("season", "id AS element")
    violations_by_rule = {
        **_find_match_violations(matches, entries),
        **_find_pick_violations(picks, entries, player_keys),
        "choice_unknown_player": CHOICES.distinct(
            choices.join(player_keys, PLAYER_KEY, "left_anti")
        ),
        **_find_request_violations(requests, player_keys),
    }
    violation_dfs = (
        keys.select(
            *LEAGUE_KEY,
            F.lit(rule).alias("rule"),
            F.to_json(F.struct(keys.drop(*LEAGUE_KEY).columns)).alias("offender"),
        )
        for rule, keys in violations_by_rule.items()
    )
    return reduce(DataFrame.union, violation_dfs)
