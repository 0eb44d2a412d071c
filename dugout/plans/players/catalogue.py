"""Player catalogue lookups and the ID crosswalk to the classic game."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.rules import UNKNOWN


def build_player_dimension(players: DataFrame) -> DataFrame:
    """Return the player dimension, keyed by ``season`` and ``element`` to match other tables."""
    return players.selectExpr(
        "season",
        "id AS element",
        "src_pos AS catalogue_pos",
        "code",
        "first_name",
        "second_name",
        "web_name",
        "element_type",
        "team",
    )


def with_player_fields(
    df: DataFrame, players: DataFrame, *fields: str, player: str = "element"
) -> DataFrame:
    """Left join catalogue fields on season and column ``player``; departed players get nulls."""
    lookup = players.selectExpr("season", f"id AS {player}", *fields)
    return df.join(lookup, ["season", player], "left")


def with_web_name(
    df: DataFrame,
    players: DataFrame,
    player: str = "element",
    output_col: str = "web_name",
) -> DataFrame:
    """Add the display name for the player ID in column ``player``, defaulting to 'Unknown'."""
    joined = with_player_fields(df, players, f"web_name AS {output_col}", player=player)
    return joined.fillna(UNKNOWN, [output_col])


def build_crosswalk(players: DataFrame, classic_players: DataFrame) -> DataFrame:
    """Match catalogue players to the classic game by trimmed, case-insensitive name.

    Prices are joined on the raw ID, which can differ between the two games. ``verdict`` indicates
    whether that join is correct ('same_id'), incorrect ('other_id'), or cannot be verified.
    """
    name_key = ["season", "first_name", "second_name"]

    def normalize_names(df: DataFrame) -> DataFrame:
        name_cols = (
            F.lower(F.trim(name)).alias(name) for name in ("first_name", "second_name")
        )
        return df.select("season", "id", *name_cols)

    classic_names = normalize_names(classic_players)
    name_counts = classic_names.groupBy(name_key).agg(
        F.count("*").alias("namesakes"), F.min("id").alias("only_id")
    )
    return (
        normalize_names(players)
        .join(
            classic_names.withColumn("same_id", F.lit(True)), [*name_key, "id"], "left"
        )
        .join(name_counts, name_key, "left")
        .selectExpr(
            "season",
            "id",
            "CASE WHEN same_id THEN id WHEN namesakes = 1 THEN only_id END AS classic_id",
            """CASE WHEN same_id THEN 'same_id' WHEN namesakes = 1 THEN 'other_id'
                WHEN namesakes > 1 THEN 'ambiguous' ELSE 'unmatched' END AS verdict""",
            "zeroifnull(namesakes) AS namesakes",
        )
    )
