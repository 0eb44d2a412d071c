"""Player prices, sourced from the classic game, which records one price per fixture."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dugout.functions.game import full_name, price_in_millions
from dugout.operators.series import forward_fill, build_spine
from dugout.rules import GAMEWEEKS, PLAYER_KEY, PLAYER_WEEK_KEY


def _priced_players(classic_players: DataFrame) -> DataFrame:
    return classic_players.select(
        "season", F.col("id").alias("element"), full_name().alias("player_name")
    )


def price_records(price_history: DataFrame, classic_players: DataFrame) -> DataFrame:
    """Return the price records of players listed in the classic game, with their full names."""
    records = price_history.selectExpr(
        "season",
        "element_id AS element",
        "round AS gw",
        "src_pos AS price_pos",
        "value",
    )
    named_records = records.join(_priced_players(classic_players), PLAYER_KEY)
    return named_records.withColumn("price", price_in_millions()).drop("value")


def map_to_catalogue_ids(records: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Map price records from classic ids to catalogue ids using a ``build_crosswalk`` result."""
    id_mapping = crosswalk.selectExpr("season", "classic_id AS element", "id")
    return (
        records.join(id_mapping, PLAYER_KEY)
        .withColumn("element", F.col("id"))
        .drop("id")
    )


def get_closing_prices(price_history: DataFrame) -> DataFrame:
    """Return the last price record for each player and gameweek."""
    return price_history.groupBy("season", "element_id", "round").agg(
        F.max("src_pos").alias("src_pos"), F.max_by("value", "src_pos").alias("value")
    )


def attach_price(player_weeks: DataFrame, records: DataFrame) -> DataFrame:
    """Left join price records to player-weeks. A week with two fixtures produces two rows."""
    return player_weeks.join(records, PLAYER_WEEK_KEY, "left")


def carry_price_forward(player_weeks: DataFrame) -> DataFrame:
    """Forward-fill each player's price and name into weeks without a price record."""
    return forward_fill(
        player_weeks, ["player_name", "price"], PLAYER_KEY, ["gw", "price_pos"]
    )


def build_price_calendar(
    classic_players: DataFrame, price_history: DataFrame, gameweeks: int = GAMEWEEKS
) -> DataFrame:
    """Return exactly one price per classic player and gameweek, with the week-over-week change."""
    closing_prices = get_closing_prices(price_history).selectExpr(
        "season",
        "element_id AS element",
        "round AS gw",
        "round AS price_round",
        "value",
    )
    player_weeks = attach_price(
        build_spine(_priced_players(classic_players), "gw", gameweeks), closing_prices
    )
    previous_value = F.lag("value").over(Window.partitionBy(PLAYER_KEY).orderBy("gw"))
    return forward_fill(
        player_weeks, ["price_round", "value"], PLAYER_KEY, ["gw"]
    ).select(
        "season",
        F.col("element").alias("element_id"),
        "gw",
        "player_name",
        price_in_millions().alias("price"),
        "price_round",
        (F.col("value") - previous_value).alias("change_tenths"),
    )


def with_price_as_of(df: DataFrame, price_history: DataFrame) -> DataFrame:
    """Add ``tenths``, the player's price as of the row's gameweek, or null if not yet priced.

    This is an as-of join. Each player's history is first collapsed into a few constant-price
    intervals, so each row is compared only with those intervals.
    """
    player_window = Window.partitionBy("season", "element_id").orderBy("round")
    price_intervals = (
        get_closing_prices(price_history)
        .withColumn("before", F.lag("value").over(player_window))
        .filter("value IS DISTINCT FROM before")
        .withColumn("until", F.lead("round").over(player_window))
        .alias("span")
    )
    join_condition = """held.season = span.season AND held.element = span.element_id
        AND held.gw >= span.round AND (span.until IS NULL OR held.gw < span.until)"""
    joined = df.alias("held").join(price_intervals, F.expr(join_condition), "left")
    return joined.selectExpr("held.*", "span.value AS tenths")
