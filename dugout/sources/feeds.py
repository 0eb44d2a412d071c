"""The eight feeds, and the parsers that flatten their documents into rows.

Each parser accepts fetches from any feed, filters to its own and parses only the array it needs
with an explicit schema. A missing, null or empty array yields no rows, unknown fields are ignored,
and ``src_pos`` is an item's zero-based index in its array. Fetch columns named in ``keep`` are
passed through, and ``fields`` overrides the declared item schema.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout.functions.game import full_name, price_in_millions
from dugout.sizes import inherit_row_bounds
from dugout.sources.tables import LEAGUE_PAYLOADS, SEASON_PAYLOADS, Table


@dataclass(frozen=True)
class Feed:
    """A document type, with the table that logs its fetches and its key columns (``address``)."""

    name: str
    table: Table
    address: tuple[str, ...]

    def only(self, fetches: DataFrame) -> DataFrame:
        """Return the fetches that belong to this feed."""
        return fetches.filter(F.col("feed") == self.name)

    def addressed(self, fetches: DataFrame) -> DataFrame:
        """Return this feed's fetches whose key columns are all non-null."""
        return self.only(fetches).dropna(subset=self.address)


DETAILS = Feed("details", LEAGUE_PAYLOADS, ("season", "league_id"))
LINEUPS = Feed("lineups", LEAGUE_PAYLOADS, ("season", "league_id", "entry_id", "gw"))
CHOICES = Feed("choices", LEAGUE_PAYLOADS, ("season", "league_id"))
TRANSACTIONS = Feed("transactions", LEAGUE_PAYLOADS, ("season", "league_id"))
CATALOGUE = Feed("catalogue", SEASON_PAYLOADS, ("season",))
LIVE = Feed("live", SEASON_PAYLOADS, ("season", "gw"))
CLASSIC = Feed("classic", SEASON_PAYLOADS, ("season",))
HISTORY = Feed("history", SEASON_PAYLOADS, ("season", "element_id"))
LEAGUE_FEEDS = (DETAILS, LINEUPS, CHOICES, TRANSACTIONS)
SEASON_FEEDS = (CATALOGUE, LIVE, CLASSIC, HISTORY)
FEEDS = (*LEAGUE_FEEDS, *SEASON_FEEDS)

# Item schemas: the fields read from each array.
ENTRY_FIELDS = """id bigint, entry_id bigint, entry_name string, player_first_name string,
    player_last_name string, short_name string, waiver_pick int"""
MATCH_FIELDS = """event int, finished boolean, league_entry_1 bigint, league_entry_1_points int,
    league_entry_2 bigint, league_entry_2_points int"""
PICK_FIELDS = "element bigint, position int"
CHOICE_FIELDS = "element bigint, entry bigint, entry_name string, round int, pick int"
REQUEST_FIELDS = """element_in bigint, element_out bigint, entry bigint, event int, kind string,
    result string, added string"""
PLAYER_FIELDS = """id bigint, code bigint, first_name string, second_name string, web_name string,
    element_type int, team bigint, total_points int, form string, points_per_game string,
    goals_scored int, assists int, clean_sheets int, minutes int, draft_rank int, ict_index string,
    ep_next string, bonus int, starts int"""
CLUB_FIELDS = "id bigint, short_name string"
SCORE_LINE_FIELDS = "name string, points int, value int, stat string"
CLASSIC_FIELDS = "id bigint, first_name string, second_name string"
PRICE_FIELDS = "round int, value int"


def balance_scan_partitions(fetches: DataFrame) -> DataFrame:
    """Balance the work across tasks when scanning fetches from a table partitioned by feed.

    Spark splits a scan by size, but the many small line-ups take far longer per stored byte than
    the other feeds. Scanning them separately spreads both groups across all cores.
    """
    is_lineup = F.col("feed").eqNullSafe(LINEUPS.name)
    return inherit_row_bounds(
        fetches.filter(is_lineup).union(fetches.filter(~is_lineup)), fetches
    )


def extract_body_field(name: str, data_type: str) -> Column:
    """Extract a top-level field from the JSON body, or null if it is missing or of another type."""
    return F.from_json("body", f"{name} {data_type}")[name]


@dataclass(frozen=True)
class ItemList:
    """A top-level array in a feed's documents, with its item schema."""

    feed: Feed
    name: str
    fields: str

    def items(
        self, fetches: DataFrame, *keep: str, fields: str | None = None
    ) -> DataFrame:
        """Return one row per item, using the declared schema unless ``fields`` overrides it."""
        if self.feed.name in fetches.columns and fields is None:
            array_col = F.col(self.feed.name)[self.name]
        else:
            array_col = extract_body_field(
                self.name, f"array<struct<{fields or self.fields}>>"
            )
        items_df = self._explode(fetches, array_col, "item", *keep)
        return items_df.select(*self.feed.address, "src_pos", "item.*", *keep)

    def texts(self, fetches: DataFrame) -> DataFrame:
        """Return one row per item, with its raw JSON in ``text``."""
        return self._explode(
            fetches, extract_body_field(self.name, "array<string>"), "text"
        )

    def _explode(
        self, fetches: DataFrame, array_col: Column, alias: str, *keep: str
    ) -> DataFrame:
        items = F.posexplode(array_col).alias("src_pos", alias)
        return self.feed.addressed(fetches).select(*self.feed.address, *keep, items)


ENTRY_LIST = ItemList(DETAILS, "league_entries", ENTRY_FIELDS)
MATCH_LIST = ItemList(DETAILS, "matches", MATCH_FIELDS)
PICK_LIST = ItemList(LINEUPS, "picks", PICK_FIELDS)
CHOICE_LIST = ItemList(CHOICES, "choices", CHOICE_FIELDS)
REQUEST_LIST = ItemList(TRANSACTIONS, "transactions", REQUEST_FIELDS)
PLAYER_LIST = ItemList(CATALOGUE, "elements", PLAYER_FIELDS)
CLUB_LIST = ItemList(CATALOGUE, "teams", CLUB_FIELDS)
CLASSIC_LIST = ItemList(CLASSIC, "elements", CLASSIC_FIELDS)
PRICE_LIST = ItemList(HISTORY, "history", PRICE_FIELDS)
_LISTS_BY_FEED = (
    (ENTRY_LIST, MATCH_LIST),
    (PICK_LIST,),
    (CHOICE_LIST,),
    (REQUEST_LIST,),
    (PLAYER_LIST, CLUB_LIST),
    (CLASSIC_LIST,),
    (PRICE_LIST,),
)


def parse_lists(fetches: DataFrame) -> DataFrame:
    """Parse each body once and replace it with a struct of its arrays, named after the feed.

    The item readers accept the result in place of raw fetches and skip parsing.
    """
    parsed_cols = {}
    for item_lists in _LISTS_BY_FEED:
        feed_name = item_lists[0].feed.name
        schema = ", ".join(
            f"{spec.name} array<struct<{spec.fields}>>" for spec in item_lists
        )
        parsed_cols[feed_name] = F.when(
            F.col("feed") == feed_name, F.from_json("body", schema)
        )
    return fetches.withColumns(parsed_cols).drop("body")


def entries(fetches: DataFrame, *keep: str, fields: str | None = None) -> DataFrame:
    """Return one row per league member."""
    return ENTRY_LIST.items(fetches, *keep, fields=fields)


def matches(fetches: DataFrame, *keep: str, fields: str | None = None) -> DataFrame:
    """Return one row per match, played or not. The schema omits the winner reported by the feed."""
    return MATCH_LIST.items(fetches, *keep, fields=fields)


def picks(fetches: DataFrame, *keep: str, fields: str | None = None) -> DataFrame:
    """Return one row per team, gameweek and player in the line-up."""
    return PICK_LIST.items(fetches, *keep, fields=fields)


def extract_lineups(parsed_df: DataFrame) -> DataFrame:
    """Return one row per non-empty line-up, with its ``picks`` deduplicated.

    Expects the output of ``parse_lists`` for the latest valid fetches.
    """
    picks_col = F.col(LINEUPS.name)[PICK_LIST.name]
    # Check the ids first: array_distinct hashes numbers but compares structs pairwise.
    has_duplicates = F.size(F.array_distinct(picks_col["element"])) < F.size(picks_col)
    distinct_picks = (
        F.when(has_duplicates, F.array_distinct(picks_col))
        .otherwise(picks_col)
        .alias("picks")
    )
    return (
        LINEUPS.addressed(parsed_df)
        .filter(F.size(picks_col) > 0)
        .select(*LINEUPS.address, distinct_picks)
    )


def choices(fetches: DataFrame, *keep: str, fields: str | None = None) -> DataFrame:
    """Return one row per draft pick, in draft order."""
    return CHOICE_LIST.items(fetches, *keep, fields=fields)


def requests(fetches: DataFrame, *keep: str, fields: str | None = None) -> DataFrame:
    """Return one row per transfer request, in the order they were processed."""
    requests_df = REQUEST_LIST.items(fetches, *keep, fields=fields)
    if "added" not in requests_df.columns:
        return requests_df
    return requests_df.withColumn("added", F.col("added").try_cast("timestamp"))


def players(fetches: DataFrame, fields: str | None = None) -> DataFrame:
    """Return one row per player in a season's catalogue."""
    return PLAYER_LIST.items(fetches, fields=fields)


def collect_player_field_names(fetches: DataFrame) -> DataFrame:
    """Collect the JSON keys present on any catalogue player into ``sent_fields``, per season."""
    keys_df = PLAYER_LIST.texts(fetches).select(
        "season", F.explode(F.json_object_keys("text"))
    )
    return keys_df.groupBy("season").agg(F.collect_set("col").alias("sent_fields"))


def clubs(fetches: DataFrame) -> DataFrame:
    """Return one row per club with a non-null id."""
    return CLUB_LIST.items(fetches).filter("id IS NOT NULL").drop("src_pos")


def classic_players(fetches: DataFrame) -> DataFrame:
    """Return one row per player in the classic game, with their full name."""
    players_df = CLASSIC_LIST.items(fetches).drop("src_pos")
    return players_df.withColumn("player_name", full_name())


def price_history(fetches: DataFrame) -> DataFrame:
    """Return one row per price record for players listed in the classic game.

    Requires fetches from both the ``classic`` and ``history`` feeds.
    """
    players_df = classic_players(fetches).selectExpr(
        "season", "id AS element_id", "player_name"
    )
    prices_df = PRICE_LIST.items(fetches).join(players_df, list(HISTORY.address))
    price = price_in_millions().alias("price")
    return prices_df.select(
        *HISTORY.address, "src_pos", "player_name", "round", "value", price
    )


def parse_live_players(fetches: DataFrame, *keep: str) -> DataFrame:
    """Return one row per player in a gameweek scoring document, with their ``fixtures``.

    Each fixture is a mixed-type array, so its elements are kept as JSON strings.
    """
    players_by_id = extract_body_field(
        "elements", "map<string, struct<explain: array<array<string>>>>"
    )
    return (
        LIVE.addressed(fetches)
        .select(*LIVE.address, *keep, F.explode(players_by_id))
        .selectExpr(
            *LIVE.address,
            "try_cast(key AS bigint) AS element_id",
            "value.explain AS fixtures",
            *keep,
        )
    )


def score_lines(fetches: DataFrame, *keep: str) -> DataFrame:
    """Return one row per gameweek, player, fixture and statistic."""
    player_key = [*LIVE.address, "element_id"]
    lines = F.from_json(F.get("fixture", 0), f"array<struct<{SCORE_LINE_FIELDS}>>")
    return (
        parse_live_players(fetches, *keep)
        .select(
            *player_key, *keep, F.posexplode("fixtures").alias("fixture_seq", "fixture")
        )
        .select(
            *player_key,
            *keep,
            "fixture_seq",
            F.posexplode(lines).alias("src_pos", "line"),
        )
        .select(*player_key, "fixture_seq", "src_pos", "line.*", *keep)
    )
