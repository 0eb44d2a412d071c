"""Source table definitions: schemas and deduplication keys."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from dugout.versioned import resolve_current_path


@dataclass(frozen=True)
class Table:
    """A Parquet table in which rows with the same ``key`` are duplicates."""

    name: str
    key: tuple[str, ...]
    schema: str

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def location(self, spark: SparkSession, data_dir: str) -> str:
        """Return ``path``, or the current version under it if the table is versioned."""
        return resolve_current_path(spark, self.path(data_dir))

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table, including duplicates, from a file or a directory, partitioned or not."""
        return spark.read.schema(self.schema).parquet(self.location(spark, data_dir))

    def read_present(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Like ``read``, but omit columns missing from every file instead of null-filling them."""
        existing_cols = spark.read.parquet(
            self.location(spark, data_dir), mergeSchema=True
        ).columns
        df = self.read(spark, data_dir)
        return df.select([name for name in df.columns if name in existing_cols])

    def distinct(self, df: DataFrame, *columns: str) -> DataFrame:
        """Select distinct rows of the key and ``columns``, deduplicating before the shuffle."""
        return df.select(*self.key, *columns).distinct()


ENTRIES = Table(
    "league_entries",
    ("season", "league_id", "id"),
    """season int, league_id bigint, src_pos int, id bigint, entry_id bigint, entry_name string,
    player_first_name string, player_last_name string, short_name string, waiver_pick int""",
)
MATCHES = Table(
    "league_matches",
    ("season", "league_id", "event", "league_entry_1"),
    """season int, league_id bigint, event int, finished boolean, league_entry_1 bigint,
    league_entry_1_points int, league_entry_2 bigint, league_entry_2_points int,
    fetched_at timestamp""",
)
PICKS = Table(
    "lineup_picks",
    ("season", "league_id", "entry_id", "gw", "element"),
    """season int, league_id bigint, entry_id bigint, gw int, element bigint, position int,
    fetched_at timestamp""",
)
CHOICES = Table(
    "draft_choices",
    ("season", "league_id", "src_pos"),
    """season int, league_id bigint, src_pos int, element bigint, entry bigint, entry_name string,
    round int, pick int""",
)
REQUESTS = Table(
    "transfer_requests",
    ("season", "league_id", "src_pos"),
    """season int, league_id bigint, src_pos int, element_in bigint, element_out bigint,
    entry bigint, event int, kind string, result string, added timestamp, fetched_at timestamp""",
)
PLAYERS = Table(
    "players",
    ("season", "id"),
    """season int, src_pos int, id bigint, code bigint, first_name string, second_name string,
    web_name string, element_type int, team bigint, total_points int, form string,
    points_per_game string, goals_scored int, assists int, clean_sheets int, minutes int,
    draft_rank int, ict_index string, ep_next string, bonus int, starts int""",
)
CLUBS = Table("clubs", ("season", "id"), "season int, id bigint, short_name string")
SCORE_LINES = Table(
    "score_lines",
    ("season", "gw", "element_id", "fixture_seq", "stat"),
    """season int, gw int, element_id bigint, fixture_seq int, name string, points int, value int,
    stat string""",
)
CLASSIC_PLAYERS = Table(
    "classic_players",
    ("season", "id"),
    "season int, id bigint, first_name string, second_name string",
)
PRICE_HISTORY = Table(
    "price_history",
    ("season", "element_id", "src_pos"),
    "season int, element_id bigint, src_pos int, round int, value int",
)
LEAGUE_PAYLOADS = Table(
    "league_payloads",
    ("fetch_id",),
    """fetch_id bigint, feed string, season int, league_id bigint, entry_id bigint, gw int,
    fetched_at timestamp, http_status int, body string""",
)
SEASON_PAYLOADS = Table(
    "season_payloads",
    ("fetch_id",),
    """fetch_id bigint, feed string, season int, gw int, element_id bigint, fetched_at timestamp,
    http_status int, body string""",
)


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read several tables from the same data directory."""
    return [table.read(spark, data_dir) for table in tables]
