"""Change detection between successive fetches of the same document."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dugout.functions.game import team_name
from dugout.functions.totals import total
from dugout.operators.ranking import RowNumber, with_ranks
from dugout.operators.skew import GroupSizes
from dugout.rules import LEAGUE_KEY, TEAM_KEY
from dugout.sources import feeds
from dugout.sources.fetches import VERSION_COLUMNS, filter_valid_fetches
from dugout.storage import materialize


def build_team_name_history(fetches: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of team names, with one row per validity period."""
    details = feeds.DETAILS.only(fetches)
    snapshots = feeds.entries(
        filter_valid_fetches(details).distinct(), *VERSION_COLUMNS
    ).select(
        *LEAGUE_KEY,
        F.col("id").alias("team"),
        team_name().alias("team_name"),
        *VERSION_COLUMNS,
    )
    sizes = GroupSizes(details, LEAGUE_KEY)
    snapshots = with_ranks(
        snapshots, TEAM_KEY, {"seen": RowNumber(VERSION_COLUMNS)}, sizes
    )
    snapshots = with_ranks(
        snapshots,
        [*TEAM_KEY, "team_name"],
        {"seen_so": RowNumber(VERSION_COLUMNS)},
        sizes,
    )
    # Gaps and islands: the difference between the row numbers is constant until the name changes.
    periods = snapshots.groupBy(*TEAM_KEY, "team_name", F.expr("seen - seen_so")).agg(
        F.min("seen").alias("first_seen"),
        F.count("*").alias("sightings"),
        F.min("fetched_at").alias("valid_from"),
    )
    team_window = Window.partitionBy(TEAM_KEY).orderBy("first_seen")
    return periods.select(
        *TEAM_KEY,
        F.row_number().over(team_window).alias("version"),
        "team_name",
        "sightings",
        "valid_from",
        F.lead("valid_from").over(team_window).alias("valid_to"),
    )


def detect_point_changes(fetches: DataFrame) -> DataFrame:
    """Find players whose gameweek points changed between consecutive scoring fetches."""
    week_key = list(feeds.LIVE.address)
    live = feeds.LIVE.addressed(fetches)
    rank_spec = {"edition": RowNumber(VERSION_COLUMNS)}
    deduplicated = filter_valid_fetches(live).distinct()
    versions = materialize(
        with_ranks(deduplicated, week_key, rank_spec, GroupSizes(live, week_key))
    )
    # Emit each score as new in its own version and as old in the next to avoid a self-join.
    changes = (
        feeds.score_lines(versions, "edition")
        .selectExpr(
            *week_key,
            "element_id",
            "stack(2, edition, 0, points, edition + 1, points, 0) AS (edition, old, new)",
        )
        .groupBy(*week_key, "edition", "element_id")
        .agg(total("old").alias("old_points"), total("new").alias("new_points"))
        .filter("edition > 1 AND old_points != new_points")
    )
    return changes.join(
        versions.select(*week_key, "edition", *VERSION_COLUMNS), [*week_key, "edition"]
    ).select(
        *week_key, "element_id", "fetch_id", "fetched_at", "old_points", "new_points"
    )
