"""Player ownership history, ownership rates and free agents."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dugout.functions.game import is_accepted
from dugout.functions.totals import total
from dugout.operators.lookups import with_join_hint
from dugout.plans.players.catalogue import build_player_dimension
from dugout.plans.players.scoring import aggregate_week_points, with_week_points
from dugout.plans.squads.lineups import (
    repartition_by_team,
    build_lineups,
    build_squads,
    unfold,
)
from dugout.rules import (
    ENTRY_KEY,
    LEAGUE_KEY,
    LEAGUE_WEEK_KEY,
    LINEUP_KEY,
    PLAYER_KEY,
    PLAYER_WEEK_KEY,
)
from dugout.storage import materialize


def find_ownership_spells(picks: DataFrame, score_lines: DataFrame) -> DataFrame:
    """Find continuous ownership spells per team and player. Missing lineups do not end a spell."""
    team_window = Window.partitionBy(ENTRY_KEY).orderBy("gw")
    week_no = F.row_number().over(team_window)
    is_latest = F.lead("gw").over(team_window).isNull()
    lineups = build_lineups(repartition_by_team(picks))
    lineups = lineups.withColumns({"week_no": week_no, "is_latest": is_latest})
    # Gaps and islands: the running count of lineups without the player is constant within a spell.
    weeks_owned = F.row_number().over(
        Window.partitionBy(*ENTRY_KEY, "element").orderBy("gw")
    )
    lineup_picks = unfold(lineups).withColumn(
        "weeks_without", F.col("week_no") - weeks_owned
    )
    return (
        with_week_points(lineup_picks, score_lines)
        .groupBy(*ENTRY_KEY, "element", "weeks_without")
        .agg(
            F.min("gw").alias("first_gw"),
            F.max("gw").alias("last_gw"),
            F.count("*").alias("weeks"),
            F.count_if("started").alias("starts"),
            total("points", F.col("started")).alias("points"),
            F.bool_or("is_latest").alias("is_open"),
        )
        .drop("weeks_without")
    )


def detect_squad_changes(picks: DataFrame, requests: DataFrame) -> DataFrame:
    """Detect additions and removals between lineups and flag those with a matching transfer."""
    team_window = Window.partitionBy(ENTRY_KEY).orderBy("gw")
    changes = (
        build_squads(picks)
        .withColumns(
            {
                "previous_gw": F.lag("gw").over(team_window),
                "before": F.lag("squad").over(team_window),
            }
        )
        .selectExpr(
            *LINEUP_KEY,
            "previous_gw",
            """stack(2, 'in', array_except(squad, before), 'out', array_except(before, squad))
                AS (direction, moved)""",
        )
        .select(
            *LINEUP_KEY, "previous_gw", "direction", F.explode("moved").alias("element")
        )
    )
    join_keys = [*ENTRY_KEY, "direction", "element"]
    transfers = (
        requests.filter(is_accepted())
        .selectExpr(
            *LEAGUE_KEY,
            "entry AS entry_id",
            "event",
            "stack(2, 'in', element_in, 'out', element_out) AS (direction, element)",
        )
        .groupBy(join_keys)
        .agg(F.collect_set("event").alias("events"))
    )
    return changes.join(transfers, join_keys, "left").selectExpr(
        *LINEUP_KEY,
        "element",
        "previous_gw",
        "direction",
        "coalesce(exists(events, e -> e > previous_gw AND e <= gw), false) AS explained",
    )


def compute_manager_inactivity(
    picks: DataFrame, requests: DataFrame, idle_threshold: int = 6
) -> DataFrame:
    """Compute each manager's last lineup change, last transfer request and idle weeks since.

    A team is ``abandoned`` after ``idle_threshold`` gameweeks without either activity.
    """
    lineup = F.struct(F.sort_array("starting"), F.sort_array("bench"))
    previous_lineup = F.lag(lineup).over(Window.partitionBy(ENTRY_KEY).orderBy("gw"))
    lineup_activity = (
        build_lineups(picks)
        .withColumn("changed", ~lineup.eqNullSafe(previous_lineup))
        .groupBy(ENTRY_KEY)
        .agg(
            F.max("gw").alias("last_gw"),
            F.expr("max(if(changed, gw, NULL)) AS last_change_gw"),
        )
    )
    request_activity = requests.groupBy(
        *LEAGUE_KEY, F.col("entry").alias("entry_id")
    ).agg(F.max("event").alias("last_request_gw"))
    idle_weeks = F.expr(
        "greatest(last_gw - greatest(last_change_gw, last_request_gw), 0)"
    )
    return lineup_activity.join(request_activity, ENTRY_KEY, "left").withColumns(
        {"idle_weeks": idle_weeks, "abandoned": idle_weeks >= idle_threshold}
    )


def get_owned_players(picks: DataFrame) -> DataFrame:
    """Collect the set of players ``owned`` in each league and gameweek.

    The set is bounded by the number of players in the game, regardless of league size, and is
    partially aggregated in each task before the shuffle.
    """
    return picks.groupBy(LEAGUE_WEEK_KEY).agg(F.collect_set("element").alias("owned"))


def count_owning_leagues(owned_players: DataFrame) -> DataFrame:
    """Count the leagues ``owning`` each player per gameweek, given ``get_owned_players`` output."""
    exploded = owned_players.select("season", "gw", F.explode("owned").alias("element"))
    return exploded.groupBy(PLAYER_WEEK_KEY).agg(F.count("*").alias("owning"))


def compute_ownership_rates(picks: DataFrame) -> DataFrame:
    """Compute each player's weekly ownership and start rates across all leagues."""
    owner_counts = (
        unfold(build_lineups(picks))
        .groupBy(PLAYER_WEEK_KEY)
        .agg(F.count("*").alias("owners"), F.count_if("started").alias("starters"))
    )
    previous_gw = F.lag("gw").over(Window.partitionBy("season").orderBy("gw"))
    league_counts = (
        picks.groupBy("season", "gw")
        .agg(F.count_distinct("league_id").alias("all_leagues"))
        .withColumn("follows_on", previous_gw == F.col("gw") - 1)
    )
    previous_week_window = (
        Window.partitionBy(PLAYER_KEY).orderBy("gw").rangeBetween(-1, -1)
    )
    return (
        owner_counts.withColumn(
            "owners_before", F.sum("owners").over(previous_week_window)
        )
        .join(count_owning_leagues(get_owned_players(picks)), PLAYER_WEEK_KEY)
        .join(league_counts, ["season", "gw"])
        .selectExpr(
            "season",
            "gw",
            "element",
            "owners",
            "starters",
            "owning AS leagues",
            "owning / all_leagues AS owned_share",
            "starters / owners AS start_share",
            "if(follows_on, owners - zeroifnull(owners_before), NULL) AS owners_change",
        )
    )


def free_agents(
    picks: DataFrame, score_lines: DataFrame, players: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` unowned scorers per league, gameweek and playing position.

    Players are ranked once per season and week. Each league then removes its owned players from
    the ranked array, which avoids joining leagues to individual candidates and sorting per league.
    """
    player_dim = build_player_dimension(players).filter("element_type IS NOT NULL")
    scorers = materialize(
        aggregate_week_points(score_lines).join(
            player_dim.select(*PLAYER_KEY, "element_type", "web_name"), PLAYER_KEY
        )
    )
    rankings = scorers.groupBy("season", "gw", "element_type").agg(
        F.expr("sort_array(collect_list(struct(-points, element))).element AS by_merit")
    )
    top_unowned = F.posexplode(F.slice(F.array_except("by_merit", "owned"), 1, top_n))
    return (
        get_owned_players(picks)
        .join(with_join_hint(rankings, no_larger_than=scorers), ["season", "gw"])
        .select(*LEAGUE_WEEK_KEY, top_unowned.alias("place", "element"))
        .join(with_join_hint(scorers), PLAYER_WEEK_KEY)
        .withColumn("place", F.col("place") + 1)
        .select(
            *LEAGUE_WEEK_KEY, "element_type", "place", "element", "web_name", "points"
        )
    )


def estimate_distinct_owners(picks: DataFrame, precision: int = 13) -> DataFrame:
    """Estimate the number of distinct managers and leagues that owned each player.

    Only one HyperLogLog sketch per player and task is shuffled. With 2^``precision`` registers the
    standard error is 1.04 / sqrt(2^precision), a little over 1% by default.
    """

    def approx_distinct(column: Column) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(column, precision))

    return picks.groupBy(PLAYER_KEY).agg(
        approx_distinct(F.xxhash64("league_id", "entry_id")).alias("managers"),
        approx_distinct(F.col("league_id")).alias("leagues"),
        F.min("gw").alias("first_gw"),
        F.max("gw").alias("last_gw"),
    )
