"""Streaming aggregations and joins over transfer requests."""

import operator
from collections import defaultdict
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dugout.functions.game import is_accepted, is_starter, is_waiver
from dugout.operators.lookups import broadcast_limit
from dugout.operators.skew import group_limit, spread
from dugout.rules import LEAGUE_KEY, LINEUP_KEY, MANAGER_KEY
from dugout.sinks.keyed_table import KeyedTable
from dugout.sizes import set_row_bound, get_row_bound_or_count
from dugout.sources.tables import REQUESTS
from dugout.streaming.runner import process_available_batches, upsert_stream_aggregate

_REQUESTS_PER_STATE_ROW = 4096
_SIGNING_COLUMNS = ["src_pos", "element_in", "event"]
_SLOT_COLUMNS = ["element", "fetched_at", "position"]


def player_demand(
    requests: DataFrame,
    work_dir: str,
    window_duration: str = "24 hours",
    slide_duration: str = "6 hours",
) -> DataFrame:
    """Count requests per player in sliding event-time windows."""
    counts = (
        REQUESTS.distinct(requests, "added", "element_in", "kind", "result")
        .groupBy(
            F.window("added", window_duration, slide_duration), "season", "element_in"
        )
        .agg(
            F.count("*").alias("requests"),
            F.count_if(is_waiver()).alias("waivers"),
            F.count_if(is_accepted()).alias("accepted"),
        )
        .selectExpr("window.start AS window_start", "* EXCEPT (window)")
    )
    return upsert_stream_aggregate(
        counts, ["window_start", "season", "element_in"], work_dir
    )


def sessionize_requests(
    requests: DataFrame, work_dir: str, gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Group each manager's requests into sessions, with at most ``gap`` between consecutive ones.

    The stream pre-aggregates into tumbling windows of length ``gap``. Requests in the same window
    always share a session, so sessions are built by merging consecutive windows. A late request
    updates only one window even if it merges sessions, and the number of windows is bounded by
    elapsed time rather than request volume.
    """
    # Sets deduplicate the requests in a window. Bucketing by source position bounds the set size.
    block = F.expr(f"src_pos div {_REQUESTS_PER_STATE_ROW}").alias("block")
    src_pos = F.col("src_pos")
    block_totals = (
        requests.filter("entry IS NOT NULL")
        .groupBy(
            *MANAGER_KEY, F.window("added", f"{gap.total_seconds()} seconds"), block
        )
        .agg(
            F.min("added").alias("first_added"),
            F.max("added").alias("last_added"),
            F.size(F.collect_set(src_pos)).alias("requests"),
            F.size(F.collect_set(F.when(is_accepted(), src_pos))).alias("accepted"),
        )
    )
    merge_aggs = [
        F.min("first_added").alias("first_added"),
        F.max("last_added").alias("last_added"),
        F.sum("requests").alias("requests"),
        F.sum("accepted").alias("accepted"),
    ]
    manager_window = Window.partitionBy(MANAGER_KEY).orderBy("first_added")
    return (
        upsert_stream_aggregate(
            block_totals, [*MANAGER_KEY, "window", "block"], work_dir
        )
        .groupBy(*MANAGER_KEY, "window")
        .agg(*merge_aggs)
        .withColumn(
            "after_pause",
            F.col("first_added") > F.lag("last_added").over(manager_window) + gap,
        )
        .withColumn("sitting", F.count_if("after_pause").over(manager_window))
        .groupBy(*MANAGER_KEY, "sitting")
        .agg(*merge_aggs)
        .drop("sitting")
    )


def track_signing_starts(
    requests: DataFrame, picks: DataFrame, work_dir: str, num_weeks: int = 3
) -> DataFrame:
    """Upsert each signing's starts for the new team within the first ``num_weeks`` gameweeks.

    Either side can arrive arbitrarily late, so both are appended to a log. Each micro-batch joins
    its picks to all signings so far, and its signings to earlier picks for the same gameweeks. Few
    picks ever match, and the rest are much cheaper to keep in a log than in a state store. The
    latest fetch of a pick takes precedence, so a correction can change a start's slot or retract it.
    """
    spark = requests.sparkSession
    signings = requests.filter(is_accepted() & F.isnotnull("entry")).selectExpr(
        *LEAGUE_KEY,
        "entry AS entry_id",
        f"explode(sequence(event, event + {num_weeks - 1})) AS gw",
        *_SIGNING_COLUMNS,
        "false AS is_slot",
    )
    slots = picks.selectExpr(*LINEUP_KEY, *_SLOT_COLUMNS, "true AS is_slot")
    events = signings.unionByName(slots, allowMissingColumns=True)
    event_log = KeyedTable(
        spark, f"{work_dir}/arrivals", events.schema, LINEUP_KEY, snapshot_every=None
    )
    key_cols = [*REQUESTS.key, "gw"]
    group_cols = [*key_cols, "entry_id", "element_in", "event"]
    schema = events.select(*group_cols, "fetched_at", "position").schema
    table = KeyedTable(spark, f"{work_dir}/table", schema, key_cols)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        event_log.commit(batch_df, batch_id)
        new_events = event_log.history([batch_id])
        prior_events = event_log.history(range(batch_id))
        in_signing_weeks, in_pick_weeks = (
            _weeks(new_events.filter(side))[0] for side in ("NOT is_slot", "is_slot")
        )
        matched = _join_signings_to_slots(
            new_events.union(prior_events).filter(in_pick_weeks), new_events
        )
        matched = matched.union(_join_signings_to_slots(new_events, prior_events))
        existing = table.read(before=batch_id).filter(in_signing_weeks | in_pick_weeks)
        latest_slots = (
            matched.selectExpr(*schema.names, "true AS is_new")
            .union(existing.selectExpr("*", "false"))
            .groupBy(group_cols)
            .agg(
                F.expr("max(struct(fetched_at, position)) AS slot"),
                F.expr("any(is_new) AS due"),
            )
        )
        table.commit(latest_slots.filter("due").select(*group_cols, "slot.*"), batch_id)

    process_available_batches(events, work_dir, upsert_batch)
    starts = table.read().filter(is_starter())
    return starts.drop("fetched_at").withColumnRenamed("entry_id", "entry")


def _weeks(df: DataFrame) -> tuple[Column, int]:
    """Return a predicate matching the (season, gameweek) pairs in ``df``, and its row count."""
    gws_by_season, row_count = defaultdict(list), 0
    for season, gw, count in df.groupBy("season", "gw").count().collect():
        gws_by_season[season].append(gw)
        row_count += count
    predicates = (
        (F.col("season") == season) & F.col("gw").isin(gws)
        for season, gws in gws_by_season.items()
    )
    return reduce(operator.or_, predicates, F.lit(False)), row_count


def _join_signings_to_slots(
    signing_events: DataFrame, slot_events: DataFrame
) -> DataFrame:
    """Join each signing in ``signing_events`` to that player's line-up slots in ``slot_events``.

    Slots from gameweeks with no signings are filtered out at scan time.
    """
    signings = signing_events.filter("NOT is_slot").select(
        *LINEUP_KEY, *_SIGNING_COLUMNS
    )
    in_signing_weeks, signing_count = _weeks(signings)
    signings = set_row_bound(signings, signing_count)
    slots = (
        slot_events.filter("is_slot")
        .filter(in_signing_weeks)
        .select(*LINEUP_KEY, *_SLOT_COLUMNS)
    )
    spark = signing_events.sparkSession
    strategy = "broadcast"
    if get_row_bound_or_count(signings) > min(
        broadcast_limit(spark), group_limit(spark)
    ):
        # Each task builds a hash table of only its own signings; slots are the streamed side.
        row_count = get_row_bound_or_count(signings)
        strategy = "shuffle_hash"
        signings, slots = (
            spread(side, *LINEUP_KEY, row_count=row_count) for side in (signings, slots)
        )
    lineup_signings = signings.groupBy(LINEUP_KEY).agg(
        F.collect_set(F.struct(*_SIGNING_COLUMNS)).alias("signings")
    )
    joined = slots.join(lineup_signings.hint(strategy), LINEUP_KEY).select(
        *LINEUP_KEY, *_SLOT_COLUMNS, F.inline("signings")
    )
    return joined.filter("element = element_in")
