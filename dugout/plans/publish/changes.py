"""Change detection for a refresh: which leagues are rebuilt and which records are added or removed."""

from dataclasses import replace
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.concurrency import run_concurrently
from dugout.operators.folding import CompactRows
from dugout.operators.skew import spread
from dugout.plans.publish.inputs import (
    action,
    documents_of,
    league_digests,
    parse_edition,
)
from dugout.plans.publish.tables import (
    PUBLISHED_TABLES,
    TableBuilder,
    Options,
    PublishedTable,
)
from dugout.rules import LEAGUE_KEY
from dugout.sources.fetches import (
    get_latest_fetches,
    split_latest_and_rejected,
    filter_valid_fetches,
)
from dugout.storage import materialize
from dugout.versioned import replace_table

_COUNT_COLUMNS = ["old_rows", "new_rows", "added", "removed"]


def plan_refresh_since(
    fetches: DataFrame, moment: datetime | Column, options: Options = Options()
) -> DataFrame:
    """Return the planned refresh action for each league of a site last refreshed at ``moment``.

    Only digests are compared and no lists are parsed, so each season is assumed to have score
    lines.
    """

    def compute_digests(snapshot_fetches: DataFrame) -> DataFrame:
        return league_digests(*split_latest_and_rejected(snapshot_fetches), options)

    earlier_fetches = fetches.filter(F.col("fetched_at") < moment)
    digest_tasks = (partial(compute_digests, df) for df in (earlier_fetches, fetches))
    old, new = run_concurrently(fetches.sparkSession, *digest_tasks)
    joined = new.join(
        old.selectExpr(*LEAGUE_KEY, "digest AS old_digest"), LEAGUE_KEY, "left"
    )
    planned_action = action(
        F.isnotnull("old_digest"), F.col("digest") == F.col("old_digest")
    )
    return joined.select(*LEAGUE_KEY, planned_action)


def compute_changes_since(
    fetches: DataFrame,
    moment: datetime | Column,
    out_dir: str,
    options: Options = Options(),
) -> DataFrame:
    """Diff the tables built from all ``fetches`` against those from fetches before ``moment``.

    Returns counts per league and table, and writes the changed records to
    ``<out_dir>/changes/<table>`` with ``change`` set to 'added' or 'removed'. Records are compared
    on all columns and duplicates are matched one to one, so an update is one removal and one
    addition. Published files are not modified.
    """
    spark = fetches.sparkSession
    valid_fetches = materialize(filter_valid_fetches(fetches), "feed")

    def build_snapshot(snapshot_fetches: DataFrame) -> tuple[TableBuilder, DataFrame]:
        documents = materialize(get_latest_fetches(snapshot_fetches), "feed")
        leagues = league_digests(documents, documents.limit(0), options)
        complete_leagues = materialize(leagues.filter("digest IS NOT NULL"))
        builder, scored_seasons = parse_edition(
            documents_of(documents, complete_leagues), options
        )
        return builder, complete_leagues.filter(F.col("season").isin(scored_seasons))

    snapshot_tasks = (
        partial(build_snapshot, df)
        for df in (valid_fetches.filter(F.col("fetched_at") < moment), valid_fetches)
    )
    (old, old_leagues), (new, new_leagues) = run_concurrently(spark, *snapshot_tasks)
    diff_tasks = (
        partial(_diff_table, spark, table, old, new, out_dir)
        for table in PUBLISHED_TABLES
    )
    counts = reduce(DataFrame.unionByName, run_concurrently(spark, *diff_tasks))
    leagues = old_leagues.selectExpr(*LEAGUE_KEY, "true AS before").union(
        new_leagues.selectExpr(*LEAGUE_KEY, "false")
    )
    return (
        leagues.groupBy(LEAGUE_KEY)
        .agg(F.bool_or("before").alias("was_published"))
        .withColumn(
            "output", F.explode(F.lit([table.name for table in PUBLISHED_TABLES]))
        )
        .join(counts, [*LEAGUE_KEY, "output"], "left")
        .fillna(0, _COUNT_COLUMNS)
    )


def _copartition_snapshots(
    table: PublishedTable, *snapshots: CompactRows
) -> list[DataFrame]:
    """Co-partition the snapshots so identical records can be counted without another shuffle.

    Only the compact rows are shuffled. They expand into the much larger records after the shuffle.
    """
    partition_keys = [*LEAGUE_KEY, F.expr(table.divided_by)]
    total_weight = sum(snapshot.total_weight or 0 for snapshot in snapshots)
    repartitioned = (
        replace(
            snapshot,
            compact=spread(snapshot.compact, *partition_keys, row_count=total_weight),
        )
        for snapshot in snapshots
    )
    return [snapshot.rows.drop(*table.hidden) for snapshot in repartitioned]


def _diff_table(
    spark: SparkSession,
    table: PublishedTable,
    old: TableBuilder,
    new: TableBuilder,
    out_dir: str,
) -> DataFrame:
    build_tasks = (partial(table.build, builder) for builder in (old, new))
    before, after = _copartition_snapshots(
        table, *run_concurrently(spark, *build_tasks)
    )
    combined = before.selectExpr("*", "false AS _is_new").union(
        after.selectExpr("*", "true")
    )
    record_counts = materialize(
        combined.groupBy(after.columns)
        .agg(
            F.expr("count_if(NOT _is_new) AS old_rows"),
            F.expr("count_if(_is_new) AS new_rows"),
        )
        .withColumn("added", F.expr("greatest(new_rows - old_rows, 0)"))
        .withColumn("removed", F.expr("greatest(old_rows - new_rows, 0)"))
    )
    change_expr = (
        "explode(array_repeat(if(added > 0, 'added', 'removed'), int(added + removed)))"
    )
    changed_records = record_counts.select(
        F.expr(change_expr).alias("change"), *after.columns
    )
    replace_table(changed_records, f"{out_dir}/changes/{table.name}")
    sums = (F.sum(column).alias(column) for column in _COUNT_COLUMNS)
    return record_counts.groupBy(LEAGUE_KEY).agg(
        F.lit(table.name).alias("output"), *sums
    )
