"""Incremental refresh that reads response bodies only for leagues with new data.

A regular refresh validates, shuffles and hashes every body, even though most leagues are unchanged.
This one first scans the fetch ids and timestamps, a small part of a Parquet log. The site stores a
fingerprint per league, covering its fetches, its season's documents, the options and the resulting
files. Leagues with an unchanged fingerprint are skipped without reading their bodies.

This assumes the log never changes a fetch's body without assigning a new id or timestamp.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dugout.operators.lookups import with_join_hint
from dugout.plans.publish.inputs import FILE_REVISION, documents_of
from dugout.plans.publish.refresh import read_report, refresh_site
from dugout.plans.publish.tables import Options
from dugout.rules import LEAGUE_KEY
from dugout.sinks.keyed_table import KeyedTable
from dugout.sinks.site import Site
from dugout.sizes import get_row_bound_or_count, inherit_row_bounds
from dugout.sources.fetches import (
    DOCUMENT_KEY,
    VERSION_COLUMNS,
    get_latest_valid_fetches,
)
from dugout.storage import materialize

Publisher = Callable[[DataFrame, str, Options], DataFrame]

_FINGERPRINT_SCHEMA = "season int, league_id bigint, inputs bigint, files bigint"

# Maximum number of league ids pushed down to the scan so it can skip other leagues' row groups.
_MAX_LEAGUES_IN_FILTER = 1000


def refresh_changed_leagues(
    fetches: DataFrame,
    out_dir: str,
    options: Options = Options(),
    publish: Publisher = refresh_site,
) -> DataFrame:
    """Run ``publish`` only for leagues whose fingerprints changed, and report on all leagues.

    The files and report match what ``publish`` (``refresh_site`` or ``sync_site``) would produce
    from all fetches. Fingerprints are committed last, so the next run retries interrupted work.
    """
    spark = fetches.sparkSession
    site = Site(fetches.sparkSession, out_dir)
    schema = StructType.fromDDL(_FINGERPRINT_SCHEMA)
    state_table = KeyedTable(
        spark, f"{out_dir}/marks/{publish.__name__}", schema, LEAGUE_KEY
    )
    fingerprints = materialize(
        _with_file_fingerprints(compute_input_fingerprints(fetches, options), site)
    )
    changed = materialize(
        fingerprints.join(state_table.read(), schema.names, "left_anti")
    )

    report = publish(
        _filter_fetches_by_league(
            fetches, inherit_row_bounds(changed.select(LEAGUE_KEY), changed)
        ),
        out_dir,
        options,
    )
    if get_row_bound_or_count(changed):
        state_table.commit(_with_file_fingerprints(changed.drop("files"), site))

    unchanged = fingerprints.join(changed, LEAGUE_KEY, "left_anti")
    previous_report = read_report(spark, out_dir).join(
        unchanged, LEAGUE_KEY, "left_semi"
    )
    action = "if(status = 'failed', 'failed', 'kept') AS action"
    return report.unionByName(previous_report.selectExpr("*", action))


def compute_input_fingerprints(fetches: DataFrame, options: Options) -> DataFrame:
    """Compute an ``inputs`` fingerprint for each fetched league without reading league bodies.

    Season documents are hashed by content, so refetching them unchanged invalidates no league.
    """
    league_fetches = fetches.filter("league_id IS NOT NULL")
    league_hashes = league_fetches.groupBy(LEAGUE_KEY).agg(
        _fingerprint(*DOCUMENT_KEY, *VERSION_COLUMNS).alias("own")
    )
    season_documents = get_latest_valid_fetches(fetches.filter("league_id IS NULL"))
    season_hashes = materialize(
        season_documents.groupBy("season").agg(
            _fingerprint(*DOCUMENT_KEY, "body").alias("shared")
        )
    )
    input_hash = F.xxhash64("own", "shared", F.lit(repr((FILE_REVISION, options))))
    return league_hashes.join(with_join_hint(season_hashes), "season", "left").select(
        *LEAGUE_KEY, input_hash.alias("inputs")
    )


def _with_file_fingerprints(leagues: DataFrame, site: Site) -> DataFrame:
    """Add a fingerprint of each league's current ``files`` to detect other writes or repairs."""
    file_hash = _fingerprint(site.relative("path"), "built_from").alias("own")
    file_hashes = site.files().groupBy(LEAGUE_KEY).agg(file_hash)
    # Safe to broadcast: one row per season.
    season_hashes = F.broadcast(
        file_hashes.filter("league_id IS NULL").selectExpr("season", "own AS shared")
    )
    joined = leagues.join(file_hashes, LEAGUE_KEY, "left").join(
        season_hashes, "season", "left"
    )
    return joined.select(*leagues.columns, F.xxhash64("own", "shared").alias("files"))


def _filter_fetches_by_league(fetches: DataFrame, leagues: DataFrame) -> DataFrame:
    if get_row_bound_or_count(leagues) <= _MAX_LEAGUES_IN_FILTER:
        league_filter = F.col("league_id").isin(
            [league.league_id for league in leagues.collect()]
        )
        fetches = fetches.filter(F.isnull("league_id") | league_filter)
    return documents_of(fetches, leagues)


def _fingerprint(*columns: str | Column) -> Column:
    """Aggregate row hashes with a sum, so duplicates do not cancel out as they would with XOR."""
    return F.sum(F.xxhash64(*columns).cast("decimal(28, 0)"))
