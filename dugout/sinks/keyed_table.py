"""A Parquet table that supports upserts without rewriting existing data."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dugout.operators.columns import empty_dataframe
from dugout.operators.skew import GroupSizes
from dugout.rules import LEAGUE_KEY
from dugout.sizes import get_row_bound_or_count
from dugout.storage import (
    claim_next_number,
    glob_paths,
    materialize,
    write_with_success_marker,
)

COMMIT = "commit"
_SNAPSHOT = "snapshot"
_BUCKET = "league_bucket"
# Leagues with adjacent ids share a bucket, so a small table has few buckets and a large one 1024.
_LEAGUE_BUCKET_EXPR = "int(pmod(league_id DIV 1024, 1024))"


def league_partition_aggs() -> list[Column]:
    """Return aggregate expressions that collect the distinct seasons and league buckets."""
    return [F.collect_set("season"), F.collect_set(F.expr(_LEAGUE_BUCKET_EXPR))]


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table where each commit replaces all earlier rows for the keys it contains.

    A commit is a numbered directory holding only the changes, and becomes visible once Spark writes
    its success marker. An update's cost therefore depends only on its own rows, an interrupted
    write leaves the table unchanged, and retrying a commit is idempotent. A full snapshot is
    written every ``snapshot_every`` commits to keep reads fast; older directories can then be
    expired. A log that is read only through ``history`` needs no snapshots.

    Concurrent writers are supported. Each claims a commit id by atomically creating a file, so no
    two write to the same directory. If they commit the same key, the last to finish wins.

    With ``by_league``, files are partitioned by season and league bucket to allow partition
    pruning. Set ``large_keys`` if the data may be heavily skewed by key.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    partition_by: Sequence[str] = ()
    snapshot_every: int | None = 20
    by_league: bool = False
    large_keys: bool = False

    def commit(self, df: DataFrame, commit_id: int | None = None) -> int:
        """Write ``df`` as the next available commit and return its id.

        A stream, which is its table's only writer, passes its batch id as ``commit_id`` instead.
        """
        df = df.select(self.schema.names)
        is_claimed = commit_id is None
        commit_id = self._claim() if is_claimed else commit_id
        self._write(df, COMMIT, commit_id)
        # If a later commit finished first, a snapshot may omit this one, so retry with a new id.
        while is_claimed and self.commits()[-1] > commit_id:
            df = self.history([commit_id])
            commit_id = self._claim()
            self._write(df, COMMIT, commit_id)
        is_snapshot_due = (
            self.snapshot_every and commit_id and commit_id % self.snapshot_every == 0
        )
        if is_snapshot_due and commit_id not in self._finished(_SNAPSHOT):
            self._write(
                self.read_with_commits(before=commit_id + 1), _SNAPSHOT, commit_id
            )
        return commit_id

    def commit_changes(self, df: DataFrame) -> None:
        """Like ``commit``, but skip keys whose rows are unchanged."""
        if not self.exists():
            self.commit(df)
            return
        key_col = F.struct(*self.key).alias("_key")
        row_col = F.struct(*self.schema.names)
        combined_df = df.select(
            key_col, row_col.alias("row"), F.lit(1).alias("change")
        ).union(self.read().select(key_col, row_col, F.lit(-1)))
        changed_keys_df = materialize(
            combined_df.groupBy("_key", F.md5(F.to_json("row")))
            .agg(F.sum("change").alias("balance"), F.max("change").alias("side"))
            .groupBy("_key")
            .agg(F.expr("bool_or(balance != 0) AND max(side) > 0 AS is_changed"))
            .filter("is_changed")
        )
        if get_row_bound_or_count(changed_keys_df):
            keyed_df = df.select(key_col, *self.schema.names)
            self.commit(
                GroupSizes(keyed_df, ["_key"]).join(
                    keyed_df, changed_keys_df, "left_semi"
                )
            )

    def commits(self) -> list[int]:
        """Return the ids of completed, unexpired commits in ascending order."""
        return self._finished(COMMIT)

    def history(self, commit_ids: Sequence[int] | None = None) -> DataFrame:
        """Return the rows of the given commits (all by default), including superseded rows."""
        commit_ids = self.commits() if commit_ids is None else commit_ids
        if not commit_ids:
            return empty_dataframe(self.spark, self.schema)
        return self._scan(COMMIT, commit_ids, "true").drop(COMMIT)

    def exists(self) -> bool:
        """Return whether anything has been committed."""
        return bool(self._finished("*"))

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state just prior to commit ``before``."""
        return self.read_with_commits(before).drop(COMMIT)

    def read_around(self, df: DataFrame, before: int | None = None) -> DataFrame:
        """Like ``read``, but scan only the seasons and buckets containing the leagues in ``df``."""
        return self.read_partitions(
            *df.select(LEAGUE_KEY).agg(*league_partition_aggs()).first(), before
        )

    def read_partitions(
        self, seasons: Sequence[int], buckets: Sequence[int], before: int | None = None
    ) -> DataFrame:
        """Like ``read``, but scan only the seasons and buckets from ``league_partition_aggs``."""
        partition_filter = F.col("season").isin(seasons) & F.col(_BUCKET).isin(buckets)
        return self.read_with_commits(before, partition_filter).drop(COMMIT)

    def read_with_commits(
        self, before: int | None = None, partition_filter: Column | str = "true"
    ) -> DataFrame:
        """Like ``read``, but include the id of the commit that wrote each row."""
        commit_ids = self._finished(COMMIT, before)
        snapshot_ids = self._finished(_SNAPSHOT, before)
        if not commit_ids and not snapshot_ids:
            return empty_dataframe(self.spark, self.schema).withColumn(COMMIT, F.lit(0))
        kind, base_id = (
            (_SNAPSHOT, snapshot_ids[-1]) if snapshot_ids else (COMMIT, commit_ids[0])
        )
        base_df = self._scan(kind, [base_id], partition_filter)
        later_ids = [commit_id for commit_id in commit_ids if commit_id > base_id]
        if not later_ids:
            return base_df
        # Aggregate only the keys in later commits; the base is just joined against them.
        updates_df = self._scan(COMMIT, later_ids, partition_filter)
        key_col = F.struct(*self.key).alias("_key")
        latest_df = updates_df.groupBy(*self.key).agg(F.max(COMMIT).alias("_newest"))
        df = base_df.unionByName(updates_df).select("*", key_col)
        latest_df = latest_df.select(key_col, "_newest")
        if self.large_keys:
            df = GroupSizes(df, ["_key"]).join(df, latest_df, "left")
        else:
            df = df.join(latest_df, "_key", "left")
        return df.filter(f"_newest IS NULL OR _newest = `{COMMIT}`").drop(
            "_key", "_newest"
        )

    def _claim(self) -> int:
        min_id = max(self._finished("*"), default=-1) + 1
        return claim_next_number(self.spark, f"{self.path}/_claims", min_id)

    def _finished(self, kind: str, before: int | None = None) -> list[int]:
        return sorted(
            commit_id
            for commit_id in self._folders(kind)
            if before is None or commit_id < before
        )

    def _folders(self, kind: str) -> dict[int, str]:
        """Map each commit id to the directory of its latest successful write attempt."""
        markers = glob_paths(self.spark, f"{self.path}/{kind}=*/_SUCCESS")
        paths = sorted(
            (marker.removesuffix("/_SUCCESS") for marker in markers), key=len
        )
        return {int(path.rpartition("=")[2]): path for path in paths}

    def _new_folder(self, kind: str, commit_id: int) -> str:
        """Return an unused path. Each retry adds a leading zero, so Spark parses the same id."""
        candidate_paths = (
            f"{self.path}/{kind}={'0' * attempt}{commit_id}" for attempt in count()
        )
        return next(
            path for path in candidate_paths if not glob_paths(self.spark, path)
        )

    def _scan(
        self, kind: str, commit_ids: Sequence[int], partition_filter: Column | str
    ) -> DataFrame:
        paths_by_id = self._folders(kind)
        paths = (paths_by_id[commit_id] for commit_id in commit_ids)
        schema = (
            StructType(list(self.schema)).add(COMMIT, "integer").add(_BUCKET, "integer")
        )
        stored_df = (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )
        return stored_df.filter(partition_filter).select(*self.schema.names, COMMIT)

    def _write(self, df: DataFrame, kind: str, commit_id: int) -> None:
        partition_by = (
            ["season", _BUCKET] if self.by_league else list(self.partition_by)
        )
        if self.by_league:
            df = df.withColumn(_BUCKET, F.expr(_LEAGUE_BUCKET_EXPR))
        if partition_by:
            # Unlike a plain repartition on these columns, rebalancing splits skewed partitions.
            df = df.hint("rebalance", *partition_by)
        write_with_success_marker(df, self._new_folder(kind, commit_id), partition_by)
