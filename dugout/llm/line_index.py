"""An incremental index of line hashes, stored as levels of sorted runs like an LSM tree.

A run is a Parquet table, bucketed and sorted by hash, so Spark can sort-merge join a new batch
without shuffling the run. Each batch adds a run at level 0. When a level reaches ``fanout`` runs,
they are compacted into one at the next level, so a batch joins only a logarithmic number of runs.
"""

import re
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import astuple, dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.operators.skew import num_shuffle_partitions
from dugout.storage import glob_paths, qualify_path

_COLUMNS = "line_hash binary, owner long, n_docs long"
_RUN_NAME = re.compile(
    r"/batches-(\d+)-(\d+)-level-(\d+)-buckets-(\d+)-(\d+)/_SUCCESS$"
)


@dataclass(frozen=True)
class Run:
    """A sorted run of the entries added by batches ``first`` through ``last``.

    Each write attempt uses its own directory, so nothing is ever overwritten.
    """

    first: int
    last: int
    level: int
    buckets: int
    attempt: int = field(default_factory=time.time_ns, compare=False)

    @property
    def name(self) -> str:
        return "batches-{}-{}-level-{}-buckets-{}-{}".format(*astuple(self))


class LineIndex:
    """Tracks the owning document and the document count of every line seen so far.

    All state lives in ``folder``, so another application can resume from it; only one writer is
    allowed at a time. A run becomes live once complete and obsolete once a compacted run covers it,
    so an interruption never loses or duplicates data. ``buckets`` defaults to the session's shuffle
    partition count and is fixed by the first batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        fanout: int = 3,
        buckets: int | None = None,
    ):
        if fanout < 2:
            raise ValueError("fanout must be at least 2")
        self.spark = spark
        self.folder = folder
        self.fanout = fanout
        existing_runs = self.runs()
        self.buckets = (
            existing_runs[0].buckets
            if existing_runs
            else buckets or num_shuffle_partitions(spark)
        )

    def runs(self) -> list[Run]:
        """Return the live runs, oldest first. Any other runs in the folder are obsolete."""
        success_markers = glob_paths(self.spark, f"{self.folder}/batches-*/_SUCCESS")
        completed_runs = [
            Run(*map(int, _RUN_NAME.search(path).groups())) for path in success_markers
        ]
        live_runs: list[Run] = []
        for run in sorted(completed_runs, key=lambda run: (run.first, -run.last)):
            if not live_runs or run.first > live_runs[-1].last:
                live_runs.append(run)
        return live_runs

    def add(self, lines: DataFrame, batch_id: int) -> None:
        """Add the ``line_hash`` and ``doc_id`` rows of documents that are not yet indexed.

        A new line is owned by the largest ``doc_id`` containing it in the batch; an existing line
        only has its count updated. Batch ids must increase. A batch that was already added is
        skipped, which makes this method idempotent and safe for a stream's ``foreachBatch``.
        """
        runs = self.runs()
        if runs and batch_id <= runs[-1].last:
            return
        line_stats = lines.groupBy("line_hash").agg(
            F.max("doc_id").alias("owner"), F.count_distinct("doc_id").alias("n_docs")
        )
        new_lines = line_stats
        for run in runs:
            new_lines = new_lines.join(
                self._read(run).hint("merge"), "line_hash", "left_anti"
            )
        entries = new_lines.drop("n_docs").join(
            line_stats.drop("owner"), "line_hash", "right"
        )
        self._write(entries, Run(batch_id, batch_id, 0, self.buckets))
        self._compact()

    def entries(self) -> DataFrame:
        """Return one row per line: ``line_hash``, ``owner`` and ``n_docs``."""
        runs = [self._read(run) for run in self.runs()]
        empty_df = self.spark.range(0).selectExpr(
            "X'' AS line_hash", "id AS owner", "id AS n_docs"
        )
        return _merge_runs(runs or [empty_df])

    def _compact(self) -> None:
        while True:
            latest_runs = self.runs()[-self.fanout :]
            if (
                len(latest_runs) < self.fanout
                or latest_runs[0].level != latest_runs[-1].level
            ):
                return
            target = Run(
                latest_runs[0].first,
                latest_runs[-1].last,
                latest_runs[0].level + 1,
                self.buckets,
            )
            self._write(_merge_runs([self._read(run) for run in latest_runs]), target)

    def _location(self, run: Run) -> str:
        return f"{qualify_path(self.spark, self.folder)}/{run.name}"

    def _write(self, entries: DataFrame, run: Run) -> None:
        writer = entries.repartition(run.buckets, "line_hash").write
        writer = writer.bucketBy(run.buckets, "line_hash").sortBy("line_hash")
        with self._table_name() as table:
            writer.saveAsTable(table, format="parquet", path=self._location(run))

    def _read(self, run: Run) -> DataFrame:
        location = self._location(run).replace("\\", "\\\\").replace("'", "\\'")
        with self._table_name() as table:
            self.spark.sql(
                f"CREATE TABLE {table} ({_COLUMNS}) USING parquet CLUSTERED BY (line_hash)"
                f" SORTED BY (line_hash) INTO {run.buckets} BUCKETS LOCATION '{location}'"
            )
            return self.spark.table(table)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a name for a temporary external table, as Spark tracks bucketing only in its catalog."""
        table = f"line_run_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")


def _merge_runs(runs: list[DataFrame]) -> DataFrame:
    """Merge runs, joining the oldest and largest last. Only a line's first batch sets its owner.

    A union is unsafe here: Spark 4.1 wrongly treats a union of bucketed scans as still bucketed.
    """

    def merge(newer: DataFrame, older: DataFrame) -> DataFrame:
        joined = newer.alias("newer").join(
            older.hint("merge").alias("older"), "line_hash", "full"
        )
        return joined.selectExpr(
            "line_hash",
            "coalesce(older.owner, newer.owner) AS owner",
            "zeroifnull(older.n_docs) + zeroifnull(newer.n_docs) AS n_docs",
        )

    return reduce(merge, reversed(runs))
