"""Load the flat tables from responses in the landing zone."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.concurrency import run_concurrently
from dugout.operators.columns import require_rows
from dugout.sources import feeds, tables
from dugout.sources.feeds import Feed
from dugout.sources.fetches import split_latest_and_rejected
from dugout.sources.tables import Table
from dugout.storage import materialize
from dugout.versioned import replace_table


@dataclass(frozen=True)
class Loader:
    """Parses and writes one flat table from the latest valid documents of its feeds."""

    table: Table
    feeds: tuple[Feed, ...]
    parse: Callable[[DataFrame], DataFrame]
    may_be_empty: bool = True

    @property
    def payloads(self) -> Table:
        return self.feeds[0].table

    def relevant(self, fetches: DataFrame) -> DataFrame:
        return fetches.filter(F.col("feed").isin([feed.name for feed in self.feeds]))

    def load(self, fetches: DataFrame, out_dir: str) -> DataFrame:
        """Overwrite the table in ``out_dir``, and quarantine rejected fetches with their reasons.

        Raises ValueError and keeps the existing table if the result is empty and ``may_be_empty``
        is false.
        """
        documents, rejected = split_latest_and_rejected(self.relevant(fetches))

        def write_table() -> DataFrame:
            parsed = self.parse(documents)
            if not self.may_be_empty:
                parsed = require_rows(
                    materialize(parsed), self.table.name.replace("_", " ")
                )
            return replace_table(parsed, self.table.path(out_dir))

        def write_quarantine() -> DataFrame:
            return replace_table(rejected, f"{out_dir}/quarantine/{self.table.name}")

        return run_concurrently(fetches.sparkSession, write_table, write_quarantine)[0]


def _with_fetched_at(
    parse: Callable[..., DataFrame],
) -> Callable[[DataFrame], DataFrame]:
    """Wrap a parser to include ``fetched_at``, which later merges use to identify newer rows."""
    return lambda documents: parse(documents, "fetched_at")


LOADERS = {
    loader.table: loader
    for loader in (
        Loader(tables.ENTRIES, (feeds.DETAILS,), feeds.entries),
        Loader(tables.MATCHES, (feeds.DETAILS,), _with_fetched_at(feeds.matches)),
        Loader(tables.PICKS, (feeds.LINEUPS,), _with_fetched_at(feeds.picks)),
        Loader(tables.CHOICES, (feeds.CHOICES,), feeds.choices),
        Loader(
            tables.REQUESTS, (feeds.TRANSACTIONS,), _with_fetched_at(feeds.requests)
        ),
        Loader(tables.PLAYERS, (feeds.CATALOGUE,), feeds.players),
        Loader(tables.CLUBS, (feeds.CATALOGUE,), feeds.clubs),
        Loader(
            tables.SCORE_LINES, (feeds.LIVE,), feeds.score_lines, may_be_empty=False
        ),
        Loader(tables.CLASSIC_PLAYERS, (feeds.CLASSIC,), feeds.classic_players),
        Loader(
            tables.PRICE_HISTORY, (feeds.HISTORY, feeds.CLASSIC), feeds.price_history
        ),
    )
}
