"""Tables that are stored and shuffled in a compact form and expanded only when used."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout.operators.lookups import with_join_hint
from dugout.operators.skew import GroupSizes, Transform, row_weight
from dugout.storage import measure


@dataclass(frozen=True)
class CompactRows:
    """A compact DataFrame and the transform that expands it.

    ``unfold`` expands any subset of ``compact`` into about ``size`` rows per input row. Expanded
    rows also have the columns named in ``fragments``, which hold consecutive fields already
    serialized in the output file format; see ``dugout.sinks.formats``.
    """

    compact: DataFrame
    unfold: Transform = lambda df: df
    size: str = "1"
    fragments: Mapping[str, Sequence[str]] = field(default_factory=dict)
    total_weight: int | None = None

    @property
    def rows(self) -> DataFrame:
        return self.unfold(self.compact).drop(*self.fragments)

    def stored(self) -> Self:
        """Return a copy with ``compact`` materialized, computing ``total_weight`` as it runs."""
        compact_df, (total_weight,) = measure(self.compact, F.sum(self._weight()))
        return replace(
            self, compact=compact_df, total_weight=math.ceil(total_weight or 0)
        )

    def within(self, keys_df: DataFrame) -> Self:
        """Return a copy filtered to the rows whose keys appear in ``keys_df``."""
        matched_df = self.group_sizes(keys_df.columns).join(
            self.compact, with_join_hint(keys_df), "left_semi"
        )
        return replace(self, compact=matched_df.select(self.compact.columns))

    def group_sizes(self, keys: Sequence[str]) -> GroupSizes:
        """Return group sizes that flag groups with too many expanded rows or text bytes per task."""
        weights_df = self.compact.select(*keys, self._weight().alias("weight"))
        return GroupSizes(weights_df, keys, "weight", at_most=self.total_weight)

    def _weight(self) -> Column:
        return F.expr(self.size) * row_weight(self.compact)
