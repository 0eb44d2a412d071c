"""What is known about the size of a DataFrame without running a job to count it.

Tables are measured while they are written. The figures stay with the DataFrame that scans them, as
upper bounds on its rows or on the rows per key. Operators that must know whether a side may be
broadcast or a group is oversized look here first, and count only what nobody has measured.
"""

from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

_row_bounds: WeakKeyDictionary[DataFrame, dict[frozenset[str], int]] = (
    WeakKeyDictionary()
)


def set_row_bound(rows: DataFrame, at_most: int, per: Sequence[str] = ()) -> DataFrame:
    """Record that ``rows`` has ``at_most`` so many rows, in all or ``per`` value of some keys."""
    _row_bounds[rows] = {**_row_bounds.get(rows, {}), frozenset(per): at_most}
    return rows


def inherit_row_bounds(rows: DataFrame, source: DataFrame) -> DataFrame:
    """Record that each of ``rows`` stems from a different row of ``source``, with the same keys."""
    _row_bounds[rows] = _row_bounds.get(source, {})
    return rows


def get_row_bound(rows: DataFrame, per: Sequence[str] = ()) -> int | None:
    """The most rows that there can be, in all or ``per`` value of some keys; None if unknown."""
    applicable = (
        most for keys, most in _row_bounds.get(rows, {}).items() if keys <= set(per)
    )
    return min(applicable, default=None)


def get_row_bound_or_count(rows: DataFrame) -> int:
    """The known bound on the rows. Without one they are counted, but only once."""
    if get_row_bound(rows) is None:
        set_row_bound(rows, rows.count())
    return get_row_bound(rows)
