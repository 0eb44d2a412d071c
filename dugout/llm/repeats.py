"""Isolate rows with duplicate ids, which would skew any shuffle by id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.operators.lookups import with_join_hint
from dugout.storage import materialize


def split_skewed_ids(
    docs: DataFrame, max_rows: int = 1
) -> tuple[DataFrame, DataFrame | None]:
    """Return rows whose ``doc_id`` occurs at most ``max_rows`` times, and the rest (None if empty).

    Nulls count as a single id. The check reads only ``doc_id``, so it is cheap without skew.
    """
    counts = docs.groupBy(F.col("doc_id").alias("repeated")).count()
    skewed_ids = counts.filter(F.col("count") > max_rows).select("repeated")
    if skewed_ids.isEmpty():
        return docs, None
    ids = with_join_hint(materialize(skewed_ids))
    join_condition = docs["doc_id"].eqNullSafe(ids["repeated"])
    return docs.join(ids, join_condition, "left_anti"), docs.join(
        ids, join_condition, "left_semi"
    )
