"""Deduplicate lines repeated across many documents, using only DataFrame functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout.llm.columns import lower_ascii, null_to_empty
from dugout.llm.id_filter import split_by_ids
from dugout.llm.line_index import LineIndex
from dugout.llm.repeats import split_skewed_ids
from dugout.operators.skew import GroupSizes, num_shuffle_partitions
from dugout.storage import materialize, new_temp_table_path

MIN_CHARS = 40
MIN_DOCS = 5

_COPIES_PER_TASK = 1000
_WHITESPACE = " \t\n\x0b\x0c\r"


def dedup_lines(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    min_docs: int = MIN_DOCS,
    batches: int = 4,
) -> DataFrame:
    """Remove lines found in at least ``min_docs`` documents from all but the largest ``doc_id``.

    Texts are split on line feeds. Lines are compared after trimming ASCII whitespace and lowercasing
    A-Z, and only if at least ``min_chars`` code points remain. The corpus is added to a new index in
    ``batches`` descending id ranges; the batch count does not affect the result. For incremental
    processing, use ``hash_lines``, ``LineIndex`` and ``strip_lines`` directly.

    See ``strip_lines`` for the output. Rows with the same id count as one document. Texts and lines
    are never truncated for comparison, and empty input returns no rows.
    """
    spark = docs.sparkSession
    lines = materialize(hash_lines(docs, min_chars))
    index = LineIndex(spark, new_temp_table_path(spark))
    for batch_id, in_batch in enumerate(_descending_id_ranges(lines, batches)):
        index.add(lines.filter(in_batch), batch_id)
    return strip_lines(docs, lines, index, min_docs)


def hash_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Return doc_id, text_hash, position and line_hash for each line of at least ``min_chars``."""
    keyed_docs = docs.filter("doc_id IS NOT NULL").select(*_row_key(), "text")
    lines = keyed_docs.select("doc_id", "text_hash", F.posexplode(_split_lines("text")))
    trimmed_line = F.btrim("col", F.lit(_WHITESPACE))
    lines = lines.select(
        "doc_id", "text_hash", F.col("pos").alias("position"), trimmed_line.alias("key")
    )
    eligible_lines = lines.filter(F.length("key") >= min_chars)
    return eligible_lines.withColumn(
        "line_hash", F.unhex(F.md5(lower_ascii("key")))
    ).drop("key")


def strip_lines(
    docs: DataFrame, lines: DataFrame, index: LineIndex, min_docs: int = MIN_DOCS
) -> DataFrame:
    """Remove from ``docs`` the hashed ``lines`` that are common and owned by another document.

    Returns one row per input row: ``doc`` (a struct of all input columns, with deduplicated text),
    ``n_lines`` (the original line count) and ``n_dropped``. Null or empty text counts as one empty
    line and is left unchanged. Rows with a null id also keep their text. If every line is dropped,
    the text becomes an empty string.
    """
    # The smaller side of both joins grows with the corpus, so always shuffle rather than broadcast.
    common_lines = materialize(index.entries().filter(F.col("n_docs") >= min_docs))
    group_sizes = GroupSizes(common_lines, ["line_hash"], "n_docs")
    duplicate_lines = group_sizes.join(
        lines, common_lines.drop("n_docs").hint("shuffle_hash")
    ).filter("doc_id != owner")
    drop_positions = duplicate_lines.groupBy("doc_id", "text_hash").agg(
        F.collect_set("position").alias("dropped")
    )

    df = docs.select(*_row_key(), F.struct("*").alias("doc"))
    drop_positions = materialize(drop_positions)
    non_skewed, skewed = split_skewed_ids(df, max_rows=_COPIES_PER_TASK)
    candidates, unmatched = split_by_ids(non_skewed, drop_positions)
    drop_positions = drop_positions.hint("shuffle_hash")
    df = candidates.join(drop_positions, ["doc_id", "text_hash"], "left")
    df = df.unionByName(unmatched, allowMissingColumns=True)
    if skewed is not None:
        df = df.unionByName(_salted_join(skewed, drop_positions))
    df = df.select("doc", "dropped", _split_lines("doc.text").alias("lines"))
    keep_positions = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    deduped_text = F.array_join(
        F.transform(keep_positions, lambda pos: F.col("lines")[pos]), "\n"
    )
    text = F.when(F.col("dropped").isNull(), F.col("doc.text")).otherwise(deduped_text)
    return df.select(
        F.col("doc").withField("text", text).alias("doc"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def _salted_join(df: DataFrame, drop_positions: DataFrame) -> DataFrame:
    """Left join with a random salt to spread skewed keys. It is materialized so retries reuse it."""
    join_keys = ["doc_id", "text_hash"]
    num_salts = num_shuffle_partitions(df.sparkSession)
    matched_positions = drop_positions.join(
        df.select(join_keys).distinct(), join_keys, "left_semi"
    )
    replicated = matched_positions.withColumn(
        "share", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    salted = materialize(
        df.withColumn("share", F.floor(F.rand() * num_salts).cast("int"))
    )
    return salted.join(replicated, [*join_keys, "share"], "left").drop("share")


def _split_lines(text_col: str) -> Column:
    return F.split(null_to_empty(text_col), "\n")


def _row_key() -> list[Column]:
    """Return a composite key that distinguishes rows with the same id but different text."""
    return [F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash")]


def _descending_id_ranges(lines: DataFrame, num_ranges: int) -> list[Column]:
    """Return filters that split lines into about ``num_ranges`` balanced id ranges, highest first."""
    quantiles = [i / num_ranges for i in range(num_ranges)]
    min_id, boundaries = lines.agg(
        F.min("doc_id"), F.percentile_approx("doc_id", quantiles)
    ).first()
    if min_id is None:
        return []
    starts = sorted({min_id, *boundaries[1:]}, reverse=True)
    upper_filters = [F.lit(True), *(F.col("doc_id") < start for start in starts)]
    return [
        (F.col("doc_id") >= start) & upper_filter
        for start, upper_filter in zip(starts, upper_filters)
    ]
