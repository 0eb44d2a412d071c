"""Conversation formatting for training, validated by round-trip parsing."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.llm.batches import map_to_rows, slice_batches, iter_rows
from dugout.llm.chat_grammar import ChatTemplate, Turn
from dugout.llm.columns import null_to_empty
from dugout.operators.skew import GroupSizes, partition_by_range, spread

# A turn counts as one extra row towards the group size limit per this many bytes of text.
_BYTES_PER_ROW = 64
_SEGMENT_SCHEMA = """conv_id long, segment long, n_turns long, text string,
    loss_spans array<struct<start: long, end: long>>, n_escaped long"""


def format_chats(
    turns_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render rows of (conv_id, turn, role, text) as one ``text`` per conversation.

    ``loss_spans`` holds the offsets of the assistant messages, and ``n_escaped`` counts the turns
    that needed escaping. Conversations above the session's group size limit are split across tasks:
    their rows have ``whole`` set to false, and concatenating them in ``segment`` order gives the
    full text.

    Turns are ordered by ``turn`` (nulls last), then by role and text. Null roles and texts are
    treated as empty. Duplicate rows become repeated turns, rows with a null id form one
    conversation, and other columns are ignored. Empty input produces empty output.
    """
    weighted_df = turns_df.select(
        F.col("conv_id").cast("long"),
        null_to_empty(F.col("conv_id").cast("string")).alias("chat"),
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    ).withColumn("weight", 1 + F.floor(F.octet_length("text") / _BYTES_PER_ROW))
    sizes = GroupSizes(weighted_df, ["chat"], "weight")
    regular_df, oversized_df = sizes.split(weighted_df)

    regular_df = regular_df.withColumn("part", F.lit(0))
    formatted_df = _render(spread(regular_df, "conv_id"), template, sizes.limit)
    formatted_df = formatted_df.withColumn("whole", F.lit(True))
    if oversized_df is None:
        return formatted_df
    ranges_df = partition_by_range(oversized_df, ["chat", *_turn_order()])
    min_range_df = ranges_df.groupBy("chat").agg(F.min("_range").alias("first"))
    parts_df = sizes.join(ranges_df, min_range_df).withColumn(
        "part", F.col("_range") - F.col("first")
    )
    segments_df = _render(spread(parts_df, "conv_id", "part"), template, sizes.limit)
    return formatted_df.unionByName(segments_df.withColumn("whole", F.lit(False)))


def chat_checksums(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted conversations and compute checksums for comparison with their source.

    Returns, per ``conv_id``: ``n_turns``; ``turns_sha256`` over each turn's role and text, each
    followed by a newline; ``loss_chars`` and ``loss_sha256`` of the unescaped text in the loss
    spans; and ``formatted_chars``. SHA-256 cannot be parallelized, so all segments of a
    conversation are streamed through one task.
    """

    def checksum_partition(batches):
        for conv_id, segments in groupby(
            iter_rows(slice_batches(batches)), itemgetter(0)
        ):
            yield conv_id, *_compute_checksums(segments, template)

    columns = "conv_id", "text", "loss_spans"
    schema = """conv_id long, n_turns long, turns_sha256 string, loss_chars long,
        loss_sha256 string, formatted_chars long"""
    whole_df = map_to_rows(
        formatted_df.filter("whole").select(*columns), checksum_partition, schema
    )
    segments_df = formatted_df.filter("NOT whole").repartition("conv_id")
    segments_df = segments_df.sortWithinPartitions("conv_id", "segment").select(
        *columns
    )
    return whole_df.unionByName(map_to_rows(segments_df, checksum_partition, schema))


def _turn_order() -> list:
    return [F.asc_nulls_last("turn"), "role", "text"]


def _render(df: DataFrame, template: ChatTemplate, max_weight: int) -> DataFrame:
    def render_partition(batches):
        for (conv_id, part), rows in groupby(
            iter_rows(slice_batches(batches)), itemgetter(0, 1)
        ):
            for segment, turns in enumerate(
                _split_into_segments(rows, max_weight), part << 32
            ):
                yield conv_id, segment, len(turns), *template.render(
                    turns, continued=segment > 0
                )

    sorted_df = df.sortWithinPartitions("conv_id", "part", *_turn_order())
    sorted_df = sorted_df.select("conv_id", "part", "role", "text", "weight")
    return map_to_rows(sorted_df, render_partition, _SEGMENT_SCHEMA)


def _split_into_segments(
    rows: Iterable[tuple], max_weight: int
) -> Iterator[list[Turn]]:
    turns, total_weight = [], 0
    for *_, role, text, weight in rows:
        if turns and total_weight + weight > max_weight:
            yield turns
            turns, total_weight = [], 0
        turns.append(Turn(role, text))
        total_weight += weight
    yield turns


def _compute_checksums(segments: Iterable[tuple], template: ChatTemplate) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for _, text, loss_spans in segments:
        formatted_chars += len(text)
        for turn, _ in template.parse(text):
            n_turns += 1
            turns_hash.update(f"{turn.role}\n{turn.text}\n".encode())
        for span in loss_spans:
            loss_text = template.unescape(text[span["start"] : span["end"]])
            loss_chars += len(loss_text)
            loss_hash.update(loss_text.encode())
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
