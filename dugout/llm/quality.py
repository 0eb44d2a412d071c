"""Score document quality with a byte-level convolutional network."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout.llm.batches import (
    flatten_to_bytes,
    map_to_rows,
    slice_batches,
    make_text_udf,
    iter_rows,
)
from dugout.llm.byte_cnn import ByteCnn, TrainingConfig, sample_chunks, fit
from dugout.llm.columns import null_to_empty

MIN_SCORE = 0.3


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 6000,
    training: TrainingConfig = TrainingConfig(),
) -> ByteCnn:
    """Train a classifier on ``labels`` (``doc_id``, ``label``) using only the documents' ``text``.

    At most ``max_examples`` labelled documents are sampled by id hash. Executors sample the chunks
    for all training steps from the full texts, so the volume collected to the driver depends only
    on ``training``, not on text length. Labels other than 0 and 1, including null, are ignored.
    Duplicate ids resolve to their minimum label and minimum text. Null text is treated as empty.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    deduped_labels = valid_labels.groupBy("doc_id").agg(F.min("label").alias("label"))
    matched = deduped_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sample = sorted(
        matched.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples).collect()
    )

    def sample_partition(batches):
        for example_id, count, text in iter_rows(slice_batches(batches)):
            yield example_id, sample_chunks(
                text, count, [training.seed, example_id]
            ).tobytes()

    def collect_chunks(counts: list[int]) -> list[np.ndarray]:
        ids = [row.doc_id for row in sample]
        chunk_requests = pa.table(
            {"doc_id": ids, "example": range(len(ids)), "count": counts}
        )
        examples = (
            docs.select("doc_id", null_to_empty("text").cast("binary").alias("text"))
            .join(
                F.broadcast(docs.sparkSession.createDataFrame(chunk_requests)), "doc_id"
            )
            .groupBy("example", "count")
            .agg(F.min("text").alias("text"))
        )
        rows = map_to_rows(
            examples, sample_partition, "example long, chunks binary"
        ).collect()
        return [np.frombuffer(chunks, np.uint16) for _, chunks in sorted(rows)]

    return fit([row.label for row in sample], collect_chunks, training)


def quality_score(text: Column | str, model: ByteCnn) -> Column:
    """Return the predicted probability of label 1 for the full text. Null is treated as empty."""
    return make_text_udf(
        lambda texts: model.probabilities(*flatten_to_bytes(texts)), "double"
    )(text)


def filter_by_quality(
    docs: DataFrame, model: ByteCnn, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows whose ``text`` scores at least ``min_score``, including duplicates.

    All columns pass through unchanged, regardless of name. Empty input yields no rows.
    """
    return docs.filter(quality_score("text", model) >= min_score)
