"""Prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006) to split oversized candidate groups.

Shingles are ordered globally by descending document frequency. A text shares at least the threshold
fraction of its shingles with any near-duplicate, so their rarest shared shingle ranks at or beyond
that fraction in both texts. Comparing only texts that share a shingle in this tail loses no
matches, and avoids candidate pairs caused by templates or common boilerplate.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dugout.llm.batches import map_to_columns, slice_batches
from dugout.llm.minhash import SimilarityConfig
from dugout.llm.words import sorted_set
from dugout.operators.skew import GroupSizes
from dugout.storage import materialize, measure

_ROWS_PER_BATCH = 1 << 17


def group_by_rare_shingles(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return (``circle``, ``doc_id``) rows such that any two near-duplicates share a ``circle``.

    ``circle`` identifies a candidate group of texts that share a rare shingle. Groups with the
    same minimum and maximum ``doc_id`` are merged, since they usually come from the same passage.
    Texts with too many unshared shingles to match any other text are omitted.
    """
    shingles = _explode_shingles(texts, similarity)
    window = Window.partitionBy("doc_id", "seat").orderBy(F.desc("holders"), "shingle")
    ranked = _shared(shingles).withColumn("place", F.row_number().over(window))
    rare = ranked.filter(similarity.reached(F.col("place").cast("long"), F.col("size")))
    rare = materialize(rare.select("doc_id", "shingle"))
    candidate_groups = _shared(rare, "xxhash64(min(doc_id), max(doc_id)) AS circle")
    return candidate_groups.select("circle", "doc_id").distinct()


def _explode_shingles(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per text and distinct shingle.

    ``seat`` is a content hash that distinguishes texts with the same ``doc_id``.
    """

    def explode_batches(batches):
        for batch in slice_batches(batches):
            sets = [sorted_set(hashes) for hashes in similarity.shingles(batch["text"])]
            sizes = np.array(list(map(len, sets)))
            shingles = np.concatenate(sets).view(np.int64)
            row_indices = np.repeat(np.arange(len(sets)), sizes)
            for start in range(0, len(row_indices), _ROWS_PER_BATCH):
                chunk = slice(start, start + _ROWS_PER_BATCH)
                keys = batch.select(["doc_id", "seat"]).take(row_indices[chunk])
                yield *keys.columns, sizes[row_indices[chunk]], shingles[chunk]

    keyed = texts.select("doc_id", F.xxhash64("text").alias("seat"), "text")
    return map_to_columns(
        keyed, explode_batches, "doc_id long, seat long, size long, shingle long"
    )


def _shared(shingles: DataFrame, *agg_exprs: str) -> DataFrame:
    """Keep rows with a shared shingle, adding its frequency (``holders``) and ``agg_exprs``."""
    stats = shingles.groupBy("shingle").agg(
        F.count("*").alias("holders"), *map(F.expr, agg_exprs)
    )
    shared, (max_frequency,) = measure(stats.filter("holders > 1"), F.max("holders"))
    sizes = GroupSizes(shared, ["shingle"], "holders", at_most=max_frequency or 0)
    return sizes.join(shingles, shared.hint("shuffle_hash"))
