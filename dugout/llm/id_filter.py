"""A Bloom filter on document ids, used to avoid shuffling texts that cannot match a join.

The filter is a table of 64-bit words, built and probed with DataFrame functions only. Each id sets
three bits of one word. The table is capped at the broadcast row limit; beyond that capacity the
false positive rate rises and the exact join downstream does more of the work.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout.operators.lookups import broadcast_limit
from dugout.sizes import get_row_bound_or_count

# Gives a false positive rate of about 1%.
_IDS_PER_WORD = 4


def split_by_ids(df: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` by whether ``doc_id`` is possibly or definitely not in the materialized ``ids``.

    Neither output is shuffled. Every row appears in exactly one, and rows with a null id go to the
    second. ``df`` must not have columns named ``_word`` or ``_bits``.
    """
    num_words = max(
        1,
        min(
            get_row_bound_or_count(ids) // _IDS_PER_WORD,
            broadcast_limit(df.sparkSession),
        ),
    )
    id_hash = F.xxhash64(F.col("doc_id").cast("long"))
    word_index = F.pmod(F.shiftright(id_hash, 18), num_words)
    mask = _bloom_mask(id_hash)
    bloom_filter = ids.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    probed = df.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    might_contain = F.isnotnull("doc_id") & F.col("_bits").bitwiseAND(mask).eqNullSafe(
        mask
    )
    return tuple(
        probed.filter(condition).drop("_word", "_bits")
        for condition in (might_contain, ~might_contain)
    )


def _bloom_mask(id_hash: Column) -> Column:
    one = F.lit(1).cast("long")
    bit_positions = (
        F.shiftright(id_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    first, second, third = (
        F.call_function("shiftleft", one, pos) for pos in bit_positions
    )
    return first.bitwiseOR(second).bitwiseOR(third)
