"""Detect documents that contain benchmark items, including partial and reordered matches.

A *seed* is a token n-gram of the minimum tile length, so every tile consists of seeds present on
both sides. The corpus is scanned once and reduced to *excerpts*: the tokens covered by seeds that
pass a bounded-size bitmap filter built from the benchmark. Excerpts and items are then joined on
their seeds, and only pairs whose shared seeds could meet the coverage threshold are tiled. No text
is shuffled, and the benchmark may be of any size.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout.llm.batches import map_to_columns, map_to_rows, slice_batches, iter_rows
from dugout.llm.tiling import greedy_tiles
from dugout.llm.words import RaggedArray, hash_shingles, hash_words
from dugout.operators.lookups import with_join_hint
from dugout.operators.skew import GroupSizes, spread
from dugout.storage import materialize, measure

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NON_ASCII_SEPARATORS = r"[^\x00-\x7f\p{L}\p{N}\p{M}]"
_UNSPACED_SCRIPTS = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)

_FILTER_BITS_PER_SEED = 1024
_MAX_FILTER_BITS = 1 << 27
# A seed shared by more items than this is treated as boilerplate, e.g. "which of the following".
_COMMON_SEED_ITEMS = 8


@dataclass(frozen=True)
class OverlapConfig:
    """Thresholds for matching a document to a benchmark item.

    A document matches if tiles cover at least ``min_coverage`` of the item's tokens. They must also
    cover ``min_tokens`` tokens, or all of a shorter item, so that a common phrase in a short
    question does not cause false positives. A tile spans at least ``min_tile`` tokens or a whole
    item. An item with fewer than ``min_quoted`` tokens only matches a document with no other text.

    Tokens are lowercased alphanumeric runs, so matching ignores case, punctuation and whitespace.
    In scripts that are written without spaces, each character is a token.
    """

    min_tile: int = 4
    min_coverage: float = 0.5
    min_tokens: int = 8
    min_quoted: int = 3

    def __post_init__(self):
        if self.min_tile < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError(
                "min_tile must be positive and min_coverage above 0 and at most 1"
            )

    def reached(self, covered_tokens: Column, total_tokens: Column) -> Column:
        """Return whether ``covered_tokens`` of an item's ``total_tokens`` meets both thresholds."""
        meets_min_tokens = covered_tokens >= F.least(
            total_tokens, F.lit(self.min_tokens)
        )
        return meets_min_tokens & (covered_tokens / total_tokens >= self.min_coverage)


def find_leaks(
    docs_df: DataFrame, benchmark_df: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return all matching document-item pairs as doc_id, text_hash, item_id, coverage and tiles.

    ``docs_df`` needs ``doc_id`` and ``text``, and ``benchmark_df`` needs ``item_id`` and ``text``;
    other columns are ignored. ``text_hash`` distinguishes rows with duplicate or null ids.
    Duplicate rows count once, and null or empty texts never match. Long texts are not truncated.
    The result is empty if either input is empty.
    """
    width = config.min_tile
    is_short = F.col("tokens").between(config.min_quoted, width - 1)
    items_df, (short_widths,) = measure(
        _extract_excerpts(benchmark_df, "item_id", "item", [width]).distinct(),
        F.collect_set(F.when(is_short, F.col("tokens"))),
    )
    item_seeds_df, presumed_df = _select_join_seeds(
        _explode_seeds(items_df, "item", "tokens"), config
    )
    seed_filter = docs_df.sparkSession.sparkContext.broadcast(
        _build_filter(_explode_seeds(items_df))
    )
    excerpts_df = materialize(
        _extract_excerpts(docs_df, "doc_id", "doc", [width, *short_widths], seed_filter)
    )

    doc_seeds_df = materialize(
        _explode_seeds(excerpts_df, "doc").select("doc", "seed").distinct()
    )
    shared_seeds_df = GroupSizes(doc_seeds_df, ["seed"]).join(
        doc_seeds_df, with_join_hint(item_seeds_df)
    )
    pairs_df = shared_seeds_df.groupBy("doc", "item", "tokens").agg(
        F.collect_set("place").alias("shared")
    )
    max_covered = _max_covered_tokens(
        F.concat("shared", F.coalesce("presumed", F.array())), width
    )
    filtered_df = pairs_df.join(presumed_df, "item", "left").filter(
        config.reached(max_covered, F.col("tokens"))
    )
    candidates_df = materialize(filtered_df.select("doc", "item"))

    candidate_docs_df = (
        excerpts_df.drop("tokens", "seeds").distinct().join(candidates_df, "doc")
    )
    item_hashes_df = items_df.selectExpr("item", "item_id", "hashes AS item_hashes")
    tiled_df = _tile_pairs(
        GroupSizes(candidates_df, ["item"]).join(candidate_docs_df, item_hashes_df),
        width,
    )
    return tiled_df.filter(
        config.reached(F.col("covered"), F.col("tokens"))
    ).selectExpr(
        "doc_id", "text_hash", "item_id", "covered / tokens AS coverage", "tiles"
    )


def flag_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return one row per ``doc_id`` with a ``contaminated`` flag and a match count (``n_items``).

    ``item_id``, ``coverage`` and ``tiles`` describe the item with the highest coverage, with ties
    broken by smallest id. A clean document has coverage 0 and null ``item_id`` and ``tiles``.
    """
    best_match = F.min(
        F.struct((-F.col("coverage")).alias("lack"), "item_id", "coverage", "tiles")
    )
    leaks_df = find_leaks(docs_df, benchmark_df, config).groupBy(
        F.col("doc_id").alias("leaking")
    )
    leaks_df = leaks_df.agg(F.count("*").alias("n_items"), best_match.alias("best"))
    doc_ids_df = docs_df.select(F.col("doc_id").cast("long")).distinct()
    leaks_df = leaks_df.hint("shuffle_hash")
    return doc_ids_df.join(
        leaks_df, F.col("doc_id").eqNullSafe(F.col("leaking")), "left"
    ).select(
        "doc_id",
        F.col("best").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "best.item_id",
        F.coalesce("best.coverage", F.lit(0.0)).alias("coverage"),
        "best.tiles",
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the rows of ``docs_df`` that match no item, unchanged and including duplicates."""
    contaminated_df = materialize(
        find_leaks(docs_df, benchmark_df, config).select("text_hash").distinct()
    )
    keyed_df = docs_df.select(
        _row_hash("doc_id").alias("text_hash"), F.struct("*").alias("row")
    )
    return keyed_df.join(
        with_join_hint(contaminated_df), "text_hash", "left_anti"
    ).select("row.*")


def tokenize(texts: pa.Array) -> RaggedArray:
    """Return the token hashes of each text."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SEPARATORS, " "
    )
    return hash_words(
        pc.replace_substring_regex(normalized, _UNSPACED_SCRIPTS, r" \0 "), _SEPARATORS
    )


def _row_hash(id_column: str) -> Column:
    return F.xxhash64(F.col(id_column).cast("long"), "text")


def _extract_excerpts(
    texts_df: DataFrame,
    id_column: str,
    key_column: str,
    widths: Sequence[int],
    seed_filter: Broadcast | None = None,
) -> DataFrame:
    """Extract each text's ``seeds`` that pass the filter, along with the tokens they cover.

    Texts with no such seeds are dropped. ``key_column`` holds the row hash, ``tokens`` the total
    token count, and ``places`` and ``hashes`` the positions and hashes of the covered tokens.
    """

    def extract_from_batches(batches):
        for batch in slice_batches(batches):
            tokens = tokenize(batch["text"])
            hits = (
                _find_seed_hits(tokens, width, seed_filter and seed_filter.value)
                for width in widths
            )
            seeds, seed_rows, covered = map(np.concatenate, zip(*hits))
            order = np.argsort(seed_rows, kind="stable")
            token_indices = np.unique(covered)
            token_rows = np.searchsorted(tokens.bounds, token_indices, "right") - 1
            hit_rows = np.unique(seed_rows)
            yield (
                *batch.select([id_column, key_column]).take(hit_rows).columns,
                tokens.sizes[hit_rows],
                _to_list_array(seeds[order], seed_rows[order], hit_rows),
                _to_list_array(
                    token_indices - tokens.bounds[token_rows], token_rows, hit_rows
                ),
                _to_list_array(tokens.values[token_indices], token_rows, hit_rows),
            )

    schema = f"""{id_column} long, {key_column} long, tokens long, seeds array<long>, places array<long>,
        hashes array<long>"""
    keyed_df = texts_df.select(
        id_column, _row_hash(id_column).alias(key_column), "text"
    )
    return map_to_columns(keyed_df, extract_from_batches, schema)


def _find_seed_hits(
    tokens: RaggedArray, width: int, bitmap: np.ndarray | None
) -> tuple[np.ndarray, ...]:
    """Return the seeds of this width that pass the filter, their rows and covered token indices."""
    seeds = hash_shingles(tokens, width)
    hit_indices = _probe_filter(seeds.values, bitmap)
    rows = np.searchsorted(seeds.bounds, hit_indices, "right") - 1
    covered = (hit_indices - seeds.bounds[rows] + tokens.bounds[rows])[
        :, None
    ] + np.arange(width)
    return (
        seeds.values[hit_indices],
        rows,
        covered[covered < tokens.bounds[rows + 1, None]],
    )


def _to_list_array(
    values: np.ndarray, row_indices: np.ndarray, unique_rows: np.ndarray
) -> pa.Array:
    offsets = np.append(np.searchsorted(row_indices, unique_rows), len(values))
    return pa.LargeListArray.from_arrays(offsets, values.view(np.int64))


def _explode_seeds(excerpts_df: DataFrame, *keep_columns: str) -> DataFrame:
    """Return one row per ``seed``. In unfiltered excerpts, ``place`` is its first token's index."""
    return excerpts_df.select(
        *keep_columns, F.posexplode("seeds").alias("place", "seed")
    )


def _build_filter(seeds_df: DataFrame) -> np.ndarray:
    """Build a bitmap filter indexed by each seed's low bits.

    The size is capped at 16 MB. Beyond that, more seeds only raise the false positive rate.
    """
    num_bits = min(
        _MAX_FILTER_BITS, _FILTER_BITS_PER_SEED << seeds_df.count().bit_length()
    )
    bits_df = seeds_df.selectExpr(
        f"(seed & {num_bits - 1}) DIV 64 AS word", "int(seed & 63) AS bit"
    )
    words = (
        bits_df.groupBy("word")
        .agg(F.expr("bit_or(shiftleft(1L, bit)) AS bits"))
        .toArrow()
    )
    bitmap = np.zeros(num_bits // 64, np.uint64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return bitmap


def _probe_filter(seeds: np.ndarray, bitmap: np.ndarray | None) -> np.ndarray:
    if bitmap is None:
        return np.arange(len(seeds))
    words = bitmap[(seeds >> 6).view(np.int64) & (len(bitmap) - 1)]
    return np.flatnonzero((words >> (seeds & 63)) & 1)


def _max_covered_tokens(positions: Column, width: int) -> Column:
    """Return an upper bound on the number of item tokens covered by the seeds at ``positions``."""
    spans = F.transform(positions, lambda start: F.sequence(start, start + width - 1))
    return F.size(F.array_distinct(F.flatten(spans)))


def _select_join_seeds(
    seeds_df: DataFrame, config: OverlapConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the item seeds to join on and, per item, the positions of seeds ``presumed`` to match.

    An item's common seeds are left out of the join and presumed to match if they cannot meet the
    thresholds on their own. This loses no pairs and avoids joining every document that shares the
    same boilerplate.
    """
    item_counts_df = seeds_df.groupBy("seed").agg(
        F.count_distinct("item").alias("holders")
    )
    common_seeds_df = item_counts_df.filter(
        F.col("holders") > _COMMON_SEED_ITEMS
    ).select("seed")
    presumed_df = materialize(
        GroupSizes(seeds_df, ["seed"])
        .join(seeds_df, common_seeds_df)
        .groupBy("item", "tokens")
        .agg(F.collect_set("place").alias("presumed"))
        .filter(
            ~config.reached(
                _max_covered_tokens(F.col("presumed"), config.min_tile), F.col("tokens")
            )
        )
        .drop("tokens")
    )
    excluded_df = presumed_df.select("item", F.explode("presumed").alias("place"))
    return (
        materialize(seeds_df.join(excluded_df, ["item", "place"], "left_anti")),
        presumed_df,
    )


def _tile_pairs(pairs_df: DataFrame, min_tile: int) -> DataFrame:
    def tile_batches(batches):
        for *ids, positions, doc_hashes, item_hashes in iter_rows(batches):
            # Insert a non-matching sentinel token at each gap in the excerpt so no tile spans it.
            gaps = np.flatnonzero(np.diff(positions) > 1) + 1
            positions, excerpt = np.insert(positions, gaps, -1), np.insert(
                doc_hashes, gaps, 0
            )
            sequences = np.array(item_hashes).view(np.uint64), excerpt.view(np.uint64)
            tiles = greedy_tiles(*sequences, min(min_tile, len(item_hashes)))
            doc_tiles = sorted(
                (item_start, positions[offset].item(), length)
                for item_start, offset, length in tiles
            )
            yield *ids, sum(tile.length for tile in tiles), len(item_hashes), doc_tiles

    schema = """doc_id long, text_hash long, item_id long, covered long, tokens long,
        tiles array<struct<item_start: long, doc_start: long, length: long>>"""
    columns = "doc_id", "doc", "item_id", "places", "hashes", "item_hashes"
    return map_to_rows(
        spread(pairs_df, "doc", "item").select(*columns), tile_batches, schema
    )
