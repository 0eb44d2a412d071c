"""Near-duplicate detection with MinHash LSH, Bayesian pruning and exact Jaccard verification.

Candidate pairs are never materialized as rows. Documents are compared in *tiles* of bounded size,
first using only their sketches. Text is joined in only for documents that still have a candidate
match, and each tile emits just enough edges to connect the matches it found:

1. Documents with identical shingle sets are deduplicated.
2. Each LSH bucket is assigned to the *neighbourhood* of its lowest document id, the *anchor*, so a
   pair is compared about once however many bands it shares. Nearly every neighbourhood is one tile.
3. An oversized neighbourhood is split into blocks, each forming a tile that includes the anchor.
   This connects a near-duplicate cluster of any size in linear time.
4. Oversized neighbourhoods that still span multiple components are regrouped by their rarest
   shingles into *shingle groups* (the ``circle`` column). A large shingle group is split into
   blocks that are compared pairwise, unless they are already connected.

As a result, pages generated from one template are compared only if they share a field value. Sketch
comparisons remain quadratic in the number of unconnected documents in a shingle group.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout.llm.batches import map_to_columns, map_to_rows, slice_batches, iter_rows
from dugout.llm.components import connected_components
from dugout.llm.id_filter import split_by_ids
from dugout.llm.minhash import SimilarityConfig, parity
from dugout.llm.rare_shingles import group_by_rare_shingles
from dugout.llm.repeats import split_skewed_ids
from dugout.operators.lookups import with_join_hint
from dugout.operators.skew import GroupSizes, spread
from dugout.sizes import get_row_bound_or_count
from dugout.storage import materialize, measure

BLOCK_DOCUMENTS = 256

# A long document uses one extra block slot (the ``places`` column) per this many shingles.
_SHINGLES_PER_SLOT = 4096

# Sketches are replicated to every block of their shingle group, so scale those blocks up by this.
_SHINGLE_GROUP_SIZE_FACTOR = 8


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return one row per ``doc_id`` with ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the lowest id in the connected component, and that document is the one kept.
    Text is tokenized on ASCII whitespace and A-Z is lower-cased. Null or blank text matches
    nothing. Rows that share an id count as one document, which can match on any of their texts and
    reports the largest of their set sizes. Rows with a null id are not compared and collapse into
    one kept row with a null component. Other columns are ignored. ``block_documents`` limits how
    much a task holds in memory and does not affect the result. Text is never truncated and needs
    about 40 bytes of memory per word. Empty input produces no rows.
    """
    texts, skewed = split_skewed_ids(docs.select(F.col("doc_id").cast("long"), "text"))
    if skewed is not None:
        texts = texts.union(skewed.distinct())
    sketches = materialize(_compute_sketches(texts, similarity))
    unique_sketches, duplicate_edges = _deduplicate_sketches(
        sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    )

    def merge_components(edges: DataFrame, tile_members: DataFrame) -> DataFrame:
        candidates = materialize(
            _filter_candidates(tile_members, unique_sketches, similarity)
        )
        new_edges = _links_in_tiles(_with_text(candidates, texts), similarity)
        return connected_components(edges.unionByName(new_edges))

    members = _assign_blocks(
        _build_neighbourhoods(unique_sketches, similarity), ["anchor"], block_documents
    )
    roots = merge_components(duplicate_edges, _build_block_tiles(members))

    unresolved = _find_unresolved_members(members.filter("blocks > 1"), roots)
    if get_row_bound_or_count(unresolved):
        shingle_groups = _build_shingle_groups(
            unresolved, texts, similarity, block_documents
        )
        roots = merge_components(
            roots,
            _build_non_core_tiles(
                shingle_groups, block_documents * _SHINGLE_GROUP_SIZE_FACTOR
            ),
        )

    sizes = sketches.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"))
    return _with_component(sizes, roots).select(
        "doc_id",
        "n_shingles",
        F.col("component").alias("component_id"),
        F.col("component").eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the lowest-id document of each near-duplicate cluster, with all columns of ``docs``.

    Among rows that share an id, keep the one whose text sorts last. Keep all rows with a null id.
    """
    drop_ids = materialize(
        find_near_duplicates(docs, similarity).filter("NOT kept").select("doc_id")
    )
    keyed = docs.filter("doc_id IS NOT NULL").select(
        "doc_id", F.struct("*").alias("row")
    )
    unique_docs, skewed = split_skewed_ids(keyed)
    if skewed is not None:
        last_by_text = F.max_by("row", F.struct("row.text"))
        unique_docs = unique_docs.union(skewed.groupBy("doc_id").agg(last_by_text))
    candidates, unmatched = split_by_ids(unique_docs, drop_ids)
    deduplicated = unmatched.union(
        candidates.join(drop_ids.hint("merge"), "doc_id", "left_anti")
    )
    return deduplicated.select("row.*").union(docs.filter("doc_id IS NULL"))


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batches(batches):
        for batch in slice_batches(batches):
            shingle_sets, signatures = similarity.sketch(batch["text"])
            digests = [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets]
            packed = list(map(bytes, signatures)), list(map(parity, shingle_sets))
            yield batch["doc_id"], list(map(len, shingle_sets)), digests, *packed

    schema = "doc_id long, n_shingles long, set_digest binary, signature binary, parity binary"
    return map_to_columns(texts, sketch_batches, schema)


def _deduplicate_sketches(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the lowest-id sketch for each shingle set, and edges to it from its duplicates."""
    matched = _with_first_doc_id(sketches.select("set_digest", "doc_id"), "set_digest")
    duplicates = materialize(matched.filter("doc_id != first"))
    unique = sketches.join(
        duplicates.hint("shuffle_hash"), ["doc_id", "set_digest"], "left_anti"
    )
    return unique, duplicates.selectExpr("doc_id AS node", "first AS root")


def _with_first_doc_id(df: DataFrame, key: str) -> DataFrame:
    """Return the rows with a non-unique ``key``, adding its lowest ``doc_id`` as ``first``."""
    groups = df.groupBy(key).agg(
        F.min("doc_id").alias("first"), F.count("*").alias("size")
    )
    duplicate_keys, (max_size,) = measure(groups.filter("size > 1"), F.max("size"))
    sizes = GroupSizes(duplicate_keys, [key], "size", at_most=max_size or 0)
    return sizes.join(df, duplicate_keys.drop("size").hint("shuffle_hash"))


def _build_neighbourhoods(
    sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Pair each document with the ``anchor`` (lowest ``doc_id``) of every LSH bucket it shares."""
    width = similarity.band_width
    band = F.explode(F.sequence(F.lit(0), F.lit(similarity.bands - 1)))
    buckets = sketches.withColumn("band", band).select(
        "doc_id",
        (1 + F.floor(F.col("n_shingles") / _SHINGLES_PER_SLOT)).alias("places"),
        F.xxhash64(
            "band", F.substring("signature", F.col("band") * width + 1, width)
        ).alias("key"),
    )
    return (
        _with_first_doc_id(buckets, "key")
        .selectExpr("first AS anchor", "doc_id", "places")
        .distinct()
    )


def _join_group_stats(
    members: DataFrame,
    keys: list[str],
    figures: list[str],
    having: str,
    how: str = "inner",
) -> DataFrame:
    """Join members to their group aggregates (``figures``) for the few groups matching ``having``."""
    stats = members.groupBy(keys).agg(
        F.count("*").alias("members"), *map(F.expr, figures)
    )
    stats, (max_size,) = measure(stats.filter(having), F.max("members"))
    sizes = GroupSizes(stats, keys, "members", at_most=max_size or 0)
    return sizes.join(
        members, with_join_hint(stats.drop("members"), no_larger_than=stats), how
    )


def _assign_blocks(
    members: DataFrame, keys: list[str], block_documents: int
) -> DataFrame:
    """Hash-partition each group, adding its number of ``blocks`` and each member's ``block``."""
    num_blocks_sql = f"ceil(sum(places) / {block_documents}) AS blocks"
    joined = _join_group_stats(
        materialize(members), keys, [num_blocks_sql], "blocks > 1", "left"
    )
    block_id = F.pmod(F.xxhash64(*keys, "doc_id"), "blocks")
    return joined.fillna(1, ["blocks"]).withColumn("block", block_id)


def _filter_candidates(
    tile_members: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep members whose sketch has a candidate match from another component in the same tile."""

    def prune_tiles(batches):
        for tile, rows in groupby(iter_rows(batches), itemgetter(0)):
            _, ids, components, sizes, signatures, parities = zip(*rows)
            sketch_arrays = (
                np.array(sizes),
                _unpack_matrix(signatures, "u1"),
                _unpack_matrix(parities, "u8"),
            )
            candidates = _find_candidate_rows(
                np.array(components), *sketch_arrays, similarity
            )
            yield from {(tile, ids[i], components[i]) for i in candidates}

    with_sketches = tile_members.hint("shuffle_hash").join(sketches, "doc_id")
    with_sketches = with_sketches.select(
        "tile", "doc_id", "component", "n_shingles", "signature", "parity"
    )
    tiles = spread(with_sketches, "tile").sortWithinPartitions("tile")
    return map_to_rows(tiles, prune_tiles, "tile string, doc_id long, component long")


def _unpack_matrix(packed: tuple[bytes, ...], dtype: str) -> np.ndarray:
    return np.frombuffer(b"".join(packed), dtype).reshape(len(packed), -1)


def _find_candidate_rows(
    components: np.ndarray,
    sizes: np.ndarray,
    signatures: np.ndarray,
    parities: np.ndarray,
    similarity: SimilarityConfig,
) -> np.ndarray:
    """Return indices of rows that share a band and pass the Bayesian test and parity filter."""
    keys = similarity.band_keys(signatures)
    has_match = np.zeros(len(signatures), bool)
    for i in range(len(has_match)):
        if not has_match[i]:
            unconnected = np.flatnonzero(components != components[i])
            candidates = unconnected[(keys[unconnected] == keys[i]).any(axis=1)]
            remaining = similarity.prune(signatures, i, candidates)
            if len(remaining):
                matches = similarity.may_reach(parities, sizes, i, remaining)
                has_match[matches], has_match[i] = True, len(matches) > 0
    return np.flatnonzero(has_match)


def _tile_key(first_block: Column, second_block: Column) -> Column:
    return F.concat_ws("/", "anchor", first_block, second_block).alias("tile")


def _build_block_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block, replicating the neighbourhood's anchor into each."""
    block_ids = F.expr("if(doc_id = anchor, sequence(0, blocks - 1), array(block))")
    exploded = members.withColumn("block", F.explode(block_ids))
    tile = _tile_key(F.col("block"), F.col("block"))
    return exploded.select(tile, "doc_id", F.col("doc_id").alias("component"))


def _with_text(df: DataFrame, texts: DataFrame) -> DataFrame:
    """Join text to the candidates, filtering first to avoid shuffling unrelated texts.

    The materialized candidates grow with the corpus, so they are never broadcast.
    """
    candidate_texts, _ = split_by_ids(texts, df)
    return candidate_texts.join(df.hint("merge"), "doc_id")


def _with_component(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", F.coalesce("root", "doc_id")).drop("root")


def _find_unresolved_members(oversized: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the distinct members of oversized neighbourhoods that span multiple components."""
    members = _with_component(oversized.select("anchor", "doc_id", "places"), roots)
    is_mixed = "min(component) < max(component) AS is_mixed"
    unresolved = _join_group_stats(members, ["anchor"], [is_mixed], "is_mixed")
    return materialize(unresolved.select("doc_id", "places", "component").distinct())


def _build_shingle_groups(
    unresolved: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_documents: int,
) -> DataFrame:
    """Return the members of shingle groups that span multiple components, keyed by ``anchor``.

    If a large group's biggest component holds over a quarter of its members, that component is its
    *core* and becomes the anchor. Groups with the same core are therefore merged, and their members
    are compared only once.
    """
    unresolved_texts = materialize(
        _with_text(unresolved, texts).select("doc_id", "text")
    )
    shingle_groups = group_by_rare_shingles(unresolved_texts, similarity)
    members = materialize(shingle_groups.join(unresolved.hint("merge"), "doc_id"))
    cores, (max_size,) = measure(
        members.groupBy("circle", "component")
        .count()
        .groupBy("circle")
        .agg(
            F.max(F.struct("count", "component")).alias("core"),
            F.sum("count").alias("members"),
        )
        .filter("core.count < members"),
        F.max("members"),
    )
    sizes = GroupSizes(cores, ["circle"], "members", at_most=max_size or 0)
    has_core = f"members > {block_documents} AND 4 * core.count > members"
    anchored = sizes.join(members, cores.hint("merge")).selectExpr(
        f"if({has_core}, core.component, circle) AS anchor",
        "doc_id",
        "places",
        "component",
    )
    return anchored.distinct()


def _build_non_core_tiles(members: DataFrame, block_documents: int) -> DataFrame:
    """Build tiles pairing each non-core (``stray``) block with every block in its shingle group.

    Core blocks get negative ids and are never paired with each other.
    """
    members = members.withColumn("stray", F.col("component") != F.col("anchor"))
    assigned = _assign_blocks(members, ["anchor", "stray"], block_documents)
    block_counts = [
        "max(if(stray, blocks, 0)) AS strays",
        "max(if(stray, 0, blocks)) AS cores",
    ]
    assigned = _join_group_stats(
        assigned, ["anchor"], block_counts, "strays + cores > 1", "left"
    )
    block_pairs = assigned.fillna({"strays": 1, "cores": 0}).selectExpr(
        "*",
        "if(stray, block, -1 - block) AS own",
        "explode(sequence(if(stray, -cores, 0), strays - 1)) AS other",
    )
    tile = _tile_key(F.least("own", "other"), F.greatest("own", "other"))
    return block_pairs.select(tile, "doc_id", "component")


def _links_in_tiles(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return edges between components that have near-duplicates in the same tile."""

    def iter_sketches(batches):
        for batch in slice_batches(batches):
            tile_keys = batch["tile"].to_pylist()
            components = batch["component"].to_pylist()
            rows = zip(tile_keys, components, *similarity.sketch(batch["text"]))
            # A duplicate id joins to all of its texts, so filter out those with no shingles.
            yield from (row for row in rows if len(row[2]))

    def find_edges(batches):
        for _, rows in groupby(iter_sketches(batches), itemgetter(0)):
            _, components, shingle_sets, signatures = zip(*rows)
            yield from _link_tile(
                np.array(components), shingle_sets, np.stack(signatures), similarity
            )

    ordered = spread(
        tiles.select("tile", "component", "text"), "tile"
    ).sortWithinPartitions("tile")
    return map_to_rows(ordered, find_edges, "node long, root long")


def _link_tile(
    components: np.ndarray,
    shingle_sets: tuple,
    signatures: np.ndarray,
    similarity: SimilarityConfig,
) -> Iterator[tuple[int, int]]:
    """Compare unconnected documents that share a band and return (component, new root) edges."""
    roots = components.copy()
    keys = similarity.band_keys(signatures)
    for i in range(1, len(roots)):
        unconnected = np.flatnonzero(roots[:i] != roots[i])
        candidates = unconnected[(keys[unconnected] == keys[i]).any(axis=1)]
        remaining = similarity.prune(signatures, i, candidates)
        if len(remaining):
            matches = remaining[
                similarity.verify(shingle_sets[i], [shingle_sets[j] for j in remaining])
            ]
            merged_roots = np.append(roots[matches], roots[i])
            roots[np.isin(roots, merged_roots)] = merged_roots.min()
    changed = roots != components
    return iter(set(zip(components[changed].tolist(), roots[changed].tolist())))
