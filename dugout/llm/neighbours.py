"""Approximate nearest neighbour search by Euclidean distance, using one HNSW graph per shard.

Rows are hash-partitioned by id into shards of bounded size, so clusters of identical or similar
vectors do not cause skew. Each shard's graph is built in one task, and the index is a table with
one row per node. A search runs every query block against every shard in a separate task, then
merges the per-shard top-k results for each query.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dugout.llm.hnsw import (
    EMPTY_SLOT,
    Graph,
    blocks,
    sample_levels,
    count_neighbour_slots,
    smallest_k_indices,
    squared_distances,
)
from dugout.llm.vectors import as_lists, as_matrix, is_finite
from dugout.operators.skew import spread
from dugout.shipping import ship_package
from dugout.sizes import get_row_bound_or_count
from dugout.storage import materialize

# These defaults give about 98% recall on unclustered 64-dimensional vectors.
SHARD_ROWS = 16_384
LINKS = 24
CANDIDATES = 64
BEAM = 192

_RESULT_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class VectorIndex:
    """A sharded HNSW index, holding the materialized ``nodes`` and the number of ``shards``.

    Each node has a ``vector``, the ``ids`` of the shard's rows with that vector, and a flat array
    of ``neighbours``. Duplicate vectors share one node so that they do not fill each other's
    neighbour lists.
    """

    nodes: DataFrame
    shards: int

    @classmethod
    def build(
        cls,
        df: DataFrame,
        key: str = "vec_id",
        vector: str = "embedding",
        shard_rows: int = SHARD_ROWS,
        links: int = LINKS,
        candidates: int = CANDIDATES,
    ) -> "VectorIndex":
        """Build an index. Each node selects ``links`` neighbours from its nearest ``candidates``.

        A row is skipped if its key or vector is null, or if the vector is empty, all zeros or has a
        null or non-finite element. Other columns are ignored. Shorter vectors are zero-padded.
        Rows are deduplicated by key, keeping the vector that sorts first. Empty input produces an
        index that returns no results.
        """
        if links < 2:
            raise ValueError("A node needs at least two links.")
        points, count = _prepare_vectors(df, key, vector)
        num_shards = max(1, math.ceil(count / shard_rows))
        sharded = points.withColumn("shard", _hash_partition_id(num_shards))
        vector_type = points.schema["vector"].dataType.simpleString()
        schema = f"""shard int, node int, links int, ids array<long>, vector {vector_type},
            neighbours array<int>"""
        ship_package(df.sparkSession)
        grouped = spread(sharded, "shard").groupBy("shard")
        nodes = grouped.applyInArrow(
            lambda shard: _build_shard_index(shard, links, candidates), schema
        )
        return cls(materialize(nodes), num_shards)

    def extend(
        self,
        df: DataFrame,
        key: str = "vec_id",
        vector: str = "embedding",
        **build_options,
    ) -> "VectorIndex":
        """Return an index with the rows appended as new shards, without rebuilding existing graphs.

        Rows are handled as in ``build``. Keys that are already indexed are skipped, so adding a
        batch is idempotent. Every query searches every shard, so prefer large batches.
        """
        indexed_ids = self.nodes.select(F.explode("ids").alias("id")).hint("merge")
        new_points = materialize(
            _prepare_vectors(df, key, vector)[0].join(indexed_ids, "id", "left_anti")
        )
        if not get_row_bound_or_count(new_points):
            return self
        new_index = self.build(new_points, "id", "vector", **build_options)
        nodes = new_index.nodes.withColumn("shard", F.col("shard") + self.shards)
        return VectorIndex(
            self.nodes.unionByName(nodes), self.shards + new_index.shards
        )

    def save(self, path: str) -> None:
        """Write the index as a new Parquet table."""
        self.nodes.write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "VectorIndex":
        """Load an index written by ``save``."""
        nodes = spark.read.parquet(path)
        return cls(nodes, nodes.selectExpr("zeroifnull(max(shard)) + 1").first()[0])

    def search(
        self,
        queries: DataFrame,
        key: str = "vec_id",
        vector: str = "embedding",
        k: int = 10,
        beam: int = BEAM,
        block_rows: int = 65_536,
        exhaustive: bool = False,
    ) -> DataFrame:
        """Return up to ``k`` approximate nearest neighbours for each query.

        The result has ``query_id``, ``rank``, ``vec_id`` and the exact distance as ``score``. Ties
        are broken by lowest id, and the row with the query's own id is excluded. Queries are
        handled like the rows in ``build``. A wider ``beam`` improves recall but takes longer. An
        ``exhaustive`` search bypasses the graphs and computes every distance by brute force.
        """
        points, count = _prepare_vectors(queries, key, vector)
        num_blocks = max(1, math.ceil(count / block_rows))
        shard_queries = points.withColumn(
            "block", _hash_partition_id(num_blocks)
        ).withColumn("shard", _explode_partition_ids(self.shards))
        nodes = self.nodes.withColumn("block", _explode_partition_ids(num_blocks))
        group_keys = ["shard", "block"]
        left, right = (
            spread(df, *group_keys).groupBy(group_keys) for df in (nodes, shard_queries)
        )
        ship_package(queries.sparkSession)
        search_fn = partial(
            _search_shard, k=k, beam=max(beam, k + 1), exhaustive=exhaustive
        )
        hits = left.cogroup(right).applyInArrow(
            lambda shard, block: search_fn(shard, block), _RESULT_SCHEMA
        )
        # Spark limits each task's results to the top k per query before the shuffle.
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
            f"rank <= {k}"
        )

    def recall(self, queries: DataFrame, **search_options) -> float:
        """Return the fraction of true nearest neighbours ``search`` finds, or 1 if none exist."""
        search = partial(self.search, queries, **search_options)
        join_keys = ["query_id", "vec_id"]
        ground_truth = materialize(search(exhaustive=True))
        num_missed = ground_truth.join(search(), join_keys, "left_anti").count()
        return 1 - num_missed / max(get_row_bound_or_count(ground_truth), 1)


def _prepare_vectors(df: DataFrame, key: str, vector: str) -> tuple[DataFrame, int]:
    """Return the valid (``id``, ``vector``) rows, deduplicated by id, and their count."""
    points = df.select(
        F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")
    ).filter(
        F.isnotnull("id") & is_finite("vector") & F.exists("vector", lambda x: x != 0)
    )
    row_count, distinct_count = points.selectExpr(
        "count(*)", "count(DISTINCT id)"
    ).first()
    if distinct_count < row_count:
        points = points.groupBy("id").agg(F.min("vector").alias("vector"))
    return points, distinct_count


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("id"), num_partitions).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))


def _build_shard_index(shard: pa.Table, links: int, candidates: int) -> pa.Table:
    """Build one shard's nodes. They depend only on its rows, so task retries are deterministic."""
    shard = shard.sort_by("id")
    points = as_matrix(shard["vector"])
    _, first_indices, row_to_node = np.unique(
        points, axis=0, return_index=True, return_inverse=True
    )
    order = np.random.default_rng(0).permutation(len(first_indices))
    first_indices = first_indices[order]
    row_to_node = np.argsort(order)[row_to_node.ravel()]
    graph = Graph.build(points[first_indices], links, candidates)

    ids = shard["id"].to_numpy()[np.argsort(row_to_node, kind="stable")]
    offsets = np.concatenate([[0], np.cumsum(np.bincount(row_to_node))]).astype(
        np.int32
    )
    slot_counts = count_neighbour_slots(sample_levels(len(first_indices), links), links)
    return pa.table(
        {
            "shard": shard["shard"].take(first_indices),
            "node": np.arange(len(first_indices), dtype=np.int32),
            "links": np.full(len(first_indices), links, np.int32),
            "ids": pa.ListArray.from_arrays(offsets, ids),
            "vector": shard["vector"].take(first_indices),
            "neighbours": as_lists(graph.neighbours, slot_counts),
        }
    )


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, beam: int, exhaustive: bool
) -> pa.Table:
    """Return the ``k`` nearest rows in one shard for each query in a block."""
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(shard) and len(block):
        shard = shard.sort_by("node")
        dim = max(
            pc.max(pc.list_value_length(table["vector"])).as_py()
            for table in (shard, block)
        )
        points, queries = (as_matrix(table["vector"], dim) for table in (shard, block))
        neighbours = as_matrix(shard["neighbours"], dtype=np.int32, fill=EMPTY_SLOT)
        graph = Graph(points, neighbours, shard["links"][0].as_py())
        # A node's ids are sorted ascending. Take k + 1 because one may be the query's own id.
        ids = pc.list_slice(shard["ids"], 0, k + 1)
        ids_and_counts = (
            as_matrix(ids, dtype=np.int64),
            pc.list_value_length(ids).to_numpy(),
        )
        query_ids = block["id"].to_numpy()
        for batch in blocks(len(queries), max(len(points) // 4, beam * dim // 4)):
            if exhaustive:
                nodes = smallest_k_indices(
                    squared_distances(queries[batch], points), beam
                )
            else:
                nodes = graph.search(queries[batch], beam)
            distances = _exact_distances(points, nodes, queries[batch])
            results.append(
                _nearest_ids(query_ids[batch], nodes, distances, *ids_and_counts, k)
            )
    columns = [np.concatenate(column) for column in zip(*results)]
    return pa.table(columns, names=["query_id", "vec_id", "score"])


def _exact_distances(
    points: np.ndarray, nodes: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    """Compute L2 distances, summing left to right so equal vectors tie exactly across shards."""
    squares = np.square(points[nodes] - queries[:, None, :])
    return np.sqrt(np.cumsum(squares, axis=2, out=squares)[:, :, -1])


def _nearest_ids(
    query_ids: np.ndarray,
    nodes: np.ndarray,
    distances: np.ndarray,
    ids: np.ndarray,
    id_counts: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expand each query's nearest nodes into its top ``k`` rows."""
    top = np.lexsort([ids[nodes, 0], distances], axis=1)[:, : k + 1]
    nodes, distances = (
        np.take_along_axis(values, top, axis=1) for values in (nodes, distances)
    )
    is_valid = np.arange(ids.shape[1]) < id_counts[nodes][:, :, None]
    query_idx, node_rank, id_idx = np.nonzero(
        is_valid & (ids[nodes] != query_ids[:, None, None])
    )
    vec_ids = ids[nodes[query_idx, node_rank], id_idx]
    scores = distances[query_idx, node_rank]
    order = np.lexsort([vec_ids, scores, query_idx])
    top_k = order[np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k]
    return query_ids[query_idx[top_k]], vec_ids[top_k], scores[top_k]
