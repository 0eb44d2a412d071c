"""Build a Merkle manifest for a dataset: one root hash and an inclusion proof for each row.

Each group has its own tree with rows as leaves, and the group roots are the leaves of a top-level
tree. Digests are lower-case hex SHA-256; a parent hashes its children's concatenated digests.

Proofs are built by pointer jumping. Every node starts with a *proof segment* to its parent, holding
its left and right siblings. Each self-join appends the segment of the current ancestor, doubling
the distance covered, until all nodes point to the root. Leaves stay nested in their parent's row
and are exploded only after the final join, so per-row proofs are never materialized or shuffled.
The source text is read once and never shuffled.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout.operators.ranking import RowNumber
from dugout.operators.skew import GroupSizes
from dugout.storage import materialize, measure

FAN_OUT = 8


def leaf_digest(fields: Sequence[str | Column]) -> Column:
    """Hash a row, encoding each field as ``<UTF-8 byte length>:<text>``, or ``-`` if null."""
    texts = (
        (F.col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    )
    encoded = (
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        for text in texts
    )
    return F.sha2(F.concat(*(F.coalesce(field, F.lit("-")) for field in encoded)), 256)


def compute_root_from_proof(leaf: str | Column, proof: str | Column) -> Column:
    """Recompute the root digest from a leaf digest and its inclusion proof."""
    return F.aggregate(
        proof,
        leaf,
        lambda acc, step: F.sha2(F.concat(step["left"], acc, step["right"]), 256),
    )


def proof_digest(proof: str | Column) -> Column:
    """Hash all sibling digests in a proof, ordered from leaf to root and from left to right."""
    siblings = F.transform(proof, lambda step: F.concat(step["left"], step["right"]))
    return F.sha2(F.array_join(siblings, ""), 256)


def merkle_manifest(
    df: DataFrame,
    fields: Sequence[str],
    key: str = "doc_id",
    group: str = "lang",
    keep: Sequence[str] = (),
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return each row's ``leaf`` digest, group ``subroot``, dataset ``root`` and ``proof``.

    The ``row`` struct holds ``key``, ``group`` and the columns named in ``keep``; all other columns
    are ignored, whatever their names. A proof has one step per level, containing the ``left`` and
    ``right`` siblings. Leaves are sorted by key and groups by name, ascending with nulls first. A
    level with multiple nodes is hashed in chunks of ``fan_out``, including a final partial chunk,
    even if it has only one node.

    Null and empty fields hash differently, and text is never truncated. Rows with equal keys are
    ordered by digest, and each duplicate row gets its own leaf. Empty input produces an empty
    manifest.
    """
    if fan_out < 2:
        raise ValueError("A node needs room for at least two children.")
    row = F.struct(*dict.fromkeys([key, group, *keep]))
    leaves = df.select(
        F.col(group).alias("tree"),
        leaf_digest(fields).alias("digest"),
        row.alias("item"),
    )
    group_levels = _build_levels(
        materialize(leaves), [F.col("item")[key], "digest"], fan_out, is_top=False
    )
    subroots = _union_all(
        [level.filter("is_root").drop("children") for level in group_levels]
    ).select(
        F.lit(None).cast(leaves.schema["tree"].dataType).alias("tree"),
        "digest",
        F.col("node").alias("item"),
    )
    top_levels = _build_levels(subroots, ["item.tree"], fan_out, is_top=True)
    root = top_levels[-1].agg(F.first("digest")).first()[0]

    segments = _union_all(
        [_build_proof_segments(level) for level in (*group_levels[1:], *top_levels)]
    )
    paths = _extend_paths_to_root(
        segments, depth=len(group_levels) + len(top_levels) - 1
    )
    parents = (
        group_levels[0]
        .join(paths, "node")
        .withColumn("steps", F.transform("steps", _as_hex))
    )
    return _explode_children(parents, "steps", "subroot").select(
        F.col("item").alias("row"),
        F.col("digest").alias("leaf"),
        "subroot",
        F.lit(root).cast("string").alias("root"),
        F.concat("step", "steps").alias("proof"),
    )


def audit(
    df: DataFrame,
    fields: Sequence[str],
    manifest: DataFrame,
    root: str,
    key: str = "doc_id",
) -> DataFrame:
    """Reconcile a copy of a dataset against its manifest. Only ``root`` needs to be trusted.

    Returns one row per key and ``leaf``, with the row count in the dataset (``found``) and the
    count of manifest entries with a valid proof (``proven``). ``status`` is 'intact' if the counts
    match, 'missing' if the dataset has fewer rows and 'unproven' if it has more. A modified row
    therefore appears as one missing row and one unproven row.
    """
    found = df.select(F.col(key).alias("key"), leaf_digest(fields).alias("leaf"))
    proven = manifest.filter(compute_root_from_proof("leaf", "proof") == root).select(
        F.col("row")[key], "leaf"
    )
    combined = found.selectExpr("*", "true AS is_found").union(
        proven.selectExpr("*", "false")
    )
    counts = combined.groupBy("key", "leaf").agg(
        F.expr("count_if(is_found) AS found"),
        F.expr("count_if(NOT is_found) AS proven"),
    )
    status = "if(found = proven, 'intact', if(found < proven, 'missing', 'unproven')) AS status"
    return counts.selectExpr("*", status)


def _union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _build_levels(
    leaves: DataFrame, order_by: Sequence[str | Column], fan_out: int, is_top: bool
) -> list[DataFrame]:
    """Materialize the levels above the leaves of each ``tree``, one row per chunk of ``children``.

    If the first chunk has a single child, that child is the only node on its level. The chunk is
    then the root: it reuses its child's digest and adds no proof step. This avoids having to know
    tree sizes in advance.
    """
    numbered = RowNumber(order_by).by_ranges(leaves, ["tree"], "index")
    nodes = numbered.withColumn("index", F.col("index") - 1)
    levels = []
    pending = True
    children = F.sort_array(F.collect_list(F.struct("index", "digest", "item")))
    digest_sql = (
        "if(is_root, children[0].digest, sha2(array_join(children.digest, ''), 256))"
    )
    while pending:
        node_id_sql = (
            f"struct({is_top} AS is_top, tree, {len(levels) + 1} AS level, index)"
        )
        level = (
            nodes.groupBy("tree", F.expr(f"index DIV {fan_out} AS run"))
            .agg(children.alias("children"))
            .withColumnRenamed("run", "index")
            .withColumn("is_root", F.expr("index = 0 AND size(children) = 1"))
            .withColumns({"digest": F.expr(digest_sql), "node": F.expr(node_id_sql)})
        )
        level, (pending,) = measure(level, F.expr("count_if(NOT is_root)"))
        levels.append(level)
        nodes = level.filter("NOT is_root").selectExpr(
            "tree", "index", "digest", "node AS item"
        )
    return levels


def _explode_children(parents: DataFrame, *keep: str) -> DataFrame:
    """Return one row per child, with the ``step`` to its parent as an array of length 0 or 1."""
    left = "array_join(slice(digests, 1, place), '') AS left"
    right = "array_join(slice(digests, place + 2, size(digests)), '') AS right"
    children = parents.withColumn("digests", F.col("children.digest")).select(
        *dict.fromkeys([*keep, "is_root"]),
        "digests",
        F.posexplode("children").alias("place", "child"),
    )
    step = f"if(is_root, array(), array(struct({left}, {right}))) AS step"
    return children.selectExpr("child.item", "child.digest", step, *keep)


def _build_proof_segments(level: DataFrame) -> DataFrame:
    """Build each child's segment to its ``ancestor`` (null for the root), with binary siblings."""
    return _explode_children(level, "node", "is_root").selectExpr(
        "item AS node",
        "if(node.is_top AND is_root, NULL, node) AS ancestor",
        "transform(step, s -> struct(unhex(s.left) AS left, unhex(s.right) AS right)) AS steps",
        "if(node.is_top AND node.level = 1, digest, NULL) AS subroot",
    )


def _as_hex(step: Column) -> Column:
    return F.struct(
        *(F.lower(F.hex(step[side])).alias(side) for side in ("left", "right"))
    )


def _extend_paths_to_root(paths: DataFrame, depth: int) -> DataFrame:
    """Extend proof segments by pointer jumping until they cover ``depth`` levels.

    Ancestors near the root have most nodes as descendants, so the join salts any keys whose row
    counts show skew.
    """
    distance = 1
    while distance < depth:
        incomplete = paths.filter("ancestor IS NOT NULL")
        ancestors = paths.filter(f"node.is_top OR node.level > {distance}")
        ancestor_paths = ancestors.toDF(
            "ancestor", "next_ancestor", "next_steps", "next_subroot"
        )
        joined = GroupSizes(incomplete, ["ancestor"]).join(incomplete, ancestor_paths)
        extended = joined.selectExpr(
            "node",
            "next_ancestor",
            "concat(steps, next_steps)",
            "coalesce(subroot, next_subroot)",
        )
        paths = materialize(paths.filter("ancestor IS NULL").union(extended))
        distance = 2 * distance
    return paths.drop("ancestor")
