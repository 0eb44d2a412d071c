"""Tests for the Merkle manifest against reference trees built level by level in pure Python."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from dugout.llm.merkle import (
    audit,
    compute_root_from_proof,
    merkle_manifest,
    proof_digest,
)
from dugout.storage import materialize
from tests.llm import plain_merkle
from tests.llm.texts import random_text
from tests.support import limited_session, physical_plan, collect_sorted_tuples

SCHEMA = "doc_id long, lang string, text string"
FIELDS = ["doc_id", "lang", "text"]

# Boundary sizes: a single leaf, exactly the fan-out, and one leaf beyond one and two full levels.
GROUP_SIZES = {
    "de": 1,
    "": 8,
    None: 9,
    "en": 65,
    "\U0001d11e": 2,
    "ｚ": 3,
    "Z": 1,
    "a": 1,
    "b": 1,
}
ROWS = [
    (1000 - 7 * row_index - group_index, lang, random_text(5, row_index))
    for group_index, (lang, size) in enumerate(GROUP_SIZES.items())
    for row_index in range(size)
]
EDGE_CASE_ROWS = [
    *[(1, "odd", "repeated")] * 3,
    (1, "odd", "same id"),
    (None, "odd", None),
    (2, "odd", ""),
    (3, "odd", "-"),
    (-4, "odd", "é" * 2_000_000),
]


def entries(manifest_df):
    return Counter(
        (row.row.doc_id, row.leaf, row.subroot, row.root, tuple(map(tuple, row.proof)))
        for row in manifest_df.collect()
    )


def expected_manifest(rows, fan_out=8):
    leaves = [(*row[:2], plain_merkle.hash_leaf(*row)) for row in rows]
    return Counter(plain_merkle.build_manifest(leaves, fan_out))


@pytest.fixture(scope="module")
def manifest(spark):
    clashing_columns = (
        f"'{name}' AS `{name}`"
        for name in "tree digest item index node row leaf".split()
    )
    docs_df = spark.createDataFrame(ROWS + EDGE_CASE_ROWS, SCHEMA).selectExpr(
        "*", *clashing_columns
    )
    return merkle_manifest(docs_df, FIELDS, keep=["index"])


def test_proofs_match_reference_tree(manifest):
    assert entries(manifest) == expected_manifest(ROWS + EDGE_CASE_ROWS)
    assert manifest.first().row["index"] == "index"


def test_proof_reconstructs_root_only_from_its_own_leaf(manifest):
    proof_columns = (
        compute_root_from_proof("leaf", "proof"),
        compute_root_from_proof("subroot", "proof"),
        proof_digest("proof"),
    )
    for (
        leaf,
        subroot,
        root,
        proof,
        root_from_leaf,
        root_from_subroot,
        siblings_digest,
    ) in (
        manifest.drop("row").select("*", *proof_columns).collect()
    ):
        assert root_from_leaf == root and (root_from_subroot == root) == (
            leaf == subroot
        )
        assert siblings_digest == plain_merkle.digest(
            *(side for step in proof for side in step)
        )


def test_plan_has_no_text_rescan_or_python_udfs(manifest):
    plan = physical_plan(manifest)
    assert "text" not in plan and "Python" not in plan and "Arrow" not in plan


def test_deep_tree_matches_reference_when_skewed_ancestors_are_salted(spark):
    rows = [(doc_id, "en" if doc_id > 1 else "fr", str(doc_id)) for doc_id in range(19)]
    docs_df = limited_session(spark, group_rows=2).createDataFrame(rows, SCHEMA)
    assert entries(merkle_manifest(docs_df, FIELDS, fan_out=2)) == expected_manifest(
        rows, fan_out=2
    )


def test_single_leaf_is_root_and_empty_table_has_no_entries(spark):
    leaf = plain_merkle.digest("1:7", "-", "2:é")
    single_row_df = spark.createDataFrame([(7, None, "é")], SCHEMA)
    assert entries(merkle_manifest(single_row_df, FIELDS)) == {
        (7, leaf, leaf, leaf, ()): 1
    }
    assert merkle_manifest(single_row_df.filter("false"), FIELDS).isEmpty()


def test_audit_detects_altered_missing_and_added_rows_and_forged_entries(
    spark, manifest
):
    stored_df = materialize(manifest)
    root = stored_df.first().root
    assert (
        collect_sorted_tuples(
            audit(spark.createDataFrame([], SCHEMA), FIELDS, stored_df, "other"), "key"
        )
        == []
    )

    # Deliberately corrupt the test data: alter one row and forge its manifest entry to match.
    altered_row = (2, "odd", "altered")
    forged_leaf = F.when(F.col("row.doc_id") == 2, plain_merkle.hash_leaf(*altered_row))
    forged_df = stored_df.withColumn("leaf", F.coalesce(forged_leaf, "leaf"))
    tampered_docs = [
        altered_row if row[0] == 2 else row for row in ROWS + EDGE_CASE_ROWS[1:]
    ] + [(5, "odd", "new")]
    tampered_docs = spark.createDataFrame(tampered_docs, SCHEMA)
    common_findings = [
        (1, "missing", 2, 3),
        (2, "unproven", 1, 0),
        (5, "unproven", 1, 0),
    ]
    for manifest_df, extra_findings in (
        (stored_df, [(2, "missing", 0, 1)]),
        (forged_df, []),
    ):
        failures_df = audit(tampered_docs, FIELDS, manifest_df, root).filter(
            "status != 'intact'"
        )
        assert collect_sorted_tuples(failures_df, "key status found proven") == sorted(
            common_findings + extra_findings
        )
