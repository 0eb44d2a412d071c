"""Tests for the Bloom filter that excludes non-matching documents from a shuffle."""

from dugout.llm.id_filter import split_by_ids
from dugout.operators.lookups import BROADCAST_LIMIT_SETTING


def split(session, target_ids):
    docs_df = session.range(-1, 5000).selectExpr(
        "int(nullif(id, -1)) AS doc_id", "'x' AS text"
    )
    splits = split_by_ids(
        docs_df, session.createDataFrame([(n,) for n in target_ids], "doc_id long")
    )
    assert all(df.columns == docs_df.columns for df in splits)
    candidate_ids, other_ids = ([row.doc_id for row in df.collect()] for df in splits)
    assert (
        len(candidate_ids) + len(other_ids) == len({*candidate_ids, *other_ids}) == 5001
        and None in other_ids
    )
    return set(candidate_ids)


def test_no_false_negatives_and_few_false_positives(spark):
    target_ids = set(range(0, 5000, 10))
    candidate_ids = split(spark, [*target_ids, None, 10])
    assert target_ids <= candidate_ids and len(candidate_ids - target_ids) < 100


def test_no_false_negatives_at_filter_size_limit(spark):
    session = spark.newSession()
    target_ids = set(range(0, 5000, 10))
    session.conf.set(BROADCAST_LIMIT_SETTING, "3")
    assert target_ids <= split(session, target_ids)


def test_empty_id_list_returns_no_candidates(spark):
    assert not split(spark, [])
