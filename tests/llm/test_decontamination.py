"""Test greedy string tiling against a brute-force reference, and leak detection on synthetic data."""

import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from dugout.llm.decontamination import flag_contaminated, drop_contaminated, find_leaks
from dugout.llm.jobs import benchmark_leaks
from dugout.llm.tables import BENCHMARK
from dugout.llm.tiling import greedy_tiles
from tests.llm.texts import (
    make_documents_df,
    replace_random_words,
    random_text,
    with_clashing_columns,
    random_words,
)
from tests.support import limited_session, query_duckdb, collect_sorted_tuples

BENCHMARK_ITEM = random_words(32, seed=1)
TOKENS = st.lists(st.integers(1, 3), max_size=25)


def reference_tiles(item, doc, min_length):
    item, doc, tiles = list(item), list(doc), []
    for length in range(len(item), min_length - 1, -1):
        for item_start in range(len(item) - length + 1):
            for doc_start in range(len(doc) - length + 1):
                if (
                    item[item_start : item_start + length]
                    == doc[doc_start : doc_start + length]
                ):
                    item[item_start : item_start + length] = ["marked in item"] * length
                    doc[doc_start : doc_start + length] = ["marked in doc"] * length
                    tiles.append((item_start, doc_start, length))
    return tiles


def make_benchmark_df(spark, rows):
    return spark.createDataFrame(list(rows), BENCHMARK.schema).coalesce(1)


def make_contaminated_text(*passages):
    return f" {random_text(6, 7)} ".join(
        ["Start.", *(" ".join(part) for part in passages), "End."]
    )


@given(TOKENS, TOKENS, st.integers(1, 4))
def test_greedy_tiles_match_reference(item, doc, min_length):
    tiles = greedy_tiles(
        np.array(item, np.uint64), np.array(doc, np.uint64), min_length
    )
    assert tiles == reference_tiles(item, doc, min_length)


def test_flags_only_contaminated_documents(spark):
    cases = {
        1: (make_contaminated_text(BENCHMARK_ITEM), 1.0),
        2: (
            make_contaminated_text(
                BENCHMARK_ITEM[24:],
                BENCHMARK_ITEM[8:16],
                BENCHMARK_ITEM[:8],
                BENCHMARK_ITEM[16:24],
            ),
            1.0,
        ),
        3: ("“" + "”, — \n".join(BENCHMARK_ITEM).upper(), 1.0),
        4: (make_contaminated_text(BENCHMARK_ITEM[:16]), 0.5),
        5: (make_contaminated_text(BENCHMARK_ITEM[:15], BENCHMARK_ITEM[:15]), 0.0),
        6: (make_contaminated_text(sorted(BENCHMARK_ITEM)), 0.0),
        7: (random_text(150_000, seed=2) + " " + " ".join(BENCHMARK_ITEM), 1.0),
        8: (None, 0.0),
        9: ("", 0.0),
        10: ("This is too short to count.", 0.0),
        None: (make_contaminated_text(BENCHMARK_ITEM[8:]), 0.75),
    }
    rows = [(doc_id, text) for doc_id, (text, _) in cases.items()]
    items = [(n, " ".join(BENCHMARK_ITEM)) for n in (5, 4, 4)] + [
        (6, None),
        (None, ""),
        (7, "too short"),
    ]
    docs = with_clashing_columns(make_documents_df(spark, rows + rows[:1]))
    result = flag_contaminated(
        docs, with_clashing_columns(make_benchmark_df(spark, items))
    )
    assert set(
        collect_sorted_tuples(result, "doc_id contaminated n_items item_id coverage")
    ) == {
        (doc_id, coverage > 0, 2 if coverage else 0, 4 if coverage else None, coverage)
        for doc_id, (_, coverage) in cases.items()
    }


def test_pruning_frequent_ngrams_preserves_recall(spark):
    session = limited_session(spark, group_rows=5)
    common_prefix = random_text(8, seed=3)
    items = [f"{common_prefix} {random_text(4 + n, 100 + n)}" for n in range(12)]
    texts = [replace_random_words(item, n % 3, n) for n, item in enumerate(items)] + [
        common_prefix
    ] * 6
    texts += [" ".join(item.split()[:9]) for item in items]
    leaks = find_leaks(
        make_documents_df(session, enumerate(texts)),
        make_benchmark_df(session, enumerate(items)),
    )
    coverage = {
        (doc_id, item_id): sum(
            tile[2] for tile in reference_tiles(item.split(), text.split(), 4)
        )
        / (12 + item_id)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    }
    expected = [
        (doc_id, item_id, ratio)
        for (doc_id, item_id), ratio in coverage.items()
        if ratio >= max(0.5, 8 / (12 + item_id))
    ]
    assert collect_sorted_tuples(leaks, "doc_id item_id coverage") == expected


def test_detects_short_and_cjk_items_but_ignores_common_phrases(spark):
    # Synthetic questions. The first asks, in Chinese, which element is a noble gas.
    chinese = "在标准状况下，下列哪一种化学元素属于无色无味并且性质稳定的稀有气体？"
    items = [
        chinese,
        "Name three quarks.",
        "Which of the following is a noble gas?",
        "Neon",
        "a b",
    ]
    texts = {
        1: chinese,
        2: f"老师今天问我们{chinese[16:]}还有{chinese[:16]}大家都没有回答",
        3: f"{random_text(50, 1)} NAME three, quarks {random_text(50, 2)}",
        4: "Name three quarks",
        5: "Tell us which of the following dates suits you, and name three guests.",
        6: "Quiz: which of the following is a noble gas? Neon.",
        7: " neon! ",
        8: "今天下列哪一位同学值日",
    }
    leaks = find_leaks(
        make_documents_df(spark, texts.items()),
        make_benchmark_df(spark, enumerate(items)),
    )
    assert collect_sorted_tuples(leaks, "doc_id item_id") == [
        (1, 0),
        (2, 0),
        (3, 1),
        (4, 1),
        (6, 2),
        (7, 3),
    ]


def test_drop_contaminated_filters_per_row_and_preserves_columns(spark):
    rows = [
        (1, make_contaminated_text(BENCHMARK_ITEM)),
        (1, "clean"),
        (None, make_contaminated_text(BENCHMARK_ITEM)),
        (2, None),
        (2, None),
    ]
    docs = with_clashing_columns(make_documents_df(spark, rows))
    clean_docs = drop_contaminated(
        docs, make_benchmark_df(spark, [(1, " ".join(BENCHMARK_ITEM))])
    )
    assert clean_docs.columns == docs.columns
    assert collect_sorted_tuples(clean_docs, "doc_id text") == [
        (1, "clean"),
        (2, None),
        (2, None),
    ]


@pytest.mark.parametrize(
    ("docs", "items"), [([], [(1, random_text(9, 1))]), ([(1, random_text(9, 1))], [])]
)
def test_empty_documents_or_benchmark_yield_no_leaks(spark, docs, items):
    result = flag_contaminated(
        make_documents_df(spark, docs), make_benchmark_df(spark, items)
    )
    assert collect_sorted_tuples(result, "contaminated") == [(False,)] * len(docs)


def test_job_flags_exactly_the_documents_containing_benchmark_items(
    spark, medium_tables
):
    def normalize_text(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        normalize_text(item["text"])
        for item in query_duckdb(medium_tables, "FROM benchmark")
    ]
    texts = {
        doc["doc_id"]: normalize_text(doc["text"])
        for doc in query_duckdb(medium_tables, "FROM documents")
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert (
        dict(
            collect_sorted_tuples(
                benchmark_leaks(spark, medium_tables), "doc_id contaminated"
            )
        )
        == expected
    )
