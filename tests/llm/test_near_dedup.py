"""Tests for near-duplicate detection against a brute-force reference."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from dugout.llm import near_dedup
from dugout.llm.components import connected_components
from dugout.llm.jobs import near_duplicate_groups
from dugout.llm.minhash import SimilarityConfig, parity
from dugout.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from dugout.llm.rare_shingles import group_by_rare_shingles
from tests.llm.texts import (
    make_documents_df,
    replace_random_words,
    jaccard,
    random_text,
    shingle_set,
    with_clashing_columns,
)
from tests.support import (
    assert_rows_equal,
    dicts,
    limited_session,
    run_statement,
    collect_sorted_tuples,
)


def brute_force_dedup(texts, threshold=0.8):
    shingle_sets, roots = list(map(shingle_set, texts)), list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if (
            roots[i] != roots[j]
            and jaccard(shingle_sets[i], shingle_sets[j]) >= threshold
        ):
            low, high = sorted((roots[i], roots[j]))
            roots = [low if root == high else root for root in roots]
    return [(n, len(shingle_sets[n]), root, n == root) for n, root in enumerate(roots)]


def run_near_dedup(session, texts, **options):
    groups_df = find_near_duplicates(
        make_documents_df(session, enumerate(texts)), **options
    )
    return collect_sorted_tuples(groups_df, "doc_id n_shingles component_id kept")


@pytest.fixture
def seats(monkeypatch):
    """Record the number of document rows assigned to comparison tiles in each pass."""
    original_links_in_tiles = near_dedup._links_in_tiles
    row_counts = []

    def spy_links_in_tiles(tiles_df, similarity):
        row_counts.append(tiles_df.count())
        return original_links_in_tiles(tiles_df, similarity)

    monkeypatch.setattr(near_dedup, "_links_in_tiles", spy_links_in_tiles)
    return row_counts


def test_job_matches_reference_sql(spark, medium_tables):
    expected = run_statement(medium_tables, "near_duplicate_groups")
    assert not all(row["kept"] for row in expected)
    assert_rows_equal(dicts(near_duplicate_groups(spark, medium_tables)), expected)


def test_minhash_signatures_estimate_jaccard_similarity():
    pairs = [
        (text, replace_random_words(text, 4, n))
        for n in range(200)
        if (text := random_text(200, n))
    ]
    _, signatures = SimilarityConfig().sketch(
        pa.array([text for pair in pairs for text in pair])
    )
    exact_jaccard = np.array([jaccard(*map(shingle_set, pair)) for pair in pairs])
    errors = (signatures[::2] == signatures[1::2]).mean(axis=1) - exact_jaccard
    assert abs(errors.mean()) < 0.006 and errors.std() < 1.2 * np.sqrt(
        0.82 * 0.18 / 256
    )


@pytest.mark.parametrize(
    ("similarity", "fewest", "most"), [(0.8, 19_990, 20_000), (0.5, 0, 5)]
)
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    similarity, fewest, most
):
    signatures = (np.random.default_rng(0).random((20_001, 256)) > similarity).astype(
        np.uint8
    )
    signatures[0] = 0
    assert (
        fewest
        <= len(SimilarityConfig().prune(signatures, 0, np.arange(1, 20_001)))
        <= most
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85, 0.99])
def test_lsh_bands_satisfy_miss_probability_bound(threshold):
    config = SimilarityConfig(threshold)
    assert config.bands * config.band_width <= config.hashes
    assert (1 - threshold**config.band_width) ** config.bands <= config.miss_probability


def test_handles_edge_case_texts_and_similarity_equal_to_threshold(spark):
    words = [f"w{n}" for n in range(14)]
    long_text = random_text(120_000, seed=1)
    texts = [None, "", " \n", None, "One two", "ONE\ttwo", "one two three", "É", "é"]
    texts += [" ".join(words), " ".join(words[:12]), " ".join(words[3:])]
    texts += [
        long_text,
        replace_random_words(long_text, 500, seed=2),
        long_text[: len(long_text) // 2],
    ]
    assert run_near_dedup(spark, texts) == brute_force_dedup(texts)


def test_large_cluster_near_threshold_matches_brute_force_with_small_blocks(spark):
    base, rng = random_text(120, seed=1), Random(1)
    texts = [base] * 30 + [replace_random_words(base, 1 + n % 4, n) for n in range(60)]
    for seed in range(100, 160):
        texts.append(replace_random_words(rng.choice(texts[30:]), 2, seed))
    rng.shuffle(texts)
    assert run_near_dedup(
        limited_session(spark, group_rows=20), texts, block_documents=4
    ) == brute_force_dedup(texts)


def test_large_groups_and_shared_passages_skip_cross_block_comparisons(spark, seats):
    base = random_text(300, seed=1)
    passage = random_text(80, seed=2)
    texts = [replace_random_words(base, 1, n) for n in range(150)]
    texts += [f"{passage} {random_text(25, 1000 + n)}" for n in range(150)]
    assert run_near_dedup(spark, texts, block_documents=8) == brute_force_dedup(texts)
    assert seats[0] < 15 * len(texts) and sum(seats[1:]) == 0


def test_prunes_lsh_false_positives_before_shuffling_texts(spark, seats):
    texts = [
        f"{random_text(100, n // 2)} {random_text(60, 1000 + n)}" for n in range(100)
    ]
    assert run_near_dedup(spark, texts) == brute_force_dedup(texts) and seats == [0]


def make_template_pages(count, values=30):
    """Generate pages from a 300-word template with 12 fields, each of cardinality ``values``."""
    rng = Random(1)
    words = random_text(300, seed=1).split()
    pages = []
    for _ in range(count):
        words[12::25] = [
            f"slot{slot}value{rng.randrange(values)}" for slot in range(12)
        ]
        pages.append(" ".join(words))
    return pages


def test_template_pages_match_brute_force_and_shuffle_few_texts(spark, seats):
    pages = make_template_pages(600)
    pages += [replace_random_words(page, 1, n) for n, page in enumerate(pages[:20])]
    assert run_near_dedup(spark, pages) == brute_force_dedup(pages) and max(
        seats
    ) < len(pages)


@pytest.mark.parametrize("threshold", [0.5, 0.85])
def test_near_duplicates_share_a_candidate_group(spark, threshold):
    rng = Random(2)
    words = random_text(60, seed=1).split()
    texts = [
        " ".join(words[rng.randrange(15) : rng.randrange(30, 60)]) for _ in range(60)
    ]
    texts += [replace_random_words(text, 1, n) for n, text in enumerate(texts)] + [
        random_text(40, seed=9),
        "",
        None,
    ]
    docs_df = make_documents_df(limited_session(spark, group_rows=20), enumerate(texts))
    groups_by_doc = {}
    for group_id, doc_id in group_by_rare_shingles(
        docs_df, SimilarityConfig(threshold)
    ).collect():
        groups_by_doc.setdefault(doc_id, set()).add(group_id)
    shingle_sets = list(map(shingle_set, texts))
    pairs = combinations(range(120), 2)
    duplicate_pairs = [
        (i, j)
        for i, j in pairs
        if jaccard(shingle_sets[i], shingle_sets[j]) >= threshold
    ]
    assert duplicate_pairs and all(
        groups_by_doc[i] & groups_by_doc[j] for i, j in duplicate_pairs
    )
    assert max(groups_by_doc) < 120


def test_shared_template_alone_does_not_group_pages(spark):
    groups_df = group_by_rare_shingles(
        make_documents_df(spark, enumerate(make_template_pages(900))),
        SimilarityConfig(),
    )
    sizes = [size for _, size in groups_df.groupBy("circle").count().collect()]
    assert sum(sizes) <= 12 * 900 and max(sizes) < 900 / 10


def test_parity_filter_prunes_near_misses_without_false_negatives():
    pages = make_template_pages(150, values=4) + [
        random_text(5000, 1),
        replace_random_words(random_text(5000, 1), 100, 2),
    ]
    config = SimilarityConfig()
    indices = np.arange(len(pages))
    shingle_sets, _ = config.sketch(pa.array(pages))
    parities = np.stack(
        [np.frombuffer(parity(shingles), np.uint64) for shingles in shingle_sets]
    )
    sizes = np.array(list(map(len, shingle_sets)))
    match_count = 0
    pruned_count = 0
    for i in indices:
        matches = set(indices[config.verify(shingle_sets[i], shingle_sets)])
        candidates = set(config.may_reach(parities, sizes, i, indices))
        assert matches <= candidates
        match_count = match_count + len(matches)
        pruned_count = pruned_count + len(indices) - len(candidates)
    assert match_count > 2 * len(indices) and pruned_count > 0.8 * len(indices) ** 2


def test_null_and_empty_texts_with_duplicate_ids_do_not_merge_components(spark):
    text = random_text(5000, seed=1)
    near_miss = replace_random_words(text, 135, seed=1)
    assert 0.74 < jaccard(shingle_set(text), shingle_set(near_miss)) < 0.8
    docs_df = make_documents_df(spark, [(1, text), (1, None), (2, near_miss), (2, "")])
    assert collect_sorted_tuples(
        find_near_duplicates(docs_df), "doc_id component_id"
    ) == [(1, 1), (2, 2)]


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    text = random_text(100, seed=1)
    rows = [
        (5, text),
        (2, replace_random_words(text, 1, 1)),
        (7, "x"),
        (7, "x"),
        (8, None),
        (None, text),
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduped_df, "doc_id kept") == [
        (n, "kept") for n in (None, 2, 7, 8)
    ]


def test_heavily_duplicated_row_is_assigned_to_its_tile_once(spark, seats):
    text = random_text(100, seed=1)
    rows = [(1, text)] * 500 + [
        (2, replace_random_words(text, 1, 1)),
        (3, None),
        (3, None),
        (4, None),
        (4, "b"),
    ]
    deduped_df = drop_near_duplicates(
        with_clashing_columns(make_documents_df(spark, [*rows, (4, "a")]))
    )
    assert collect_sorted_tuples(deduped_df, "doc_id text") == [
        (1, text),
        (3, None),
        (4, "b"),
    ]
    assert seats == [2]


def test_empty_table_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_long_randomly_ordered_chain_forms_one_component(spark):
    nodes = Random(1).sample(range(40), 40)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])]
    components_df = connected_components(
        spark.createDataFrame(edges, "node long, root long")
    )
    assert collect_sorted_tuples(components_df, "node root") == [
        (node, 0) for node in range(1, 40)
    ]
