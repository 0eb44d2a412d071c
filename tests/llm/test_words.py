"""Tests comparing word and shingle hashing with a pure Python reference implementation."""

import tracemalloc

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from dugout.llm.batches import SLICE_BYTES, slice_bounds
from dugout.llm.words import hash_shingles, hash_words, sorted_set
from tests.llm.texts import random_text, shingle_set

TEXTS = st.lists(st.none() | st.text("aAbÉé \t\n\x0b\xa0\0", max_size=30), max_size=6)


def make_shingle_hash_sets(texts):
    return [set(hashes.tolist()) for hashes in hash_shingles(hash_words(texts), 5)]


def count_pairwise_overlaps(sets):
    return [[len(left & right) for right in sets] for left in sets]


@given(TEXTS)
def test_hashed_shingle_overlaps_match_reference(texts):
    hash_sets = make_shingle_hash_sets(pa.array(["skipped", *texts], pa.string())[1:])
    assert count_pairwise_overlaps(hash_sets) == count_pairwise_overlaps(
        list(map(shingle_set, texts))
    )


def test_text_exceeding_slice_size_is_hashed_consistently():
    suffix = random_text(20, seed=1)
    long_text = pa.array(["x " * SLICE_BYTES + suffix])
    assert (
        make_shingle_hash_sets(pa.array([suffix]))[0]
        < make_shingle_hash_sets(long_text)[0]
    )


def test_slices_are_bounded_and_never_split_a_text():
    texts = pa.array(["ab", None, "cd", "long text", "e"])
    assert list(slice_bounds(texts, max_bytes=4)) == [(0, 3), (3, 4), (4, 5)]


def test_no_collisions_on_adversarial_inputs_for_polynomial_hashes():
    thue_morse = [
        "".join(pair[n.bit_count() % 2] for n in range(1024)) for pair in ("ab", "ba")
    ]
    texts = [word[:length] for word in thue_morse for length in (*range(1, 70), 1024)]
    texts += ["a\0", "a\0\0", "a" + "\0" * 8]
    assert len(set(hash_words(pa.array(texts)).values.tolist())) == len(texts)
    assert make_shingle_hash_sets(pa.array(texts)) == make_shingle_hash_sets(
        pa.array([text.upper() for text in texts])
    )


def test_peak_memory_for_long_text_is_small_multiple_of_input_size():
    text = pa.array([(random_text(1000, seed=1) + " ") * 3000])
    tracemalloc.start()
    shingles = hash_shingles(hash_words(text), 5)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 4 * text.nbytes and len(sorted_set(shingles.values)) == 1000
