"""Test MinHash fingerprints against exact Jaccard similarity."""

import numpy as np
import pyarrow as pa
import pytest

from dugout.llm.fingerprints import Fingerprinter, as_hex
from dugout.llm.words import hash_shingles, hash_words, mix, random_numbers
from tests.llm.texts import (
    make_documents_df,
    replace_random_words,
    jaccard,
    random_text,
    shingle_set,
    with_clashing_columns,
)
from tests.support import collect_sorted_tuples


def estimate_similarities(spark, fingerprinter, pairs):
    indexed_pairs = [(n, *pair) for n, pair in enumerate(pairs)]
    df = spark.createDataFrame(indexed_pairs, "n int, a string, b string")
    similarity = fingerprinter.similarity(
        fingerprinter.fingerprint("a"), fingerprinter.fingerprint("b")
    )
    return np.array(
        collect_sorted_tuples(
            df.coalesce(2).withColumn("likeness", similarity), "n likeness"
        )
    )[:, 1]


@pytest.mark.parametrize("bits", [1, 4, 16])
@pytest.mark.parametrize(("length", "changes"), [(20, 1), (2000, 100)])
def test_estimates_are_unbiased_for_sparse_and_dense_texts(
    spark, bits, length, changes
):
    pairs = [
        (text, replace_random_words(text, changes, n))
        for n in range(150)
        if (text := random_text(length, n))
    ]
    exact_similarities = [jaccard(*map(shingle_set, pair)) for pair in pairs]
    errors = (
        estimate_similarities(spark, Fingerprinter(bits=bits), pairs)
        - exact_similarities
    )
    assert abs(errors.mean()) < 0.012 and errors.std() < (0.065 if bits == 1 else 0.045)


def test_distinct_single_shingle_texts_have_low_similarity(spark):
    pairs = [(f"a{n}", f"b{n}") for n in range(100)] + [("", "a"), (None, "b")]
    assert estimate_similarities(spark, Fingerprinter(), pairs).max() < 0.08


def reference_fingerprint(hashes, bins, bits):
    """Bin, densify and bit-pack the hashes of one text, one bin at a time."""

    def mix_hash(value):
        return mix(np.array([value % 2**64], np.uint64)).item()

    def get_bin(value):
        return (value >> 32) * bins >> 32

    min_hash_by_bin = {get_bin(value): value for value in sorted(hashes, reverse=True)}
    packed = 0
    for bin_index, salt in enumerate(random_numbers(bins).tolist()):
        source_bin, attempt = bin_index, 0
        while source_bin not in min_hash_by_bin:
            source_bin = get_bin(mix_hash(salt + attempt))
            attempt = attempt + 1
        packed |= (
            mix_hash(min_hash_by_bin[source_bin] ^ salt) % 2**bits << bin_index * bits
        )
    return np.frombuffer(packed.to_bytes(bins * bits // 8, "little"), "<i8").tolist()


@pytest.mark.parametrize(("bins", "bits"), [(256, 4), (64, 1), (12, 16)])
def test_fingerprints_match_reference(bins, bits):
    texts = pa.array(
        [random_text(length, length) for length in (1, 5, 6, 30, 400, 5000)]
    )
    shingles = hash_shingles(hash_words(texts), 5)
    expected = [
        reference_fingerprint(hashes.tolist(), bins, bits) for hashes in shingles
    ]
    assert Fingerprinter(bins, bits).pack(texts).to_pylist() == expected


def test_fingerprint_is_independent_of_other_texts_in_batch():
    texts = [random_text(n % 40, n) for n in range(600)]
    unbatched = [
        Fingerprinter().pack(pa.array([text]))[0].as_py() for text in texts[::37]
    ]
    assert Fingerprinter().pack(pa.array(texts)).to_pylist()[::37] == unbatched


def test_edge_case_texts_have_expected_fingerprints(spark):
    long_text = random_text(150_000, seed=1)
    texts = [None, "", " \n", "Same  words", "same\nWORDS", long_text, long_text]
    texts.append(f"{long_text} {random_text(20_000, seed=2)}")
    docs = with_clashing_columns(make_documents_df(spark, enumerate(texts)))
    fingerprinted = docs.withColumn(
        "print", as_hex(Fingerprinter().fingerprint("text"))
    )
    fingerprints = [
        hex_str for _, hex_str in collect_sorted_tuples(fingerprinted, "doc_id print")
    ]
    assert [fingerprints.index(hex_str) for hex_str in fingerprints] == [
        0,
        0,
        0,
        3,
        3,
        5,
        5,
        7,
    ]
    assert fingerprints[0] == "0" * 256 and {
        len(hex_str) for hex_str in fingerprints
    } == {256}
    assert (
        make_documents_df(spark, [])
        .select(Fingerprinter().fingerprint("text"))
        .collect()
        == []
    )
