"""Tests for token encoding, Karmarkar-Karp differencing and sequence packing round trips."""

import struct
import zlib
from collections import Counter
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dugout.llm import tokens
from dugout.llm.differencing import balanced_partition, pack_windows
from dugout.llm.jobs import packing_plan
from dugout.llm.packing import assemble_sequences, pack_documents, tokenizer_file
from tests.llm.texts import make_documents_df, random_text, with_clashing_columns
from tests.support import assert_rows_equal, dicts, group_by_columns, query_duckdb

FRAGMENTS = [
    *"aB1 .^'\n\t\x0b\x1c\x85\xa0\0é\u0301İΣ中😀",
    "'s",
    "the",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=4
)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    tokenizer_json = Path(tokenizer_file(request.param)).read_text("utf-8")
    return tokens.Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@given(TEXTS)
def test_cached_encoding_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tokens, "_REMEMBERED_BYTES", 2000)
        encoded = encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [ids.tolist() for ids in encoded] == expected


@pytest.mark.parametrize("count", [1, 2, 3, 7, 50])
def test_partition_sums_match_reference_karmarkar_karp(count):
    sizes = Random(count).sample(range(1, 10**9), 40)
    partial_sums = [[size] + [0] * (count - 1) for size in sizes]
    while len(partial_sums) > 1:
        partial_sums.sort(key=lambda sums: max(sums) - min(sums))
        ascending, descending = sorted(partial_sums.pop()), sorted(
            partial_sums.pop(), reverse=True
        )
        partial_sums.append([a + b for a, b in zip(ascending, descending)])
    subsets = balanced_partition(sizes, count)
    assert [total for total, _ in subsets] == sorted(
        filter(None, partial_sums[0]), reverse=True
    )
    assert all(total == sum(sizes[n] for n in members) for total, members in subsets)


@given(st.lists(st.integers(1, 20), max_size=60))
def test_packs_each_item_once_within_window_capacity(sizes):
    windows = pack_windows(sizes, capacity=20)
    assert sorted(sum(windows, [])) == list(range(len(sizes)))
    assert all(0 < sum(sizes[n] for n in members) <= 20 for members in windows)


def test_window_count_increases_until_all_items_fit():
    assert len(pack_windows([11] * 40, capacity=20)) == 40


def test_edge_case_documents_round_trip_through_packing(spark, ids_of):
    texts = [
        None,
        "",
        "a " * 63,
        "a " * 127,
        random_text(20_000, 1),
        *(random_text(n, n) for n in range(40)),
    ]
    rows = [*enumerate(texts), (None, "no id"), (50, "twice"), (50, "twice")]
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    pieces_df = pack_documents(
        docs_df, tokenizer_file(), capacity=64, pieces_per_group=200
    )
    sequences = {
        row["sequence_id"]: row
        for row in dicts(assemble_sequences(pieces_df, capacity=64))
    }
    for sequence in sequences.values():
        token_count = sequence["n_tokens"]
        assert len(sequence["ids"]) == (
            token_count if token_count.bit_count() == 1 else 64
        )

    pieces = dicts(pieces_df)
    for (doc_id,), doc_pieces in group_by_columns(pieces, "doc_id").items():
        unpacked_ids = []
        for piece in sorted(doc_pieces, key=lambda piece: piece["start"]):
            unpacked_ids += sequences[piece["sequence_id"]]["ids"][piece["offset"] :][
                : piece["length"]
            ]
        assert unpacked_ids == [
            n for key, text in rows if key == doc_id for n in ids_of(text)
        ]
    assert sum(piece["start"] == 0 for piece in pieces) == len(rows)

    repacked_df = pack_documents(
        docs_df.repartition(3), tokenizer_file(), capacity=64, pieces_per_group=200
    )
    assert_rows_equal(dicts(repacked_df), pieces)


@pytest.mark.parametrize("doc_id", [7, None])
def test_heavily_duplicated_row_is_distributed_across_groups(spark, doc_id):
    rows = [(doc_id, "again and again")] * 600 + [
        (100 + n, random_text(9, n)) for n in range(200)
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    pieces = dicts(pack_documents(docs_df, tokenizer_file(), pieces_per_group=50))
    assert Counter(piece["doc_id"] for piece in pieces) == Counter(
        key for key, _ in rows
    )
    assert len({(piece["sequence_id"], piece["offset"]) for piece in pieces}) == len(
        rows
    )
    assert max(Counter(piece["sequence_id"] >> 32 for piece in pieces).values()) < 100


def test_packing_plan_covers_each_token_once_with_little_padding(
    spark, medium_tables, ids_of
):
    pieces = dicts(packing_plan(spark, medium_tables))
    pieces_by_doc = group_by_columns(
        sorted(pieces, key=lambda piece: piece["start"]), "doc_id"
    )
    for doc in query_duckdb(medium_tables, "FROM documents"):
        token_ids, start = ids_of(doc["text"]), 0
        for piece in pieces_by_doc[(doc["doc_id"],)]:
            token_bytes = struct.pack(
                f"<{piece['length']}I", *token_ids[start : start + piece["length"]]
            )
            assert (piece["start"], piece["doc_tokens"]) == (start, len(token_ids))
            assert piece["ids_crc32"] == zlib.crc32(token_bytes)
            start += piece["length"]
        assert start == len(token_ids)

    sequences = group_by_columns(
        sorted(pieces, key=lambda piece: piece["offset"]), "sequence_id"
    ).values()
    for sequence_pieces in sequences:
        ends = [piece["offset"] + piece["length"] for piece in sequence_pieces]
        assert [piece["offset"] for piece in sequence_pieces] == [
            0,
            *ends[:-1],
        ] and ends[-1] <= 2048
    assert sum(piece["length"] for piece in pieces) > 0.98 * 2048 * len(sequences)


def test_empty_table_returns_no_rows(spark):
    assert assemble_sequences(
        pack_documents(make_documents_df(spark, []), tokenizer_file())
    ).isEmpty()
