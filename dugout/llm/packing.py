"""Pack tokenized documents into fixed-length sequences with little padding.

Documents are split only at multiples of the sequence length. The pieces are hashed into groups,
which also shuffles the corpus, and each group is packed into balanced bins by differencing.
"""

import math
import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.llm.batches import map_to_columns, slice_batches
from dugout.llm.differencing import pack_windows
from dugout.llm.repeats import split_skewed_ids
from dugout.llm.tokens import worker_encoder
from dugout.operators.skew import spread
from dugout.shipping import ship_package
from dugout.storage import materialize

CAPACITY = 2048
END_OF_DOCUMENT = 1
PIECES_PER_GROUP = 2500

# Each distinct word is looked up once per slice, so use larger slices than the default.
_TOKENIZE_SLICE_BYTES = 1 << 22
_BYTES_PER_TOKEN = 4
_PIECE_ORDER = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]


def tokenizer_file(
    name: str = "word_bpe_49k.json", directory: str | None = None
) -> str:
    """Return the path to a tokenizer definition in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = CAPACITY,
    eos_id: int = END_OF_DOCUMENT,
    with_ids: bool = True,
    pieces_per_group: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Return one row per document piece, with its assigned ``sequence_id`` and ``offset``.

    Each piece has ``doc_id``, ``start`` (token offset in the document), ``length``, ``ids_crc32``
    (over the token ids as little-endian 32-bit integers), ``doc_tokens`` and, if ``with_ids`` is
    set, ``ids``. ``eos_id`` is appended to every document, so null or empty text yields only that
    token. All rows are packed, including duplicates and null ids; extra columns are ignored.
    Sequence ids are unique but not consecutive. The result is independent of input partitioning
    unless a ``doc_id`` has more than ``pieces_per_group`` rows. Empty input yields no pieces.
    """
    num_rows, num_bytes = docs.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    expected_pieces = num_rows + (num_bytes or 0) / (_BYTES_PER_TOKEN * capacity)
    regular_docs, skewed_docs = split_skewed_ids(
        docs.select("doc_id", "text"), pieces_per_group
    )
    pieces = split_into_pieces(regular_docs, tokenizer_path, capacity, eos_id, with_ids)
    if skewed_docs is not None:
        # Duplicates hash to the same group. Materialize their salt to keep retries deterministic.
        skewed_pieces = split_into_pieces(
            skewed_docs, tokenizer_path, capacity, eos_id, with_ids
        )
        salted = materialize(
            skewed_pieces.withColumn("salt", F.monotonically_increasing_id())
        )
        pieces = pieces.unionByName(salted, allowMissingColumns=True)
    return pack_pieces(
        pieces, capacity, max(1, math.ceil(expected_pieces / pieces_per_group))
    )


def split_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, eos_id: int, with_ids: bool
) -> DataFrame:
    """Tokenize each text and split it into pieces of ``capacity`` tokens plus any remainder.

    The tokenizer definition is broadcast, so executors do not need access to the file.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def tokenize_and_split(batches):
        encoder = worker_encoder(definition.value)
        for batch in slice_batches(batches, max_bytes=_TOKENIZE_SLICE_BYTES):
            encoded = encoder.encode(batch["text"])
            ids = np.insert(encoded.values, encoded.bounds[1:], eos_id).astype(
                "<u4", copy=False
            )
            doc_tokens = encoded.sizes + 1
            counts = -(-doc_tokens // capacity)
            rows = np.repeat(np.arange(len(doc_tokens)), counts)
            starts = (
                np.arange(len(rows)) - (np.cumsum(counts) - counts)[rows]
            ) * capacity
            lengths = np.minimum(doc_tokens[rows] - starts, capacity)
            bounds = np.append(0, np.cumsum(lengths))
            checksums = [
                zlib.crc32(ids[start:end]) for start, end in zip(bounds, bounds[1:])
            ]
            columns = [
                batch["doc_id"].take(rows),
                starts,
                lengths,
                checksums,
                doc_tokens[rows],
            ]
            if with_ids:
                columns.append(pa.ListArray.from_arrays(bounds, ids.view("<i4")))
            yield columns

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
    schema += ", ids array<int>" if with_ids else ""
    return map_to_columns(docs.select("doc_id", "text"), tokenize_and_split, schema)


def pack_pieces(pieces: DataFrame, capacity: int, num_groups: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` by packing ``num_groups`` hash groups independently.

    An optional ``salt`` column spreads duplicate pieces across groups and is then dropped.
    """

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([(name, "ascending") for name in _PIECE_ORDER])
        lengths = group["length"].to_numpy()
        full = np.flatnonzero(lengths == capacity)
        partial = np.flatnonzero(lengths != capacity)
        bins = [
            partial[indices]
            for indices in pack_windows(lengths[partial].tolist(), capacity)
        ]
        sequence_ids = np.empty_like(lengths)
        offsets = np.empty_like(lengths)
        first_id = group["group"][0].as_py() << 32
        for sequence_id, indices in enumerate([*full[:, None], *bins], first_id):
            sequence_ids[indices] = sequence_id
            offsets[indices] = np.cumsum(lengths[indices]) - lengths[indices]
        packed = group.drop_columns("group").append_column(
            "sequence_id", [sequence_ids]
        )
        return packed.append_column("offset", [offsets])

    ship_package(pieces.sparkSession)
    schema = (
        pieces.drop("salt")
        .selectExpr("*", "length AS sequence_id", "length AS offset")
        .schema
    )
    piece_hash = F.xxhash64(
        *(name for name in [*_PIECE_ORDER, "salt"] if name in pieces.columns)
    )
    bucketed = pieces.withColumn("group", F.pmod(piece_hash, F.lit(num_groups))).drop(
        "salt"
    )
    return spread(bucketed, "group").groupBy("group").applyInArrow(pack_group, schema)


def assemble_sequences(
    pieces: DataFrame, capacity: int = CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Return one row per packed sequence with ``ids``, ``n_tokens``, ``doc_ids`` and ``offsets``.

    ``ids`` is padded to ``capacity`` unless ``n_tokens`` is a power of two, since those lengths
    can be batched without padding.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").cast("int").alias("n_tokens")
    )
    pad_length = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        capacity - F.col("n_tokens")
    )
    return sequences.select(
        "sequence_id",
        F.concat(
            F.flatten("pieces.ids"), F.array_repeat(F.lit(pad_id), pad_length)
        ).alias("ids"),
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )
