"""Compact MinHash fingerprints for estimating the Jaccard similarity of two texts.

Each word shingle is hashed once and assigned to one bin, which keeps its minimum (one-permutation
hashing). An empty bin copies the first non-empty bin in its own probe sequence (optimal
densification; Shrivastava, ICML 2017). Only a few low-order bits of each bin are stored, and the
estimate is corrected for random collisions (b-bit MinHash; Li and König, WWW 2010).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from dugout.llm.batches import make_text_udf
from dugout.llm.words import hash_shingles, hash_words, mix, random_numbers

_EMPTY = np.iinfo(np.uint64).max
_TEXTS_PER_BATCH = 512
_PROBES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class Fingerprinter:
    """Computes fingerprints of ``bins * bits`` bits, comparable only under identical settings.

    Words are split on ASCII whitespace and A-Z is lowercased. A text shorter than a shingle counts
    as one shingle. Null, empty and blank texts get the all-zero fingerprint. Identical texts get
    identical fingerprints regardless of row position, and an empty table yields none. Long texts
    are not truncated; memory use is about 40 bytes per word.
    """

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self):
        if (
            self.bits not in (1, 2, 4, 8, 16)
            or self.bins < 1
            or self.bins * self.bits % 64
        ):
            raise ValueError(
                "bits must be 1, 2, 4, 8 or 16, and the bins must fill 64-bit words"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Return the fingerprint of the full text, packed into an array of longs."""
        return make_text_udf(self.pack, "array<long>")(text)

    def similarity(self, left: Column | str, right: Column | str) -> Column:
        """Estimate Jaccard similarity, from 0 to 1. Identical fingerprints score 1."""
        low_bit_mask = np.uint64(
            sum(1 << shift for shift in range(0, 64, self.bits))
        ).view(np.int64)

        def count_differing_bins(a: Column, b: Column) -> Column:
            differences = a.bitwiseXOR(b)
            for step in range(self.bits.bit_length() - 1):
                differences = differences.bitwiseOR(
                    F.shiftrightunsigned(differences, 1 << step)
                )
            return F.bit_count(differences.bitwiseAND(int(low_bit_mask)))

        num_differing = F.aggregate(
            F.zip_with(left, right, count_differing_bins), F.lit(0), _add
        )
        corrected = 1 - num_differing / (self.bins * (1 - 2.0**-self.bits))
        return F.greatest(corrected, F.lit(0.0))

    def pack(self, texts: pa.Array) -> pa.Array:
        """Compute bit-packed fingerprints for an Arrow array of texts."""
        batches = (
            texts[start : start + _TEXTS_PER_BATCH]
            for start in range(0, len(texts), _TEXTS_PER_BATCH)
        )
        low_bits = np.concatenate([self._low_bits(batch) for batch in batches])
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        words = np.zeros(low_bits.size // len(shifts), np.uint64)
        for column, shift in zip(low_bits.reshape(-1, len(shifts)).T, shifts):
            words |= column << shift
        return pa.FixedSizeListArray.from_arrays(
            words.view(np.int64), self.bins // len(shifts)
        )

    def _low_bits(self, texts: pa.Array) -> np.ndarray:
        shingles = hash_shingles(hash_words(texts), self.shingle_words)
        min_hashes = np.full((len(texts), self.bins), _EMPTY)
        flat_indices = shingles.owners * self.bins + self._bin(shingles.values)
        np.minimum.at(min_hashes.ravel(), flat_indices, shingles.values)
        has_shingles = shingles.sizes > 0
        low_bits = np.zeros(min_hashes.shape, np.uint16)
        # Salt each bin so that a value copied into several bins yields independent low bits.
        salted = mix(
            self._densify(min_hashes[has_shingles]) ^ random_numbers(self.bins)
        )
        low_bits[has_shingles] = salted & ((1 << self.bits) - 1)
        return low_bits

    def _bin(self, hashes: np.ndarray) -> np.ndarray:
        return (((hashes >> 32) * self.bins) >> 32).view(np.int64)

    def _densify(self, min_hashes: np.ndarray) -> np.ndarray:
        """Fill empty bins, trying more probes each round. Every row must have a non-empty bin."""
        filled = min_hashes != _EMPTY
        rows, bins = np.nonzero(~filled)
        num_tried = 0
        while len(rows):
            num_probes = max(1, min(num_tried + 1, _PROBES_PER_BATCH // len(rows)))
            attempts = np.arange(num_tried, num_tried + num_probes, dtype=np.uint64)
            probes = self._bin(mix(random_numbers(self.bins)[:, None] + attempts))[bins]
            source_bins = probes[
                np.arange(len(rows)), filled[rows[:, None], probes].argmax(axis=1)
            ]
            min_hashes[rows, bins] = min_hashes[rows, source_bins]
            pending = ~filled[rows, source_bins]
            rows = rows[pending]
            bins = bins[pending]
            num_tried = num_tried + num_probes
        return min_hashes


def _add(total: Column, value: Column) -> Column:
    return total + value


def as_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    hex_words = F.transform(fingerprint, lambda word: F.lpad(F.hex(word), 16, "0"))
    return F.lower(F.array_join(hex_words, ""))
