"""MinHash signatures and a sequential Bayesian test for pruning candidate pairs.

The test is BayesLSH-Lite (Satuluri and Parthasarathy, VLDB 2012). Two signatures are compared one
batch of hashes at a time. A pair is pruned as soon as the posterior probability that it meets the
threshold falls below the accepted miss probability; the remaining pairs are verified against their
full shingle sets.

Verification starts with *parity bitmaps*, the bitmap filter of Sandes, Teodoro and Melo (2020).
They give a guaranteed upper bound on set overlap, so most pairs just below the threshold are
rejected without comparing their full sets.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa

from dugout.llm.words import (
    RaggedArray,
    hash_shingles,
    hash_words,
    mix,
    random_numbers,
    sorted_set,
)

# Signatures store one byte per MinHash value, so different values collide with this probability.
_RANDOM_MATCH_PROBABILITY = 1 / 256
_POSTERIOR_CELLS = 2000
_PARITY_BITS = 1024


def parity(shingles: np.ndarray) -> bytes:
    """Assign shingles to bins and return a bitmap marking the bins with an odd count."""
    bins = (shingles % _PARITY_BITS).view(np.int64)
    return np.packbits(np.bincount(bins, minlength=_PARITY_BITS) & 1).tobytes()


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash LSH settings for near-duplicate detection.

    Two texts match if the Jaccard similarity of their sets of ``shingle_words``-word shingles is
    at least ``threshold``. ``miss_probability`` is both the maximum false negative rate of LSH
    banding for a pair at the threshold and the posterior below which a pair is pruned. More similar
    pairs are missed far less often, and false positives arise only from 64-bit hash collisions.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_probability: float = 1e-6
    hashes: int = 256
    hashes_per_batch: int = 32

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.miss_probability < 1):
            raise ValueError("threshold and miss_probability must lie between 0 and 1")
        if self.hashes % self.hashes_per_batch:
            raise ValueError("hashes must be a multiple of hashes_per_batch")
        if self._bands_needed(1) > self.hashes:
            raise ValueError("too few hashes for this threshold and miss probability")

    def _bands_needed(self, width: int) -> int:
        return math.ceil(
            math.log(self.miss_probability) / math.log1p(-(self.threshold**width))
        )

    @cached_property
    def band_width(self) -> int:
        """The largest number of hashes per band that still allows the required number of bands."""
        width = 1
        while (width + 1) * self._bands_needed(width + 1) <= self.hashes:
            width += 1
        return width

    @cached_property
    def bands(self) -> int:
        return self._bands_needed(self.band_width)

    @cached_property
    def fewest_agreements(self) -> list[int]:
        """The minimum total hash matches to keep a pair after each batch, under a uniform prior."""
        edges = np.union1d(np.linspace(0, 1, _POSTERIOR_CELLS + 1), [self.threshold])
        similarity = (edges[:-1] + edges[1:]) / 2
        match_prob = similarity + (1 - similarity) * _RANDOM_MATCH_PROBABILITY
        min_matches = []
        for compared in range(
            self.hashes_per_batch, self.hashes + 1, self.hashes_per_batch
        ):
            matches = np.arange(compared + 1)[:, None]
            log_lik = matches * np.log(match_prob) + (compared - matches) * np.log1p(
                -match_prob
            )
            mass = np.exp(log_lik - log_lik.max(axis=1, keepdims=True)) * np.diff(edges)
            tail_prob = mass[:, similarity >= self.threshold].sum(axis=1) / mass.sum(
                axis=1
            )
            min_matches.append(int(np.argmax(tail_prob >= self.miss_probability)))
        return min_matches

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def reached(self, overlap, total):
        """Test whether overlap / total meets the threshold. Accepts integers, arrays or columns."""
        return overlap * self._ratio.denominator >= total * self._ratio.numerator

    def shingles(self, texts: pa.Array) -> RaggedArray:
        return hash_shingles(hash_words(texts), self.shingle_words)

    def sketch(self, texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
        """Return each text's sorted shingle set and its MinHash signature as a row of bytes."""
        shingles = self.shingles(texts)
        non_empty = shingles.sizes > 0
        values = shingles.values.astype(np.uint32)
        starts = shingles.bounds[:-1][non_empty]
        permuted = np.empty_like(values)
        minima = np.empty((self.hashes, len(starts)), np.uint32)
        for row, multiplier in zip(
            minima, random_numbers(self.hashes).astype(np.uint32) | 1
        ):
            np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts, out=row
            )
        signatures = np.zeros((len(shingles), self.hashes), np.uint8)
        signatures[non_empty] = mix(minima.astype(np.uint64)).astype(np.uint8).T
        return [sorted_set(doc_shingles) for doc_shingles in shingles], signatures

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per signature and band. Identical bands get the same key."""
        banded = signatures[:, : self.bands * self.band_width].astype(np.uint64)
        return banded.reshape(-1, self.bands, self.band_width) @ random_numbers(
            self.band_width
        )

    def prune(
        self, signatures: np.ndarray, query_idx: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the candidates that pass every Bayesian test batch against row ``query_idx``."""
        matches = np.zeros(len(candidates), np.int64)
        for i, min_matches in enumerate(self.fewest_agreements):
            if not len(candidates):
                break
            batch = slice(i * self.hashes_per_batch, (i + 1) * self.hashes_per_batch)
            matches += (
                signatures[candidates, batch] == signatures[query_idx, batch]
            ).sum(axis=1)
            keep_mask = matches >= min_matches
            candidates = candidates[keep_mask]
            matches = matches[keep_mask]
        return candidates

    def may_reach(
        self,
        parities: np.ndarray,
        sizes: np.ndarray,
        query_idx: int,
        candidates: np.ndarray,
    ) -> np.ndarray:
        """Return the candidates that pass the parity bitmap filter against row ``query_idx``.

        Each differing bit implies at least one shingle in the symmetric difference of the sets.
        """
        hamming = np.bitwise_count(parities[candidates] ^ parities[query_idx]).sum(
            1, dtype=np.int64
        )
        size_sums = sizes[candidates] + sizes[query_idx]
        return candidates[self.reached(size_sums - hamming, size_sums + hamming)]

    def verify(
        self, query_set: np.ndarray, candidate_sets: list[np.ndarray]
    ) -> np.ndarray:
        """Test whether each sorted, non-empty set meets the threshold against ``query_set``."""
        sizes = np.array([len(candidate) for candidate in candidate_sets])
        flattened = np.concatenate(candidate_sets)
        in_query = (
            query_set.take(np.searchsorted(query_set, flattened), mode="clip")
            == flattened
        )
        overlap = np.add.reduceat(in_query, np.cumsum(sizes) - sizes, dtype=np.int64)
        return self.reached(overlap, len(query_set) + sizes - overlap)
