"""Vectorized 64-bit hashing of words and word shingles for batches of texts.

Texts of any length are processed in slices, so hashing needs little memory beyond the eight bytes
per hash.
"""

import re
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash

from dugout.llm.batches import SLICE_BYTES, flatten_to_bytes

WHITESPACE = b" \t\n\x0b\x0c\r"

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Words up to this length use a vectorized hash, eight bytes at a time; longer words use XXH3.
_SHORT_WORD_BYTES = 32
_LOWER_CASE = bytes(range(256)).lower()
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_SHINGLES_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class RaggedArray:
    """One variable-length array per text, with text i at ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self):
        bounds = self.bounds.tolist()
        return (self.values[start:stop] for start, stop in zip(bounds, bounds[1:]))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each value belongs to."""
        return np.repeat(np.arange(len(self)), self.sizes)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def random_numbers(count: int) -> np.ndarray:
    """Return a pseudorandom 64-bit sequence that is stable across machines and releases."""
    return mix(np.arange(1, count + 1, dtype=np.uint64) * np.uint64(_GOLDEN_GAMMA))


def _powers(count: int) -> list[np.ndarray]:
    bases = _GOLDEN_GAMMA, pow(_GOLDEN_GAMMA, -1, 1 << 64)
    return [np.cumprod(np.full(count + 1, base, np.uint64)) for base in bases]


_cached_powers = cache(_powers)


class KarpRabin:
    """Polynomial rolling hash that hashes any slice of a 64-bit integer array in constant time.

    Certain slices of a thousand or more values collide, so verify long matches by comparing values.
    """

    def __init__(self, values: np.ndarray):
        count = len(values)
        powers, self._inverses = (
            _cached_powers(SLICE_BYTES) if count <= SLICE_BYTES else _powers(count)
        )
        self._running = np.zeros(count + 1, np.uint64)
        np.multiply(values, powers[:count], out=self._running[1:])
        np.cumsum(self._running, out=self._running)

    def between(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Hash each ``[start, stop)`` slice. Equal slices get equal hashes at any position."""
        return mix(
            (self._running[stops] - self._running[starts]) * self._inverses[starts]
        )


def hash_words(texts: pa.Array, separators: bytes = WHITESPACE) -> RaggedArray:
    """Hash every word in each text after ASCII lowercasing. Null texts have no words."""
    data, bounds = flatten_to_bytes(texts)
    word_byte_table = bytes(byte not in separators for byte in range(256))
    separator_pattern = re.compile(b"[%b]|\\Z" % re.escape(separators))
    hashes = [np.zeros(0, np.uint64)]
    word_bounds = np.zeros(len(bounds), np.int64)
    start = 0
    while start < len(data):
        stop = separator_pattern.search(data, start + SLICE_BYTES).start()
        content = data[start:stop].tobytes()
        text_bounds = np.clip(bounds - start, 0, stop - start)
        in_word = np.frombuffer(b"\0%b\0" % content.translate(word_byte_table), bool)
        continues_word = in_word[:-1] & in_word[1:]
        continues_word[text_bounds] = False
        starts = np.flatnonzero(in_word[1:] & ~continues_word)
        stops = np.flatnonzero(in_word[:-1] & ~continues_word)
        hashes.append(_hash_byte_ranges(content.translate(_LOWER_CASE), starts, stops))
        word_bounds = word_bounds + np.searchsorted(starts, text_bounds)
        start = stop
    return RaggedArray(np.concatenate(hashes), word_bounds)


def _hash_byte_ranges(
    content: bytes, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    uint64_view = np.ndarray(len(content), "<u8", content + bytes(7), strides=(1,))
    lengths = stops - starts
    hashes = lengths.view(np.uint64) * np.uint64(_GOLDEN_GAMMA)
    pending = slice(None)
    for offset in range(0, _SHORT_WORD_BYTES, 8):
        masks = _BYTE_PREFIX_MASKS.take(lengths[pending] - offset, mode="clip")
        hashes[pending] = mix(
            hashes[pending] ^ (uint64_view[starts[pending] + offset] & masks)
        )
        pending = np.flatnonzero(lengths > offset + 8)
    for index in pending.tolist():
        hashes[index] = xxhash.xxh3_64_intdigest(content[starts[index] : stops[index]])
    return hashes


def hash_shingles(words: RaggedArray, shingle_size: int) -> RaggedArray:
    """Hash every shingle of ``shingle_size`` consecutive words, in order.

    A shorter text produces a single shingle of all its words. A text with no words produces none.
    """
    word_counts = words.sizes
    bounds = np.concatenate(
        [[0], np.cumsum(np.maximum(word_counts - shingle_size + 1, word_counts > 0))]
    )
    hashes = np.empty(bounds[-1], np.uint64)
    for batch_start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        batch_stop = min(batch_start + _SHINGLES_PER_BATCH, len(hashes))
        shingle_counts = np.diff(np.clip(bounds, batch_start, batch_stop))
        starts = np.arange(batch_start, batch_stop) + np.repeat(
            words.bounds[:-1] - bounds[:-1], shingle_counts
        )
        stops = starts + np.repeat(
            np.minimum(word_counts, shingle_size), shingle_counts
        )
        rolling_hash = KarpRabin(words.values[starts[0] : stops[-1]])
        hashes[batch_start:batch_stop] = rolling_hash.between(
            starts - starts[0], stops - starts[0]
        )
    return RaggedArray(hashes, bounds)


def sorted_set(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first[1:])
    return sorted_values[is_first]
