"""Greedy string tiling with running Karp-Rabin hashes (Wise, 1993)."""

from collections import defaultdict, deque
from typing import NamedTuple

import numpy as np

from dugout.llm.words import KarpRabin


class Tile(NamedTuple):
    """A token span shared by an item and a document, with zero-based start offsets."""

    item_start: int
    doc_start: int
    length: int


class _TokenSequence:
    """A token sequence that tracks which tokens are covered by a tile."""

    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens
        self.marked = np.zeros(len(tokens), bool)
        self._hashes = KarpRabin(tokens)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and hashes of all windows of ``length`` unmarked tokens."""
        marked_cumsum = np.concatenate([[0], np.cumsum(self.marked)])
        starts = np.flatnonzero(marked_cumsum[length:] == marked_cumsum[:-length])
        return starts, self._hashes.between(starts, starts + length)

    def is_free(self, start: int, length: int) -> bool:
        return not self.marked[start : start + length].any()


def greedy_tiles(
    item_tokens: np.ndarray, doc_tokens: np.ndarray, min_length: int
) -> list[Tile]:
    """Mark the longest unmarked common stretch, again and again, down to ``min_length`` tokens.

    No token of either side lies in two tiles, and the tiles may come in any order in the document.
    Of equally long matches, the earliest in the item is taken, with the earliest in the document.
    """
    item = _TokenSequence(item_tokens)
    doc = _TokenSequence(doc_tokens)
    tiles = []
    length = min(len(item_tokens), len(doc_tokens)) + 1
    while length := _longest_match(item, doc, min_length, length - 1):
        tiles += _mark_matches(item, doc, length)
    return tiles


def _longest_match(
    item: _TokenSequence, doc: _TokenSequence, low: int, high: int
) -> int:
    """Return the longest match length in [``low``, ``high``], or 0 if there is none.

    Binary search is valid because every match contains matches of all shorter lengths.
    """
    best_length = 0
    while low <= high:
        length = (low + high) // 2
        item_hashes = item.windows(length)[1]
        if len(item_hashes) and _isin_sorted(doc.windows(length)[1], item_hashes).any():
            best_length, low = length, length + 1
        else:
            high = length - 1
    return best_length


def _mark_matches(item: _TokenSequence, doc: _TokenSequence, length: int) -> list[Tile]:
    (item_starts, item_hashes), (doc_starts, doc_hashes) = item.windows(
        length
    ), doc.windows(length)
    hits = _isin_sorted(doc_hashes, item_hashes)
    doc_starts_by_hash = defaultdict(deque)
    for key, start in zip(doc_hashes[hits].tolist(), doc_starts[hits].tolist()):
        doc_starts_by_hash[key].append(start)

    tiles = []
    for key, item_start in zip(item_hashes.tolist(), item_starts.tolist()):
        while doc_starts_by_hash[key] and item.is_free(item_start, length):
            doc_start = doc_starts_by_hash[key].popleft()
            item_span = slice(item_start, item_start + length)
            doc_span = slice(doc_start, doc_start + length)
            if (
                doc.is_free(doc_start, length)
                and (item.tokens[item_span] == doc.tokens[doc_span]).all()
            ):
                item.marked[item_span] = doc.marked[doc_span] = True
                tiles.append(Tile(item_start, doc_start, length))
    return tiles


def _isin_sorted(values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    targets = np.sort(targets)
    return targets.take(np.searchsorted(targets, values), mode="clip") == values
