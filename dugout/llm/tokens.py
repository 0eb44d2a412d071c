"""Convert texts to token ids, caching the encoding of each distinct word."""

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from dugout.llm.words import RaggedArray

_TOKEN_IDS_TYPE = pa.large_list(pa.uint32())
_REMEMBERED_BYTES = 1 << 25
_WORDS_PER_CALL = 64
_SEPARATOR = "^"
_SPACING_PROBE = " One  two,\tthree's\n\n4 56 \r\n(é)\x0b.\x0c中 ^ end "


class Encoder:
    """Encodes text using a ``tokenizers`` definition, without adding special tokens.

    If the tokenizer discards whitespace, a text's ids are the concatenation of its words' ids,
    which are kept in a size-bounded cache. Otherwise each text is tokenized in full.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        probes = [_SEPARATOR, _SPACING_PROBE, *_SPACING_PROBE.split()]
        self._divider, text_ids, *word_ids = self._tokenize(probes)
        self._by_words = len(self._divider) == 1 and text_ids == sum(word_ids, [])
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], _TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return each text's token ids as uint32. Null is treated as empty."""
        texts = texts.fill_null("")
        if not self._by_words:
            ids = pa.array(self._tokenize(texts.to_pylist()), _TOKEN_IDS_TYPE)
            return RaggedArray(ids.values.to_numpy(), ids.offsets.to_numpy())
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = pc.dictionary_encode(words.values)
        ids = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        # Arrays grow with each call, and Arrow would otherwise not return the old ones to the OS.
        pa.default_memory_pool().release_unused()
        return RaggedArray(
            ids.values.to_numpy(), ids.offsets.to_numpy()[words.offsets.to_numpy()]
        )

    def _tokenize(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up token ids for distinct words, tokenizing and caching any misses.

        A full cache evicts its newer half, since older entries tend to be more frequent words.
        """
        while self._known.nbytes + self._known_ids.nbytes > _REMEMBERED_BYTES:
            half = len(self._known) // 2
            self._known, self._known_ids = self._known[:half], self._known_ids[:half]
        word_idx = pc.index_in(self._known, words)
        cache_idx = np.full(len(words), -1)
        cache_idx[word_idx.drop_null().to_numpy()] = pc.indices_nonzero(
            word_idx.is_valid()
        )
        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(self._known) + np.arange(len(misses))
        new = words.take(misses)
        batches = (
            new[i : i + _WORDS_PER_CALL] for i in range(0, len(new), _WORDS_PER_CALL)
        )
        new_ids = [self._tokenize_words(batch.to_pylist()) for batch in batches]
        self._known = pa.concat_arrays([self._known, new])
        self._known_ids = pa.concat_arrays([self._known_ids, *new_ids])
        return self._known_ids.take(cache_idx)

    def _tokenize_words(self, words: list[str]) -> pa.Array:
        """Tokenize words as one delimited string, which is much faster than many short strings.

        Falls back to tokenizing each word separately if any word contains the separator.
        """
        ids = np.array(
            self._tokenize([f" {_SEPARATOR} ".join(["", *words, ""])])[0], np.uint32
        )
        separator_idx = np.flatnonzero(ids == self._divider)
        if len(separator_idx) != len(words) + 1:
            return pa.array(self._tokenize(words), _TOKEN_IDS_TYPE)
        offsets = separator_idx - np.arange(len(separator_idx))
        return pa.LargeListArray.from_arrays(offsets, ids[ids != self._divider])


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> Encoder:
    """Return an encoder cached per Python worker and reused across tasks.

    Tokenizer parallelism is disabled by default because Spark already parallelizes the work.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)
