"""Encode texts as token ids with a pretrained tokenizer, caching the ids of frequent words."""

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Token ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Per-worker cache limits: number of words, and bytes per word.
_MAX_CACHED_WORDS = 400_000
_MAX_CACHED_WORD_LENGTH = 40

# Uncached words are encoded in batches of this size, each word followed by a single-token separator.
_WORDS_PER_CALL = 256
_SEPARATOR = "~"

_SPACING_PROBE = " Two  words,\tit's 12 .\n\nNaïve\r\nend "


class Encoder:
    """Tokenizer loaded from a JSON `definition`, with no special tokens, padding or truncation."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[str, bytes] = {}
        # Words can be encoded independently only if whitespace between them does not affect the ids.
        probe_ids, *word_ids = self._encode_each(
            [_SPACING_PROBE, *_SPACING_PROBE.split()]
        )
        self._divider_ids = self._ids_of(_SEPARATOR)
        self._by_word = probe_ids == b"".join(word_ids) and len(self._divider_ids) == 1

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token ids packed as `ID_TYPE`; nulls become empty bytes."""
        texts = texts.fill_null("")
        if not self._by_word:
            return self._encode_each(texts.to_pylist())
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        ids = pa.array(self._recall(words), pa.binary()).take(words.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids), b""
        ).to_pylist()

    def _recall(self, words: pa.DictionaryArray) -> np.ndarray:
        """Return each distinct word's ids, caching short repeated words until the cache is full."""
        distinct = words.dictionary.to_numpy(zero_copy_only=False)
        ids = np.fromiter(map(self._known.get, distinct), object, len(distinct))
        is_cache_miss = np.equal(ids, None)
        ids[is_cache_miss] = np.fromiter(
            self._encode_words(distinct[is_cache_miss].tolist()), object
        )
        is_short = (
            pc.binary_length(words.dictionary).to_numpy() <= _MAX_CACHED_WORD_LENGTH
        )
        cacheable = np.flatnonzero(
            is_cache_miss & is_short & (np.bincount(words.indices) > 1)
        )
        to_cache = cacheable[: _MAX_CACHED_WORDS - len(self._known)]
        self._known.update(zip(distinct[to_cache], ids[to_cache]))
        return ids

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        for batch_start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[batch_start : batch_start + _WORDS_PER_CALL]
            ids = self._ids_of(f" {_SEPARATOR} ".join([*batch, ""]))
            ends = (
                np.flatnonzero(ids == self._divider_ids) * ID_TYPE.itemsize
            ).tolist()
            if len(ends) > len(batch):
                # A word contains the separator, so fall back to encoding one word at a time.
                yield from self._encode_each(batch)
                continue
            data, start = ids.tobytes(), 0
            for end in ends:
                yield data[start:end]
                start = end + ID_TYPE.itemsize

    def _encode_each(self, texts: list[str]) -> list[bytes]:
        return [self._ids_of(text).tobytes() for text in texts]

    def _ids_of(self, text: str) -> np.ndarray:
        (encoded,) = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoded.ids, ID_TYPE)


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> Encoder:
    """Return the process-wide encoder, so that its word cache is reused across tasks."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)
