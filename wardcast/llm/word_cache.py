"""Encoding each distinct word once, for byte-level tokenizers that split by :data:`SPLIT_PATTERN`.

Under that pattern a new piece always begins at a space that is followed by anything but white
space. The text between two such places, a *word*, therefore has the same ids wherever it stands.
"""

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardcast.llm.arrays import (
    unflatten_bytes,
    unflatten_lists,
    flatten_bytes,
    flat_lists,
    iter_text_batches,
)

# Contractions; runs of letters, digits or symbols with an optional leading space; and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# These limit worker memory usage and do not affect the token ids.
CACHE_BYTES = 40 << 20
SLICE_BYTES = 10 << 20

# Lookup table for the UTF-8 lead bytes of Unicode whitespace characters.
_MAY_BE_SPACE = np.isin(np.arange(256), list(b"\t\n\v\f\r \xc2\xe1\xe2\xe3"))
_ID_LISTS = pa.list_(pa.int32())


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path to ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"Pass the folder that holds {name}, or name it in TOKENIZER_DIR."
        )
    return os.path.join(directory, name)


class WordCache:
    """Text encoder with an LRU word cache. Only cache misses are passed to ``encode_words``.

    Broadcast the instance so that each Python worker reuses its cache across tasks.
    """

    def __init__(self, encode_words: Callable[[pa.LargeBinaryArray], pa.ListArray]):
        self._encode_words = encode_words
        self._recent = pa.schema(
            {"word": pa.large_binary(), "ids": _ID_LISTS}
        ).empty_table()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Null texts produce no tokens."""
        chunks = [
            self._encode_slice(batch) for batch in iter_text_batches(texts, SLICE_BYTES)
        ]
        return pa.chunked_array(chunks, _ID_LISTS).combine_chunks()

    def _encode_slice(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = flatten_bytes(texts)
        word_offsets = _word_offsets(data, text_offsets)
        words = unflatten_bytes(data, word_offsets).dictionary_encode()
        ids, id_offsets = flat_lists(
            self._look_up(words.dictionary).take(words.indices)
        )
        return unflatten_lists(
            ids, id_offsets[np.searchsorted(word_offsets, text_offsets)]
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of the distinct ``words`` and mark them as most recently used."""
        word_indices = pc.index_in(self._recent["word"], words).fill_null(-1).to_numpy()
        is_hit = word_indices >= 0
        is_miss = np.ones(len(words), bool)
        is_miss[word_indices[is_hit]] = False

        misses = words.filter(is_miss)
        new_entries = pa.table(
            [misses, self._encode_words(misses)], schema=self._recent.schema
        )
        requested = pa.concat_tables(
            [self._recent.filter(is_hit), new_entries]
        ).combine_chunks()
        cache = pa.concat_tables(
            [requested, self._recent.filter(~is_hit)]
        ).combine_chunks()
        self._recent = cache[
            : len(cache) * CACHE_BYTES // max(cache.nbytes, CACHE_BYTES)
        ]

        input_positions = np.concatenate(
            [word_indices[is_hit], np.flatnonzero(is_miss)]
        )
        return requested["ids"].combine_chunks().take(np.argsort(input_positions))


def _word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    is_start = np.zeros(len(data) + 1, bool)
    space_offsets = np.flatnonzero(data[:-1] == ord(" "))
    is_start[space_offsets] = ~_MAY_BE_SPACE[data[space_offsets + 1]]
    # Don't split at a trailing space: the next byte belongs to a different text.
    is_start[text_offsets - 1] = False
    is_start[text_offsets] = True
    return np.flatnonzero(is_start)
