"""Byte-level byte-pair encoding (BPE) and decoding using a token rank file.

Text is pre-tokenised into pieces with :data:`~wardcast.llm.word_cache.SPLIT_PATTERN`. Within each
piece, the adjacent pair forming the lowest-ranked token is merged, leftmost first, until no merges
remain. A segment tree over byte positions keeps that pair at its root, and each merge updates three
leaves, so a piece of n bytes takes O(n log n) steps. Rows are processed independently, so duplicate
rows produce duplicate results and empty input produces empty output.
"""

import base64
from collections.abc import Iterator
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from wardcast.llm.arrays import (
    unflatten_bytes,
    unflatten_lists,
    flatten_bytes,
    flat_lists,
    lengths_to_offsets,
    concat_ranges,
)
from wardcast.llm.word_cache import SPLIT_PATTERN, WordCache

# Number of leaves processed per batch, sized to keep the segment trees in the CPU cache.
LEAVES_PER_BATCH = 1 << 16

_TOMBSTONE = -1
_NO_RANK = (1 << 31) - 1


class Vocabulary:
    """A mapping of tokens to ranks, which also serve as token ids. All 256 bytes must be tokens."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self._ranks = ranks
        self.byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        token_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(token_by_rank.get, range(max(token_by_rank) + 1)), pa.large_binary()
        )

    @classmethod
    def from_file(cls, path: str) -> "Vocabulary":
        """Load a vocabulary from a file with one Base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, texts: pa.LargeBinaryArray) -> pa.ListArray:
        split = regex.compile(SPLIT_PATTERN).findall
        matches = [split(text.decode(errors="replace")) for text in texts.to_pylist()]
        pieces = pa.array(
            chain.from_iterable(matches), pa.large_binary()
        ).dictionary_encode()
        ids, offsets = flat_lists(
            self._encode_pieces(pieces.dictionary).take(pieces.indices)
        )
        return unflatten_lists(
            ids, offsets[lengths_to_offsets(np.fromiter(map(len, matches), np.int64))]
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of ids to bytes, or to null if the list is null or contains an unknown id."""
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        flat_ids = ids.flatten().fill_null(_TOMBSTONE).to_numpy()
        tokens = self._tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens)))
        )
        is_valid = ids.is_valid().to_numpy(zero_copy_only=False)
        unknown_indices = pc.indices_nonzero(tokens.is_null()).to_numpy()
        is_valid[np.searchsorted(offsets, unknown_indices, "right") - 1] = False
        data, token_offsets = flatten_bytes(tokens)
        return pc.if_else(
            is_valid, unflatten_bytes(data, token_offsets[offsets]), None
        ).cast(pa.binary())

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of ids, or ``_NO_RANK`` (above all ranks) if it cannot merge."""
        pairs, ranks = self._pairs
        return ranks[pairs.get_indexer(left << 32 | right)]

    @cached_property
    def _pairs(self) -> tuple[pd.Index, np.ndarray]:
        ranks = self._ranks
        merge_ranks = {
            ranks[token[:split_at]] << 32 | ranks[token[split_at:]]: rank
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        }
        return pd.Index(list(merge_ranks), dtype=np.int64), np.array(
            [*merge_ranks.values(), _NO_RANK]
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        data, offsets = flatten_bytes(pieces)
        starts, lengths = offsets[:-1], np.diff(offsets)
        # Store each id at the position of its token's first byte.
        ids = np.full(len(data), _TOMBSTONE, np.int32)
        ids[starts] = pc.index_in(pieces, self._tokens).fill_null(_TOMBSTONE).to_numpy()
        is_token = ids[starts] != _TOMBSTONE

        widths = 1 << np.frexp(lengths)[1]
        for width in np.unique(widths[~is_token]).tolist():
            piece_indices = np.flatnonzero(~is_token & (widths == width))
            batch_size = max(1, LEAVES_PER_BATCH // width)
            for batch in np.split(
                piece_indices, range(batch_size, len(piece_indices), batch_size)
            ):
                positions = concat_ranges(starts[batch], lengths[batch])
                leaves = concat_ranges(np.arange(len(batch)) * width, lengths[batch])
                tokens = np.full(len(batch) * width, _TOMBSTONE)
                tokens[leaves] = self.byte_ids[data[positions]]
                ids[positions] = _MergeTrees(self, tokens, width).merge_all()[leaves]
        token_starts = np.flatnonzero(ids != _TOMBSTONE)
        return unflatten_lists(
            ids[token_starts], np.searchsorted(token_starts, offsets)
        )


class _MergeTrees:
    """A batch of segment trees of equal ``width``, one per piece, updated in lockstep.

    Each leaf stores the rank of the pair starting at its position, with the position in the low
    bits. Each internal node stores its subtree's minimum: the leftmost lowest-ranked pair. Pieces
    are shorter than ``width``, so each is followed by padding that prevents merges across pieces.
    """

    def __init__(self, vocabulary: Vocabulary, tokens: np.ndarray, width: int):
        positions = np.arange(len(tokens))
        self._pair_ranks = vocabulary.pair_ranks
        self._tokens = tokens
        self._next = np.roll(positions, -1)
        self._previous = np.roll(positions, 1)
        self._levels = [self._leaves(positions)]
        for _ in range(width.bit_length() - 1):
            self._levels.append(
                np.minimum(self._levels[-1][::2], self._levels[-1][1::2])
            )

    def merge_all(self) -> np.ndarray:
        """Apply all merges and return the token ids, each at the position of its first byte."""
        roots = self._levels[-1]
        while len(best_pairs := roots[roots < _NO_RANK << 32]):
            left = best_pairs & 0xFFFFFFFF
            right = self._next[left]
            self._tokens[left], self._tokens[right] = best_pairs >> 32, _TOMBSTONE
            self._next[left] = self._next[right]
            self._previous[self._next[left]] = left
            self._update(np.concatenate([self._previous[left], left, right]))
        return self._tokens

    def _leaves(self, positions: np.ndarray) -> np.ndarray:
        ranks = self._pair_ranks(
            self._tokens[positions], self._tokens[self._next[positions]]
        )
        return ranks << 32 | positions

    def _update(self, nodes: np.ndarray) -> None:
        values = self._leaves(nodes)
        for level in self._levels[:-1]:
            level[nodes] = values
            values = np.minimum(values, level[nodes ^ 1])
            nodes = nodes >> 1
        self._levels[-1][nodes] = values


def encode(
    docs: DataFrame, vocabulary: Vocabulary, output_col: str = "token_ids"
) -> DataFrame:
    """Add or replace ``output_col`` with the token ids of ``text``, without truncation or special tokens.

    Null or empty text produces an empty list. Every row is encoded, including duplicates, with no shuffle.
    """
    broadcast_cache = docs.sparkSession.sparkContext.broadcast(
        WordCache(vocabulary.encode)
    )

    @arrow_udf("array<int>")
    def bpe_encode(texts: pa.Array) -> pa.Array:
        return broadcast_cache.value.encode(texts)

    # Marked non-deterministic only to stop the optimiser re-running the UDF for each expression using the ids.
    return docs.withColumn(output_col, bpe_encode.asNondeterministic()("text"))


def decode(
    df: DataFrame, vocabulary: Vocabulary, output_col: str = "decoded"
) -> DataFrame:
    """Add or replace ``output_col`` with the bytes decoded from ``token_ids``.

    The output is binary because a token sequence may end mid-character. The result is null if the
    list is null, or contains a null or an unknown id.
    """
    broadcast_vocabulary = df.sparkSession.sparkContext.broadcast(vocabulary)

    @arrow_udf("binary")
    def bpe_decode(ids: pa.Array) -> pa.Array:
        return broadcast_vocabulary.value.decode(ids)

    return df.withColumn(output_col, bpe_decode("token_ids"))


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and ``decoded``, as from :func:`encode` followed by :func:`decode`.

    Both run in a single pass to avoid serialising the ids back to Python.
    """
    broadcast_codec = docs.sparkSession.sparkContext.broadcast(
        (WordCache(vocabulary.encode), vocabulary)
    )

    def encode_and_decode(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder, decoder = broadcast_codec.value
        for batch in batches:
            ids = encoder.encode(batch["text"])
            columns = {
                "doc_id": batch["doc_id"],
                "token_ids": ids,
                "decoded": decoder.decode(ids),
            }
            yield pa.record_batch(columns)

    texts_df = docs.select(col("doc_id").cast("long"), "text")
    return texts_df.mapInArrow(
        encode_and_decode, "doc_id long, token_ids array<int>, decoded binary"
    )
