"""A minimal perfect hash function for 128-bit keys, using about five bits per key.

The construction follows Limasset et al. (2017). Keys are hashed into a bit array. Keys without a
collision set their bit, and colliding keys are rehashed into a smaller array at the next level. A
key's slot is the rank of its bit, i.e. the number of set bits before it.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from wardcast.llm.arrays import lengths_to_offsets

_BITS_PER_KEY_AND_LEVEL = 2
_MAX_LEVELS = 200


@dataclass(frozen=True)
class PerfectHash:
    """A one-to-one mapping of n distinct keys (rows of two uint64 words) onto 0..n-1."""

    level_sizes: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> "PerfectHash":
        levels = []
        while len(keys):
            if len(levels) == _MAX_LEVELS:
                raise ValueError("The keys of a perfect hash must be distinct.")
            size = -(-len(keys) * _BITS_PER_KEY_AND_LEVEL // 64) * 64
            positions = _bit_position(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~levels[-1][positions]]
        words = np.packbits(
            np.concatenate([np.zeros(0, bool), *levels]), bitorder="little"
        )
        return cls(
            np.array([len(level) for level in levels], np.int64), words.view("<u8")
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. Unknown keys map to an arbitrary slot or -1."""
        slots = np.full(len(keys), -1)
        pending, bit_offset = np.arange(len(keys)), 0
        for level, size in enumerate(self.level_sizes.tolist()):
            word_idx, shift = np.divmod(
                bit_offset + _bit_position(keys[pending], level, size), 64
            )
            prefix_bits = self.words[word_idx] << (63 - shift).astype(np.uint64)
            is_set = prefix_bits >> 63 == 1
            slots[pending[is_set]] = (
                self._ranks[word_idx] + np.bitwise_count(prefix_bits) - 1
            )[is_set]
            pending = pending[~is_set]
            bit_offset = bit_offset + size
        return slots

    @cached_property
    def _ranks(self) -> np.ndarray:
        return lengths_to_offsets(np.bitwise_count(self.words))


def _bit_position(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (_splitmix64(_splitmix64(keys[:, 0] + level) ^ keys[:, 1]) % size).astype(
        np.int64
    )


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function (Steele et al., 2014)."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31
