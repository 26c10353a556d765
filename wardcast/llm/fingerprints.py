"""Context-triggered piecewise hashing (Kornblum, 2006): fuzzy fingerprints robust to local edits.

A rolling hash of the last few bytes triggers a chunk boundary about once every *block size* bytes.
Boundaries are content-defined, so an edit affects only the chunks it touches. Each chunk is hashed to
one character of a signature, and signatures with the same block size are compared by edit distance.

The fingerprint format is ``size:signature:signature``. The second signature uses twice the block size,
so texts of moderately different lengths still share a size. Every byte belongs to exactly one chunk
per signature. Both column functions operate row by row and need no shuffle.

Signatures are shortened uniformly across the text rather than truncated. Consecutive repeats are
capped at three. If that leaves too few chunks, the fingerprint starts at a smaller block size and adds
a signature for each doubling, so it is comparable with texts of either the original or the collapsed
length. If too many chunks remain, the block size is increased.

For text with very few distinct words, many block sizes produce the same chunks and the next produces
far too few. Those sizes count as one, and all but the first are written as ``=``. Long signatures are
also piecewise-hashed recursively, each level about half as long as the previous one. Levels are
comma-separated, and oversized ones are left blank. Only matching sizes and levels are compared.
"""

import re
import string
import zlib
from collections.abc import Iterator
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from wardcast.llm.arrays import to_binary_array

ROLLING_WINDOW_SIZE = 7
MIN_BLOCK_SIZE = 3
# The block size is chosen to target between TARGET_CHUNKS / 2 and TARGET_CHUNKS chunks.
TARGET_CHUNKS = 64
MAX_SIGNATURE_LENGTH = 2 * TARGET_CHUNKS
# Require a common substring of this length to rule out chance matches. Lowered for short signatures.
MIN_COMMON_SUBSTRING = 7
# Bounds memory use for long texts. Does not affect the fingerprint.
BYTES_PER_BATCH = 1 << 16

_BASE64_ALPHABET = (
    string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"
).encode()
_SAME_MARKER = "="
# 2 ** 64 divided by the golden ratio, the standard multiplicative hashing constant.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
# Match multi-character repeats, because a repeated line can span several chunks.
_TRIPLE_REPEAT = re.compile(rf"(.{{1,{TARGET_CHUNKS}}}?)\1\1")
_LONG_REPEAT = re.compile(rf"{_TRIPLE_REPEAT.pattern}\1++")
_FINGERPRINT = re.compile(r"([0-9]{1,18}):([^:]*(?::[^:]*)+)")


def piecewise_hash(text: Column | str) -> Column:
    """Compute the fingerprint of the full text. Null text is treated as empty and produces ``3::``.

    As with any column function, duplicate rows produce duplicate results and empty input produces none.
    """

    @arrow_udf("string")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(fingerprint_of, to_binary_array(texts).to_pylist()), pa.string()
        )

    return compute_fingerprints(text)


def fingerprint_similarity(first: Column | str, second: Column | str) -> Column:
    """Score the similarity of two fingerprints: 1 if equal, 0 if unrelated or no block size is shared.

    Returns null if either input is null or malformed.
    """

    @arrow_udf("double")
    def compute_similarities(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            map(likeness_of, left.to_pylist(), right.to_pylist()), pa.float64()
        )

    return compute_similarities(first, second)


def fingerprint_of(text: bytes) -> str:
    block_size = MIN_BLOCK_SIZE
    while block_size * TARGET_CHUNKS < len(text):
        block_size *= 2
    while (
        sum(1 for _ in _iter_chunk_boundaries(text, block_size)) < TARGET_CHUNKS // 2
        and block_size > MIN_BLOCK_SIZE
    ):
        block_size //= 2
    signatures = [
        _compute_signature(text, block_size),
        _compute_signature(text, 2 * block_size),
    ]
    while (
        len(signatures[0]) > MAX_SIGNATURE_LENGTH
        and len(signatures[1]) >= TARGET_CHUNKS // 2
    ):
        block_size *= 2
        signatures = [signatures[1], _compute_signature(text, 2 * block_size)]
    while len(signatures[-1]) > 1:
        next_signature = _compute_signature(text, block_size << len(signatures))
        if signatures[-1] not in (signatures[0], next_signature):
            break
        signatures.append(next_signature)
    # Collapse repeats before checking the length, so they do not hide a lack of chunks in the rest of the text.
    while (
        len(_TRIPLE_REPEAT.sub(r"\1", signatures[0])) < TARGET_CHUNKS // 2
        and block_size > MIN_BLOCK_SIZE
    ):
        block_size //= 2
        signatures.insert(0, _compute_signature(text, block_size))
    pairs = pairwise(["", *signatures])
    return ":".join(
        [
            str(block_size),
            *(
                _SAME_MARKER if b and a == b else _condense_signature(b)
                for a, b in pairs
            ),
        ]
    )


def likeness_of(first: str | None, second: str | None) -> float | None:
    first_by_size = _parse_fingerprint(first)
    second_by_size = _parse_fingerprint(second)
    if not first_by_size or not second_by_size:
        return None
    if first == second:
        return 1.0
    # Use the two smallest shared block sizes. At larger ones, a shared repeat would outweigh the few other chunks.
    block_sizes = sorted(first_by_size.keys() & second_by_size)[:2]
    return max(
        (
            _compare_signatures(first_by_size[size], second_by_size[size])
            for size in block_sizes
        ),
        default=0.0,
    )


def edit_distance(first: str, second: str) -> int:
    """Return the insertion/deletion edit distance between two strings. A substitution costs 2.

    Uses a bit-parallel algorithm that packs each dynamic programming row into one integer (Hyyrö, 2004).
    """
    char_masks = dict.fromkeys(first + second, 0)
    for position, character in enumerate(first):
        char_masks[character] |= 1 << position
    unmatched = full_mask = (1 << len(first)) - 1
    for character in second:
        matches = unmatched & char_masks[character]
        unmatched = (unmatched + matches | unmatched - matches) & full_mask
    return 2 * unmatched.bit_count() + len(second) - len(first)


def _rolling_hashes(text: bytes) -> np.ndarray:
    """Return a 64-bit multiplicative hash of the window ending at each byte, read as a base-256 number.

    An overlapping strided view computes all windows at once rather than incrementally.
    """
    windows = np.ndarray(len(text), "<u8", bytes(7) + text, strides=1) >> 8 * (
        8 - ROLLING_WINDOW_SIZE
    )
    return (windows + 1) * _HASH_MULTIPLIER


def _iter_chunk_boundaries(text: bytes, block_size: int) -> Iterator[int]:
    for start in range(0, len(text), BYTES_PER_BATCH):
        overlap = min(start, ROLLING_WINDOW_SIZE - 1)
        hashes = _rolling_hashes(text[start - overlap : start + BYTES_PER_BATCH])[
            overlap:
        ]
        yield from (start + 1 + np.flatnonzero(hashes < 2**64 // block_size)).tolist()


def _compute_signature(text: bytes, block_size: int) -> str:
    bounds = pairwise(chain([0], _iter_chunk_boundaries(text, block_size), [len(text)]))
    chunks = (text[start:end] for start, end in bounds if start < end)
    signature = bytes(_BASE64_ALPHABET[zlib.crc32(chunk) & 63] for chunk in chunks)
    return _LONG_REPEAT.sub(r"\1\1\1", signature.decode())


def _condense_signature(signature: str) -> str:
    """Rehash a long signature into shorter levels. Signatures within 2x in length always share a level."""
    levels = [signature]
    while len(levels[-1]) > TARGET_CHUNKS:
        levels.append(_compute_signature(levels[-1].encode(), 2))
    return ",".join(
        level if len(level) <= MAX_SIGNATURE_LENGTH else "" for level in levels
    )


def _parse_fingerprint(fingerprint: str | None) -> dict[int, list[str]]:
    match = _FINGERPRINT.fullmatch(fingerprint or "")
    signatures = match[2].split(":") if match else []
    signatures = accumulate(
        signatures,
        lambda previous, current: previous if current == _SAME_MARKER else current,
    )
    return {
        int(match[1]) << n: levels.split(",") for n, levels in enumerate(signatures)
    }


def _compare_signatures(first_levels: list[str], second_levels: list[str]) -> float:
    """Return the similarity of two signatures at the finest level present in both."""
    first, second = next(filter(all, zip(first_levels, second_levels)), ("", ""))
    min_match = min(MIN_COMMON_SUBSTRING, 1 + min(len(first), len(second)) // 4)
    if not any(
        first[start : start + min_match] in second
        for start in range(len(first) - min_match + 1)
    ):
        return 0.0
    return 1 - edit_distance(first, second) / (len(first) + len(second))
