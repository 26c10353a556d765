"""Split-block Bloom filter (Putze, Sanders and Singler, 2007), built and probed in SQL.

Approximates a key set that is too large to broadcast, using under two bytes per key. Each key
hashes to one block and sets one bit in each of its eight words. Blocks are stored as rows of a
small table, so probing is a broadcast join with no shuffle.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

WORDS_PER_BLOCK = 8
# Gives a false positive rate of about 1 in 400.
KEYS_PER_BLOCK = 40
# Cap the broadcast bitset at 64 MB. Extra keys raise the false positive rate, to 1/3 at MAX_KEYS.
MAX_BLOCKS = 1_000_000
MAX_KEYS = 128 * MAX_BLOCKS


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str], n_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches in ``keys_df`` on ``key``."""
    block_sql, bit_masks, probe_sql = _block_layout_sql(key, n_keys)
    # Cast to the probe side's types, since equal values of different types hash differently.
    cast_keys = keys_df.select(
        *(col(c).try_cast(t).alias(c) for c, t in df[list(key)].dtypes)
    )
    blocks = cast_keys.groupBy(expr(f"{block_sql} AS _block")).agg(
        *(expr(f"bit_or({mask}) AS {word}") for word, mask in bit_masks.items())
    )
    blocks = broadcast(blocks)
    might_contain = expr(probe_sql)
    return df.join(blocks, might_contain, "left_semi"), df.join(
        blocks, might_contain, "left_anti"
    )


def bloom_filter_sql(view: str, keys_view: str, key: Sequence[str], n_keys: int) -> str:
    """Build a query for the rows of ``view`` whose ``key`` may be in ``keys_view``.

    Key types must match. ``n_keys`` is an estimate; no count is run. Fewer keys shrink the
    broadcast, since only populated blocks are stored. More keys raise the false positive rate
    without growing the broadcast.
    """
    block_sql, bit_masks, probe_sql = _block_layout_sql(key, n_keys)
    word_aggs = ", ".join(
        f"bit_or({mask}) AS {word}" for word, mask in bit_masks.items()
    )
    blocks = f"(SELECT {block_sql} AS _block, {word_aggs} FROM {keys_view} GROUP BY ALL) AS blocks"
    return f"SELECT /*+ BROADCAST(blocks) */ * FROM {view} SEMI JOIN {blocks} ON {probe_sql}"


def _block_layout_sql(
    key: Sequence[str], n_keys: int
) -> tuple[str, dict[str, str], str]:
    """Return SQL for a key's block index, its per-word bit masks and the membership predicate."""
    n_blocks = min(max(1, math.ceil(n_keys / KEYS_PER_BLOCK)), MAX_BLOCKS)
    key_sql = ", ".join(f"`{name}`" for name in key)
    block_sql = f"pmod(xxhash64({key_sql}), {n_blocks})"
    bit_masks = {
        f"_word_{i}": f"shiftleft(1L, int(shiftright(xxhash64({key_sql}, 1), {6 * i}) & 63))"
        for i in range(WORDS_PER_BLOCK)
    }
    predicates = [
        f"{block_sql} = _block",
        *(f"({w} & {m}) <> 0" for w, m in bit_masks.items()),
    ]
    return block_sql, bit_masks, " AND ".join(predicates)
