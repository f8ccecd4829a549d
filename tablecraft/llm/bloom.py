"""Map-side row filtering for key sets that are too large to broadcast.

Uses a split-block Bloom filter (Putze, Sanders and Singler, 2007) stored as a table: each key hashes to
one row and to one bit in each of that row's words. It is built by an aggregation and applied by a broadcast join.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tablecraft.functions.columns import column
from tablecraft.llm.tables import unique_column_name

WORDS_PER_BLOCK = 8
# Gives a false positive rate of about 0.1%.
KEYS_PER_BLOCK = 32
# Caps the broadcast bitset at 32 MB. Exceeding its capacity only raises the false positive rate.
MAX_BLOCKS = 1 << 19


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str, max_blocks: int = MAX_BLOCKS
) -> DataFrame:
    """Return the rows of ``df`` whose ``key`` is in ``keys_df``, plus a few false positives, without shuffling ``df``.

    ``keys_df`` is read twice, so it should be materialized. Null keys match each other.
    """
    num_blocks = min(keys_df.count() // KEYS_PER_BLOCK + 1, max_blocks)
    key_hash = xxhash64(column(key))
    block_id = pmod(xxhash64(key_hash), lit(num_blocks))
    masks = {
        f"word{word_index}": _bit_mask(key_hash, word_index)
        for word_index in range(WORDS_PER_BLOCK)
    }
    filter_df = keys_df.groupBy(block_id.alias("block")).agg(
        *(bit_or(mask).alias(name) for name, mask in masks.items())
    )

    filter_col = unique_column_name(df, "filter")
    all_bits_set = reduce(
        and_,
        (
            col(f"{filter_col}.{name}").bitwiseAND(mask) != 0
            for name, mask in masks.items()
        ),
    )
    # Use an inner join: a semi join would be pushed below a computed key's projection and recompute it per word.
    broadcast_df = broadcast(filter_df.select(struct("*").alias(filter_col)))
    return df.join(
        broadcast_df, (col(f"{filter_col}.block") == block_id) & all_bits_set
    ).drop(filter_col)


def _bit_mask(key_hash: Column, word_index: int) -> Column:
    """Return a single-bit mask for the given word, using six bits of the hash as the bit index."""
    bit_index = shiftrightunsigned(key_hash, 6 * word_index).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), bit_index)
