"""A count-min sketch (Cormode and Muthukrishnan, 2005) for finding candidate duplicate hashes in a corpus.

A fixed-size sketch saturates as the corpus grows, and one that grows with it cannot be broadcast, so this
sketch has as many shards as there are blocks. Each hash maps to a shard and a 32-bit slot, and the slot maps
to one counter in each row of that shard. A block's local sketch is sparse and is serialized as a list of
slots, four bytes each. Counts are never underestimated, so there are no false negatives.
"""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tablecraft.llm.blocks import Blocks
from tablecraft.llm.words import mix64, offsets

# These values give a false positive rate of about 1 in 400.
DEPTH = 4
COUNTERS_PER_HASH = 4


def estimate_repeats(
    blocks: Blocks, hash_fn: Callable[[pa.ChunkedArray], np.ndarray]
) -> DataFrame:
    """Build a sketch over the hashes of all blocks and return the per-block responses for ``may_repeat``."""
    num_shards = blocks.count
    return blocks.ask(
        lambda texts: sparse_sketch(hash_fn(texts), num_shards), merge_sketches
    )


def may_repeat(hashes: np.ndarray, responses: pa.Table, num_shards: int) -> np.ndarray:
    """Return a mask of the block's hashes whose estimated count in the merged sketch is at least two."""
    repeated = [
        np.frombuffer(slots, "<u4") | np.uint64(shard << 32)
        for shard, slots in zip(
            responses["shard"].to_pylist(), responses["answer"].to_pylist()
        )
        if slots
    ]
    repeated_addresses = pa.array(
        np.concatenate(repeated) if repeated else [], pa.uint64()
    )
    return pc.is_in(_slot_addresses(hashes, num_shards), repeated_addresses).to_numpy(
        zero_copy_only=False
    )


def sparse_sketch(hashes: np.ndarray, num_shards: int) -> dict[int, bytes]:
    """Group the hashes' slots by shard. Counts are capped at two, so frequent hashes take no extra space."""
    addresses = _slot_addresses(hashes, num_shards)
    addresses.sort()
    addresses = np.concatenate(
        [addresses[:2], addresses[2:][addresses[2:] != addresses[:-2]]]
    )
    shard_ids, starts = np.unique(addresses >> 32, return_index=True)
    slots_by_shard = np.split(addresses.astype("<u4"), starts[1:])
    return {
        shard: slots.tobytes()
        for shard, slots in zip(shard_ids.tolist(), slots_by_shard)
    }


def merge_sketches(sketches: list[bytes]) -> list[bytes]:
    """Merge one shard's sparse sketches and return, for each input, its slots with an estimated count above one."""
    slots = np.frombuffer(b"".join(sketches), "<u4")
    width = max(int(COUNTERS_PER_HASH * len(slots)), 1)
    is_repeated = np.ones(len(slots), bool)
    for row in range(DEPTH):
        indices = (mix64(slots | np.uint64(row << 32)) % width).view(np.int64)
        counters = np.zeros(width, np.uint32)
        np.add.at(counters, indices, np.uint32(1))
        is_repeated &= counters[indices] > 1
    sketch_offsets = offsets([len(sketch) // slots.itemsize for sketch in sketches])
    return [
        np.unique(slots[start:end][is_repeated[start:end]]).tobytes()
        for start, end in pairwise(sketch_offsets)
    ]


def _slot_addresses(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Map each hash to an address with the shard id in the upper 32 bits and the slot in the lower 32 bits."""
    return ((hashes >> 32) * num_shards >> 32 << 32) | (hashes & 0xFFFFFFFF)
