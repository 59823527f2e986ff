"""A blocked Bloom filter stored as a DataFrame, built and probed with Spark expressions.

Based on Putze, Sanders and Singler, "Cache-, hash- and space-efficient Bloom filters" (2007). A key
sets one bit in each of the eight words of one block, so a probe reads a single row.
"""

from dataclasses import dataclass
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
    shiftright,
    xxhash64,
)

MAX_FILTER_BYTES = 32 << 20

_WORD_COLUMNS = [f"_word_{index}" for index in range(8)]
_BLOCK_BYTES = 8 * len(_WORD_COLUMNS)


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter over ``key_columns`` that stores only its non-empty blocks."""

    blocks: DataFrame
    block_count: int
    key_columns: list[str]

    @classmethod
    def of(
        cls, keys: DataFrame, bits_per_key: int = 16, max_bytes: int = MAX_FILTER_BYTES
    ) -> "BlockedBloomFilter":
        """Build a filter containing every row of ``keys``.

        The size is capped at ``max_bytes`` so the filter can be broadcast. Exceeding its capacity
        raises the false positive rate but never causes false negatives.
        """
        required_bytes = keys.count() * bits_per_key // 8
        block_count = max(
            min(required_bytes + _BLOCK_BYTES - 1, max_bytes) // _BLOCK_BYTES, 1
        )
        block_id, masks = _hash_to_block_and_bits(keys.columns, block_count)
        words = (bit_or(mask).alias(word) for word, mask in zip(_WORD_COLUMNS, masks))
        return cls(
            keys.groupBy(block_id.alias("_block")).agg(*words),
            block_count,
            keys.columns,
        )

    def possible_members(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter, without shuffling ``df``."""
        block_id, masks = _hash_to_block_and_bits(self.key_columns, self.block_count)
        all_bits_set = reduce(
            and_,
            (
                col(word).bitwiseAND(mask) != 0
                for word, mask in zip(_WORD_COLUMNS, masks)
            ),
        )
        return df.join(
            broadcast(self.blocks),
            (block_id == col("_block")) & all_bits_set,
            "left_semi",
        )


def _hash_to_block_and_bits(
    key_columns: list[str], block_count: int
) -> tuple[Column, list[Column]]:
    """Hash a key to a block ID and a single-bit mask for each word in the block."""
    position_hash = xxhash64(*key_columns, lit("bits"))
    shifts = (
        shiftright(position_hash, 6 * i).bitwiseAND(63)
        for i in range(len(_WORD_COLUMNS))
    )
    one = lit(1).cast("long")
    masks = [call_function("shiftleft", one, shift.cast("int")) for shift in shifts]
    return pmod(xxhash64(*key_columns), lit(block_count)), masks
