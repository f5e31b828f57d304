"""Bitsets of small integers, each stored in a single long.

Merging with ``bit_or`` and counting with ``bit_count`` gives an exact distinct count that supports map-side partial
aggregation, whereas ``count_distinct`` would shuffle every distinct value.
"""

from pyspark.sql import Column
from pyspark.sql.functions import bit_or, call_function, lit

BITSET_WIDTH = 64


def single_bit_mask(position: Column) -> Column:
    """Return a mask with only the bit at ``position`` (0 to 63) set."""
    return call_function("shiftleft", lit(1).cast("long"), position.cast("int"))


def rotate_left(bitset: Column, shift: Column) -> Column:
    """Rotate a bitset left by ``shift`` bits (0 to 63), wrapping from bit 63 to bit 0."""
    wrapped = call_function(
        "shiftrightunsigned", bitset, (BITSET_WIDTH - shift) % BITSET_WIDTH
    )
    return call_function("shiftleft", bitset, shift).bitwiseOR(wrapped)


def bitset_agg(position: Column) -> Column:
    """Aggregate bit positions into a bitset; null if all inputs are null."""
    return bit_or(single_bit_mask(position))
