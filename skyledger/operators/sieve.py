"""Dropping the rows that a join has no use for where they are read, though its other side is too large to broadcast.

That side is folded into a Bloom filter: a table of ``words`` per ``page``, small enough to reach every task. The filter
lets a few rows too many through and never holds back a wanted one, so the exact join must still follow.
"""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    broadcast,
    col,
    collect_list,
    get,
    getbit,
    inline,
    lit,
    map_from_entries,
    sequence,
    shiftrightunsigned,
    struct,
    transform,
    try_element_at,
    xxhash64,
)

from skyledger.functions.bits import BITSET_WIDTH, rotate_left
from skyledger.operators.joins import is_broadcast_enabled

# Gives a false positive rate of about 1 in 16.
BITS_PER_MEMBER = 6
# Caps the broadcast at 64 MB, enough for 78 million members. Beyond that, the false positive rate increases.
MAX_PAGES = 114_000

_PAGE_WORDS = 64
_PROBES = 3
_DIGIT_BITS = 6


def _with_hash_and_page(df: DataFrame, key: list[Column], num_pages: int) -> DataFrame:
    """Add ``key_hash`` and a ``page`` index derived from the hash bits that the probes do not use."""
    page_bits = shiftrightunsigned("key_hash", 2 * _PROBES * _DIGIT_BITS)
    return df.withColumn("key_hash", xxhash64(*key)).withColumn(
        "page", page_bits % num_pages
    )


def _probes() -> list[tuple[Column, Column]]:
    """Return one (word index, bit rotation) pair per probe, locating a key's bitset within its page."""
    digits = [
        shiftrightunsigned("key_hash", n * _DIGIT_BITS).bitwiseAND(63).cast("int")
        for n in range(2 * _PROBES)
    ]
    return list(zip(digits[:_PROBES], digits[_PROBES:], strict=True))


def _build_bloom_pages(bitsets_df: DataFrame, bitset_column: str) -> DataFrame:
    masks = [
        struct(
            index.alias("word"), rotate_left(col(bitset_column), rotation).alias("bits")
        )
        for index, rotation in _probes()
    ]
    word_array = transform(
        sequence(lit(0), lit(_PAGE_WORDS - 1)),
        lambda index: try_element_at("words", index),
    )
    return (
        bitsets_df.repartition("page")
        .select("page", inline(array(*masks)))
        .groupBy("page", "word")
        .agg(bit_or("bits").alias("bits"))
        .groupBy("page")
        .agg(map_from_entries(collect_list(struct("word", "bits"))).alias("words"))
        .withColumn("words", word_array)
    )


def bloom_filter_rows(
    df: DataFrame,
    number: Column,
    bitsets_df: DataFrame,
    bitset_column: str,
    *key_columns: str,
) -> DataFrame:
    """Keep rows whose ``number`` (0 to 63) is in a bitset for their key, plus a few false positives.

    ``df`` is not shuffled. ``bitsets_df`` holds the key columns, which need not be unique, and a bitset in
    ``bitset_column``; it is scanned twice. If the session disables broadcasts, ``df`` is returned unfiltered.
    """
    if not is_broadcast_enabled(df.sparkSession):
        return df
    num_bits = BITS_PER_MEMBER * (
        bitsets_df.agg(F.sum(bit_count(bitset_column))).first()[0] or 1
    )
    num_pages = min(math.ceil(num_bits / (_PAGE_WORDS * BITSET_WIDTH)), MAX_PAGES)
    # Cast the keys on both sides to common types, because equal values of different types hash differently.
    key_schema = (
        df.select(*key_columns).unionByName(bitsets_df.select(*key_columns)).schema
    )
    key = [col(field.name).cast(field.dataType) for field in key_schema]
    probe_hits = [
        getbit(get("words", index), (number + rotation) % BITSET_WIDTH) == 1
        for index, rotation in _probes()
    ]
    bloom_df = broadcast(
        _build_bloom_pages(
            _with_hash_and_page(bitsets_df, key, num_pages), bitset_column
        )
    )
    return (
        _with_hash_and_page(df, key, num_pages)
        .join(bloom_df, "page")
        .filter(reduce(and_, probe_hits))
        .select(*df.columns)
    )
