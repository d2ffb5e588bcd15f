"""Join texts to a large table, using a Bloom filter to avoid shuffling unmatched rows.

The Bloom filter over the table's join keys is stored as one bitmap per row. It is built and probed
in pure Spark SQL and never exceeds 32 MB, so it can always be broadcast. The false-positive rate
is 1 in 200 for up to 16 million keys, and 1 in 13 at 50 million. An exact join follows, so the
filter affects only shuffle volume, never the result.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.llm.frames import materialize_and_check_size, unique_column_name

# Spark's bitmaps have 2 ** 15 bits.
BLOCK_WIDTH = 15
BLOCK_BITS = 1 << BLOCK_WIDTH
MAX_BLOCKS = 1 << 13
BITS_PER_KEY = 16
PROBES = 3

# With fewer bits per key, the false-positive rate would reach about 50%.
MIN_BITS_PER_KEY = 2


def split_by_bloom_filter(
    df: DataFrame, key: Column, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may be in ``keys`` and rows where it definitely is not.

    ``keys`` must have one column of the same type as ``key``, and is read twice. Null is treated as
    a regular key. Every row appears unchanged in exactly one output, and ``df`` is not shuffled.
    """
    n_keys = keys.count()
    if n_keys * MIN_BITS_PER_KEY > MAX_BLOCKS * BLOCK_BITS:
        return df, df.filter(F.lit(False))
    n_blocks = min(n_keys * BITS_PER_KEY // BLOCK_BITS + 1, MAX_BLOCKS)

    def block_index(hash_col: str) -> Column:
        return F.shiftrightunsigned(hash_col, PROBES * BLOCK_WIDTH) % n_blocks

    hash_col, block_col, bitmap_col = (
        unique_column_name(df, base) for base in ("hashed", "block", "bitmap")
    )
    # Shuffle hashes rather than partial bitmaps; otherwise every task would send a full filter.
    bloom_filter = (
        keys.select(F.xxhash64(keys[0]).alias(hash_col))
        .withColumn(block_col, block_index(hash_col))
        .repartition(block_col)
        .select(block_col, F.explode(F.array(*_bit_positions(hash_col))).alias("place"))
        .groupBy(block_col)
        .agg(F.bitmap_construct_agg("place").alias(bitmap_col))
    )
    probed = df.withColumn(hash_col, F.xxhash64(key))
    probed = probed.join(
        F.broadcast(bloom_filter), block_index(hash_col) == F.col(block_col), "left"
    )
    all_set = reduce(
        operator.and_, (_is_set(bitmap_col, pos) for pos in _bit_positions(hash_col))
    )
    may_match = all_set.eqNullSafe(True)
    temp_cols = (hash_col, block_col, bitmap_col)
    return probed.filter(may_match).drop(*temp_cols), probed.filter(~may_match).drop(
        *temp_cols
    )


def look_up(df: DataFrame, key: Column, table: DataFrame, name: str) -> DataFrame:
    """Left join ``table`` on ``key``, adding the matched row (or null) as struct column ``name``.

    The first column of ``table`` is its join key and must be unique. A small table is broadcast.
    For a larger one, only rows that pass its Bloom filter are shuffled, and adaptive query
    execution handles skewed keys.
    """
    table, is_small = materialize_and_check_size(table)
    lookup_df = table.select(F.struct("*").alias(name))
    join_cond = key == F.col(name)[table.columns[0]]
    if is_small:
        return df.join(F.broadcast(lookup_df), join_cond, "left")
    candidates, unmatched = split_by_bloom_filter(df, key, table.select(table[0]))
    null_row = F.lit(None).cast(lookup_df.schema[name].dataType)
    return candidates.join(lookup_df, join_cond, "left").union(
        unmatched.withColumn(name, null_row)
    )


def _bit_positions(hash_col: str) -> list[Column]:
    shifted = (
        F.shiftrightunsigned(hash_col, probe * BLOCK_WIDTH) for probe in range(PROBES)
    )
    return [bits.bitwiseAND(BLOCK_BITS - 1) for bits in shifted]


def _is_set(bitmap_col: str, place: Column) -> Column:
    byte = F.substring(bitmap_col, F.shiftright(place, 3).cast("int") + 1, 1)
    return (
        F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (place % 8).cast("int")) == 1
    )
