"""A Bloom filter of listed keys as SQL expressions.

All bits of a key lie in one 64-bit word, so a test reads one word. The filter has a fixed
largest size and is used to thin out rows before an exact join, which decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The filter takes at most this many words (1 MiB). Longer lists give more false positives.
MAX_FILTER_WORDS = 1 << 17


def filter_bits(key: Column) -> Column:
    """Four bits of one 64-bit word, placed by a second hash of the key."""
    spread, bits = F.xxhash64(key, F.lit("bits")), F.lit(0).cast("long")
    for i in range(4):
        place = F.shiftright(spread, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return bits


def blocked_filter(keys: DataFrame, words: int) -> DataFrame:
    """One row with the filter's ``words`` 64-bit words as an array, built from the column ``key``."""
    filled = keys.groupBy(F.pmod(F.xxhash64("key"), F.lit(words)).alias("id")).agg(F.bit_or(filter_bits(F.col("key"))).alias("bits"))
    every = keys.sparkSession.range(words).join(filled.hint("merge"), "id", "left")
    return every.agg(F.sort_array(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits")))).getField("bits").alias("words"))


def possibly_listed(rows: DataFrame, keys: DataFrame, count: int) -> DataFrame:
    """The rows whose ``key`` may be among the ``count`` listed ones: all that are, and few others."""
    words = min(MAX_FILTER_WORDS, 1 << max(6, (count // 2).bit_length()))
    word = F.get(blocked_filter(keys, words).scalar(), F.pmod(F.xxhash64("key"), F.lit(words)).cast("int"))
    bits = F.col("__bits")
    return rows.withColumn("__bits", filter_bits(F.col("key"))).where(word.bitwiseAND(bits) == bits).drop("__bits")
