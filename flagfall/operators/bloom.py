"""A Bloom filter stored as a broadcast table, used to filter out most rows before a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of 64-bit words in the filter, regardless of key count: 16 MB of values.
MAX_WORDS = 2**20


def flag_possible_members(
    df: DataFrame, key_hash: Column, hashes: DataFrame, flag_column: str
) -> DataFrame:
    """Add `flag_column`, true for every row whose hash is in the single-column DataFrame `hashes`.

    The false positive rate is 1% at 5 million hashes and approaches 100% beyond 100 million.
    The query plan and the maximum broadcast size do not depend on the input size.
    """
    member_hash = F.col(hashes.columns[0])
    words = hashes.groupBy(_word_index(member_hash).alias("_word")).agg(
        F.bit_or(_bits(member_hash)).alias("_set")
    )
    row_hash = F.col("_hash")
    return (
        df.withColumn("_hash", key_hash)
        .join(F.broadcast(words), _word_index(row_hash) == F.col("_word"), "left")
        .withColumn(
            flag_column,
            F.col("_set").bitwiseAND(_bits(row_hash)).eqNullSafe(_bits(row_hash)),
        )
        .drop("_hash", "_word", "_set")
    )


def _word_index(key_hash: Column) -> Column:
    return key_hash.bitwiseAND(MAX_WORDS - 1)


def _bits(key_hash: Column) -> Column:
    positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (46, 52, 58)
    )
    first, second, third = (
        F.call_function("shiftleft", F.lit(1).cast("long"), p) for p in positions
    )
    return first.bitwiseOR(second).bitwiseOR(third)
