"""Integer sets stored as sparse bitmaps, with one row per non-zero 64-bit word.

Build a set with `groupBy(..., word_index(id)).agg(bitmap_word_agg(id))`, merge sets with `bit_or`
and count members with `cardinality`. Each word is a separate row, so even a single very large set
is distributed across the cluster.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    getbit,
    lit,
    shiftright,
)

from tillstream.functions.columns import to_column


def word_index(member: Column | str) -> Column:
    """Return the index of the 64-bit word that contains the bit for `member`."""
    return shiftright(member, 6).alias("word")


def bitmap_word_agg(member: Column | str) -> Column:
    """Aggregate a group into a 64-bit word with the bit for each member set."""
    bit_index = to_column(member).bitwiseAND(63).cast("int")
    return bit_or(call_function("shiftleft", lit(1).cast("bigint"), bit_index)).alias(
        "bits"
    )


def bitmap_contains(bits: Column | str, member: Column | str) -> Column:
    """Return whether the bit for `member` is set, given its bitmap word `bits`."""
    return getbit(bits, to_column(member).bitwiseAND(63).cast("int")) == 1


def cardinality(bits: Column | str = "bits") -> Column:
    """Aggregate bitmap words into a member count. Each word must appear only once."""
    return F.sum(bit_count(bits))
