"""Hash functions that map an id to a position in a fixed-size bitmap."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, lit, pmod, split, xxhash64

from tillstream.functions.columns import to_column

# Size of the hourly visitor bitmap (64 MB), and the additive hash's per-character increment.
BITMAP_BITS = 2**29
ADDITIVE_SEED = 61


def uniform_hash_position(value: Column | str, num_bits: int = BITMAP_BITS) -> Column:
    """Hash `value` to a uniformly distributed bit position.

    For n ids, the collision rate is about n / (2 * num_bits).
    """
    return pmod(xxhash64(value), lit(num_bits))


def additive_hash_position(
    value: Column | str, num_bits: int = BITMAP_BITS, seed: int = ADDITIVE_SEED
) -> Column:
    """Sum `seed` plus each character code of the id's decimal string, modulo `num_bits`.

    All ids with the same length and digit sum collide, so this is only useful for measuring the
    resulting undercount.
    """
    characters = split(to_column(value).cast("string"), "")
    total = aggregate(
        characters, lit(0).cast("bigint"), lambda acc, char: acc + seed + F.ascii(char)
    )
    return pmod(total, lit(num_bits))
