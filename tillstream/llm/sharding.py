"""Deterministically shuffle a corpus into evenly sized shards using only Spark SQL.

Rows are indexed in id order, and a keyed permutation maps each index to its position in the
shuffled corpus. Shard and slot are derived from that position, so they can be computed for any row
from its index, the row count and the seed.
"""

import math
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    call_function,
    col,
    lit,
    pmod,
    transform,
    when,
    xxhash64,
)

from tillstream.llm.documents import DOC_KEY_COLUMNS, wrap_documents
from tillstream.operators.ordered import order_rows, count_before

FEISTEL_ROUNDS = 6


def assign_shards(docs: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Add a zero-based `shard` and a contiguous, zero-based `slot` within that shard.

    Shard sizes differ by at most one row. The result depends on the ids and the seed, not on the
    input partitioning or order. Indexing requires one shuffle, partitioned by id range.

    Every row gets a unique position regardless of its text, and empty input yields empty output.
    Null `doc_id`s are indexed last, duplicate ids are ordered by text hash, and rows that tie on
    both may swap positions. Other columns pass through; existing output columns are overwritten.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    # Partition by id only, so computing range boundaries and counts does not scan the text column.
    ordered = replace(
        order_rows(wrap_documents(docs.drop("shard", "slot")), [], ["doc_id"]),
        order=DOC_KEY_COLUMNS,
    )
    indexed = ordered.add(number=count_before()).rows
    permuted = indexed.withColumn(
        "place", permute_index(col("number"), docs.count(), seed)
    )
    return permuted.select(
        "doc.*",
        (col("place") % num_shards).cast("int").alias("shard"),
        _integer_divide(col("place"), num_shards).alias("slot"),
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one new directory per shard. Reading its files in name order preserves slot order."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def permute_index(index: Column, count: int, seed: int) -> Column:
    """Map `index` through a pseudo-random permutation of [0, `count`).

    A Feistel network permutes the smallest square domain covering the range. Out-of-range results
    are re-encrypted until they are in range (cycle walking; Black and Rogaway, "Ciphers with
    arbitrary finite domains", 2002). A walk never revisits an out-of-range value, so the number of
    such values is an exact bound on its length.
    """
    radix = math.isqrt(max(count - 1, 0)) + 1

    def feistel_round(value: Column, key: Column) -> Column:
        left = _integer_divide(value, radix)
        right = value % radix
        return (
            right * radix
            + (left + pmod(xxhash64(lit(seed), key, right), radix)) % radix
        )

    def encrypt(value: Column) -> Column:
        return aggregate(lit(list(range(FEISTEL_ROUNDS))), value, feistel_round)

    def cycle_walk(value: Column) -> Column:
        iterations = array_repeat(lit(0), radix**2 - count)
        result = aggregate(
            iterations,
            value,
            lambda acc, _: when(acc < count, acc).otherwise(encrypt(acc)),
        )
        return when(value < count, value).otherwise(result)

    return transform(array(encrypt(index.cast("bigint"))), cycle_walk)[0]


def _integer_divide(value: Column, divisor: int) -> Column:
    return call_function("div", value, lit(divisor))
