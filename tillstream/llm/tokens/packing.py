"""Pack document pieces into training sequences using sum-of-squares bin packing.

Open sequences are counted by remaining capacity (gap). Each piece is placed to minimize the sum of
the squared counts (Csirik et al., "On the sum-of-squares algorithm for bin packing", 2006). This
keeps gaps of all sizes available, so that later pieces can find an exact fit.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillstream.llm.tasks import num_partitions_for, checkpoint_and_count, ship_package

LONGEST_FIRST = [
    ("length", "descending"),
    ("doc_id", "ascending"),
    ("piece", "ascending"),
]
NO_FIT = np.iinfo(np.int64).max


def pack_pieces(pieces: DataFrame, capacity: int, lot_size: int = 10_000) -> DataFrame:
    """Add each piece's `sequence_id` and `offset`, packing sequences contiguously from 0.

    `pieces` must have the `doc_id`, `piece` and `length` columns from `tokenize_into_pieces`. Rows
    are hashed into buckets of about `lot_size`, each a representative sample of the lengths, which
    are packed independently. The result does not depend on the input partitioning or order.

    Duplicate rows are packed separately, and length ties are broken by `doc_id`, nulls last. Empty
    input yields empty output. Other columns pass through; existing output columns are overwritten.
    """
    ship_package(pieces.sparkSession)
    checkpointed, count = checkpoint_and_count(
        pieces.drop("sequence_id", "offset"), "pieces"
    )
    num_buckets = num_partitions_for(count, lot_size)
    bucketed = checkpointed.select(
        pmod(xxhash64("doc_id", "piece", "length"), lit(num_buckets)).alias("lot"),
        "length",
        "doc_id",
        "piece",
        struct("*").alias("row"),
    )

    def pack(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by(LONGEST_FIRST)
        local_ids, offsets = pack_by_sum_of_squares(
            bucket["length"].to_pylist(), capacity
        )
        global_ids = local_ids * num_buckets + bucket["lot"].to_numpy()
        return pa.table(
            {"row": bucket["row"], "sequence_id": global_ids, "offset": offsets}
        )

    schema = (
        StructType([bucketed.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return (
        bucketed.groupBy("lot")
        .applyInArrow(pack, schema)
        .select("row.*", "sequence_id", "offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its pieces' concatenated `ids` and start `offsets`."""
    parts = sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    sequences = packed.groupBy("sequence_id").agg(parts)
    return sequences.select(
        "sequence_id", ids.alias("ids"), col("parts.offset").alias("offsets")
    )


def pack_by_sum_of_squares(
    lengths: list[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in input order and return their sequence ids and offsets. Ties use best fit.

    The algorithm assumes unbounded input and would leave many sequences half empty. So once there
    are enough sequences for the total length, a new one is opened only if a piece fits in none.
    """
    if not all(0 < length <= capacity for length in lengths):
        raise ValueError(f"every piece must have between 1 and {capacity} tokens")
    min_sequences = num_partitions_for(sum(lengths), capacity)
    num_sequences = 0
    counts = np.zeros(capacity, np.int64)
    sequences_by_gap: list[list[int]] = [[] for _ in range(capacity)]
    assignments = np.empty((2, len(lengths)), np.int64)
    for i, length in enumerate(lengths):
        # Change in the sum of squares, indexed by resulting gap. The last entry is a new sequence.
        deltas = 2 * counts[: capacity - length + 1] + 1
        deltas[0] = 0
        deltas[:-1] = np.where(
            counts[length:], deltas[:-1] + 1 - 2 * counts[length:], NO_FIT
        )
        if num_sequences >= min_sequences:
            deltas[-1] = NO_FIT - 1
        gap = int(deltas.argmin())
        if gap + length == capacity:
            sequence_id = num_sequences
            num_sequences = num_sequences + 1
        else:
            sequence_id = sequences_by_gap[gap + length].pop()
            counts[gap + length] -= 1
        if gap:
            sequences_by_gap[gap].append(sequence_id)
            counts[gap] += 1
        assignments[:, i] = sequence_id, capacity - gap - length
    return assignments[0], assignments[1]
