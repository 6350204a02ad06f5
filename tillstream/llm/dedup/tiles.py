"""Find all 64-bit fingerprints within a Hamming radius using tiled pairwise comparison.

A tile holds fingerprints with the same popcount. Two tiles are compared exhaustively with XOR and
a bit count, unless their popcounts differ by more than the radius.

That alone would be quadratic, so large inputs are first split into blocks that are tiled
separately. Fingerprints within the radius match on at least one of any radius + 1 disjoint bands
of bits, so each (band, value) pair is a blocking key, stored in `shelf`. The bands are just wide
enough to keep the blocks at their target size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tillstream.llm.tasks import (
    num_partitions_for,
    checkpoint_and_count,
    save_checkpoint,
    ship_package,
)

# Number of tile rows compared at once, small enough for the XOR results to fit in the CPU cache.
STRIP_ROWS = 32


@dataclass(frozen=True)
class Tiling:
    """Target fingerprints per tile and per block (`shelf`). Affects performance, never results."""

    tile: int = 4096
    shelf: int = 32_768


def find_similar_fingerprints(
    fingerprints: DataFrame, radius: int, tiling: Tiling = Tiling()
) -> DataFrame:
    """Return edges (`a`, `b`) that connect `fingerprint` values within Hamming distance `radius`.

    Each pair of tiles yields only a spanning forest of its matching pairs. This preserves the
    connected components while keeping the edge count from growing quadratically in dense groups.
    """
    ship_package(fingerprints.sparkSession)
    distinct, num_distinct = checkpoint_and_count(
        fingerprints.select("fingerprint").distinct(), "distinct-fingerprints"
    )
    keyed_fingerprints = distinct.select(
        "fingerprint",
        explode(
            _blocking_keys(num_partitions_for(num_distinct, tiling.shelf), radius)
        ).alias("shelf"),
        bit_count("fingerprint").alias("ones"),
    )
    group_keys = ["shelf", "ones"]
    tile_keys = ["shelf", "ones", "tile"]
    tile_counts = keyed_fingerprints.groupBy(*group_keys).agg(
        ceil(count("*") / tiling.tile).alias("tiles")
    )
    tile_counts = save_checkpoint(tile_counts, "tile-counts")
    tiles = (
        keyed_fingerprints.join(tile_counts, group_keys)
        .withColumn("tile", pmod(xxhash64("fingerprint"), col("tiles")))
        .groupBy(*tile_keys)
        .agg(collect_list("fingerprint").alias("right"))
    )
    tiles = save_checkpoint(tiles, "tiles")
    probe_tiles = (
        tiles.select(
            "shelf",
            explode(sequence("ones", col("ones") + radius)).alias("ones"),
            struct("ones", "tile").alias("home"),
            col("right").alias("left"),
        )
        .join(tile_counts, group_keys)
        .withColumn("tile", explode(sequence(lit(0), col("tiles") - 1)))
        .filter(col("home") <= struct("ones", "tile"))
    )
    tile_pairs = probe_tiles.join(tiles, tile_keys).select("left", "right")
    return tile_pairs.mapInArrow(
        partial(_compare_tiles, radius=radius), "a bigint, b bigint"
    )


def _blocking_keys(blocks_per_band: int, radius: int) -> Column:
    """Return a fingerprint's blocking keys, targeting about `blocks_per_band` values per band."""
    num_bands = radius + 1
    band_width = min((blocks_per_band - 1).bit_length(), 64 // num_bands)
    if 2**band_width <= num_bands:
        return array(lit(0))
    band_values = [
        shiftrightunsigned("fingerprint", band * band_width).bitwiseAND(
            2**band_width - 1
        )
        for band in range(num_bands)
    ]
    return array(*[value * num_bands + band for band, value in enumerate(band_values)])


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pair in zip(batch["left"], batch["right"]):
            left, right = (tile.values.to_numpy() for tile in pair)
            match_indices = []
            for start in range(0, len(left), STRIP_ROWS):
                diff_bits = (left[start : start + STRIP_ROWS, None] ^ right).view(
                    np.uint64
                )
                within_radius = np.bitwise_count(diff_bits) <= radius
                match_indices.append(start * len(right) + np.flatnonzero(within_radius))
            left_indices, right_indices = np.divmod(
                np.concatenate(match_indices), len(right)
            )
            if len(left_indices):
                yield _spanning_forest(left[left_indices], right[right_indices])


def _spanning_forest(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Reduce the edges (src, dst) to one per non-root node, pointing to its component's minimum."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    root = np.arange(len(nodes))
    while True:
        low, high = np.sort(root[endpoints].reshape(2, -1), axis=0)
        if np.array_equal(low, high):
            is_non_root = nodes != nodes[root]
            return pa.record_batch(
                {"a": nodes[is_non_root], "b": nodes[root[is_non_root]]}
            )
        np.minimum.at(root, high, low)
        while not np.array_equal(root[root], root):
            root = root[root]
