"""Exact maximum inner product search over quantised embeddings, using a bit-sliced index."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    xxhash64,
)

from tillstream.llm.search.bit_slices import SlicedBlock
from tillstream.llm.tasks import num_partitions_for, save_checkpoint, ship_package

LONG = np.iinfo(np.int64)
INDEX_SCHEMA = "block bigint, ids array<bigint>, lowest array<bigint>, slices binary"
HIT_COLUMNS = ["query_id", "vec_id", "score"]


def quantise(embeddings: DataFrame, scale: float = 256) -> DataFrame:
    """Quantise each `embedding` as floor(scale * x), returning `vec_id` and `vector`.

    Rows are dropped if their id or embedding is null, or if any component is null, non-finite, or
    at least 2^62 in magnitude after scaling. Other columns are ignored.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    is_valid = isnotnull("vec_id") & forall(scaled, lambda x: F.abs(x) < 2.0**62)
    return embeddings.filter(is_valid).select(
        col("vec_id").cast("bigint"),
        transform(scaled, lambda x: floor(x)).alias("vector"),
    )


def build_index(vectors: DataFrame, block_rows: int = 32_768) -> DataFrame:
    """Build an index with one row per block of about `block_rows` quantised vectors.

    The index is a regular DataFrame, so it can be saved and searched later.
    """
    ship_package(vectors.sparkSession)
    bucketed, _ = _assign_partitions(vectors, "block", block_rows)
    return save_checkpoint(
        bucketed.groupBy("block").applyInArrow(_slice, INDEX_SCHEMA), "sliced-index"
    )


def search_index(
    index: DataFrame, queries: DataFrame, k: int, batch_size: int = 256
) -> DataFrame:
    """Return the top `k` hits per quantised query as `query_id`, `rank`, `vec_id` and `score`.

    The score is the exact inner product, and ties go to the smaller `vec_id`. A query's own id is
    excluded. Each batch of about `batch_size` queries is searched against each block in a separate
    task, which emits at most `k` rows per query.

    If there are fewer than `k` candidates, all are returned. An empty index or query set yields no
    rows. Shorter vectors are treated as zero-padded. Duplicate rows count as separate candidates
    but as a single query, and distinct queries with the same id share one ranking. Scores are
    clamped to the bigint range.
    """
    ship_package(index.sparkSession)
    bucketed, num_batches = _assign_partitions(queries, "batch", batch_size)
    max_block = index.agg(F.max("block")).first()[0] or 0
    query_batches = (
        bucketed.groupBy("batch")
        .agg(collect_set(struct("vec_id", "vector")).alias("queries"))
        .withColumn("block", explode(sequence(lit(0), lit(max_block).cast("bigint"))))
    )
    replicated_index = index.withColumn(
        "batch", explode(sequence(lit(0), lit(num_batches - 1).cast("bigint")))
    )
    hits = query_batches.join(
        replicated_index.hint("merge"), ["batch", "block"]
    ).mapInArrow(
        partial(_search_blocks, k=k),
        ", ".join(f"{name} bigint" for name in HIT_COLUMNS),
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = hits.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= k)


def _assign_partitions(
    vectors: DataFrame, output_col: str, size: int
) -> tuple[DataFrame, int]:
    """Return the vectors with a hash partition id (about `size` rows each) and the id count."""
    num_partitions = num_partitions_for(vectors.count(), size)
    partition_id = pmod(xxhash64("vec_id"), lit(num_partitions)).alias(output_col)
    return vectors.select(partition_id, "vec_id", "vector"), num_partitions


def _slice(rows: pa.Table) -> pa.Table:
    lengths = pc.list_value_length(rows["vector"]).to_numpy()
    vectors = np.zeros((len(rows), max(lengths.max(), 1)), np.int64)
    vectors[np.arange(vectors.shape[1]) < lengths[:, None]] = pc.list_flatten(
        rows["vector"]
    )
    block = SlicedBlock.build(rows["vec_id"].to_numpy(), vectors)
    return pa.table(
        {
            "block": rows["block"][:1],
            "ids": [block.ids],
            "lowest": [block.lowest],
            "slices": [block.slices.tobytes()],
        }
    )


def _search_blocks(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_struct_array():
            ids = row["ids"].values.to_numpy()
            min_values = row["lowest"].values.to_numpy()
            slices = np.frombuffer(row["slices"].as_py(), "<u8")
            num_words = num_partitions_for(len(ids), 64)
            block = SlicedBlock(
                ids, min_values, slices.reshape(-1, len(min_values), num_words)
            )
            hits = []
            for query in row["queries"].values:
                query_id = query["vec_id"].as_py()
                for vec_id, score in block.search(
                    query["vector"].values.to_numpy(), k, query_id
                ):
                    hits.append((query_id, vec_id, min(max(score, LONG.min), LONG.max)))
            yield pa.record_batch(
                list(np.array(hits, np.int64).reshape(-1, len(HIT_COLUMNS)).T),
                HIT_COLUMNS,
            )
