"""Resolve suffixes with a shared prefix into the exact repeated windows around them.

Identical contexts, as in duplicate documents, repeat in full, so their text is not needed. When a
prefix has differing contexts, as at the end of a shared passage, the text of each distinct context
is fetched once and compared.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    ceil,
    col,
    collect_list,
    count,
    inline,
    lit,
    pmod,
    struct,
    transform,
    when,
    xxhash64,
)

from tillstream.llm.arrays import flatten_bytes
from tillstream.llm.dedup.spans import SPAN_SCHEMA, byte_range, bind_once
from tillstream.llm.dedup.suffix_contexts import (
    WINDOW_RECORD_DTYPE,
    LOCATION_COLUMNS,
    bucket_window_hashes,
    find_repeats_in_block,
)
from tillstream.llm.dedup.suffix_sampling import Recode
from tillstream.llm.documents import DOC_KEY_COLUMNS, select_keyed_texts
from tillstream.llm.tasks import (
    map_text_chunks,
    num_partitions_for,
    checkpoint_and_count,
    save_checkpoint,
    ship_package,
)
from tillstream.session import parallelism

CONTEXTS_PER_BLOCK = 200
BLOCKS_PER_BUCKET = 8
BUCKETS_PER_TASK = 2


def repeated_spans(
    matches: DataFrame,
    docs: DataFrame,
    length: int,
    block_size: int = CONTEXTS_PER_BLOCK,
    recode: Recode | None = None,
) -> DataFrame:
    """Return byte ranges of `docs` that together cover exactly the repeated `length`-byte windows.

    Contexts are compared in blocks of about `block_size`. A skewed prefix with more contexts is
    salted across several blocks, whose distinct windows are then shuffled and compared by hash.
    `recode` must be the same function that was used to sample `matches`.
    """
    ship_package(docs.sparkSession)
    occurrence_count = F.sum(when(col("recalled"), 0).otherwise(col("copies")))
    variants = matches.groupBy("seed", "context.digest").agg(
        F.min("context").alias("context"),
        ((occurrence_count > 1) | (F.min("context") != F.max("context"))).alias(
            "repeated"
        ),
    )
    variants = save_checkpoint(
        variants.select("seed", "repeated", "context.*"), "context-variants"
    )
    num_windows = col("end") - col("start") - (length - 1)
    full_context_spans = (
        matches.select("context.*", "copies")
        .join(variants.filter("repeated"), "digest", "left_semi")
        .select(
            *DOC_KEY_COLUMNS,
            "start",
            (col("end") + (col("copies") - 1) * num_windows).alias("end")
        )
    )

    seeds = variants.groupBy("seed").agg(
        count("*").alias("variants"), bool_and("repeated").alias("settled")
    )
    seeds, num_contexts = checkpoint_and_count(
        seeds.filter("variants > 1 AND NOT settled"),
        "unsettled-prefixes",
        col("variants"),
    )
    salt = pmod(xxhash64("digest"), ceil(col("variants") / block_size))
    num_blocks = lit(num_partitions_for(num_contexts, block_size))
    candidates = variants.join(seeds, "seed").withColumns(
        {
            "block": (pmod("seed", num_blocks) + salt) % num_blocks,
            "spread": col("variants") > block_size,
        }
    )
    candidate_texts = _fetch_context_texts(candidates, docs, recode)
    texts, num_salted = checkpoint_and_count(
        candidate_texts, "contexts", col("spread").cast("int")
    )
    within_block_spans = texts.groupBy("block").applyInArrow(
        lambda block: find_repeats_in_block(block, length), SPAN_SCHEMA
    )
    num_buckets = num_partitions_for(num_salted, block_size * BLOCKS_PER_BUCKET)
    num_buckets = max(num_buckets, BUCKETS_PER_TASK * parallelism(docs.sparkSession))
    cross_block_spans = _find_repeats_across_blocks(
        texts.filter("spread"), length, num_buckets
    )
    return full_context_spans.unionByName(within_block_spans).unionByName(
        cross_block_spans
    )


def _fetch_context_texts(
    contexts: DataFrame, docs: DataFrame, recode: Recode | None
) -> DataFrame:
    """Fetch the `text` of each context, joining once per document rather than once per context."""
    request = struct("block", "spread", "start", "end", "lead")
    requests = contexts.groupBy(*DOC_KEY_COLUMNS).agg(
        collect_list(request).alias("requests")
    )

    def slice_contexts(text: Column) -> Column:
        return transform(
            "requests",
            lambda span: span.withField(
                "text", byte_range(text, span["start"], span["end"])
            ),
        )

    def recode_chunk(chunk: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        yield chunk.set_column(
            chunk.schema.get_field_index("text"), "text", recode(chunk["text"])
        )

    joined = requests.join(select_keyed_texts(docs), DOC_KEY_COLUMNS)
    if recode:
        joined = map_text_chunks(joined, recode_chunk, joined.schema.toDDL())
    return joined.select(
        *DOC_KEY_COLUMNS, inline(bind_once(col("text"), slice_contexts))
    )


def _find_repeats_across_blocks(
    texts: DataFrame, length: int, num_buckets: int
) -> DataFrame:
    """Find repeats across blocks by shuffling each block's distinct windows into hash buckets."""

    def find_repeats_in_bucket(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        seen = np.empty(0, WINDOW_RECORD_DTYPE)
        for batch in batches:
            windows = np.concatenate(
                [seen, flatten_bytes(batch["windows"])[0].view(WINDOW_RECORD_DTYPE)]
            )
            unique_digests = np.unique_all(windows["digest"])
            seen = windows[unique_digests.indices]
            repeated = windows[
                unique_digests.counts[unique_digests.inverse_indices] > 1
            ]
            locations = {
                name: repeated[name].astype(np.int64) for name in LOCATION_COLUMNS
            }
            yield pa.record_batch({**locations, "end": locations["start"] + length})

    bucketed_hashes = texts.groupBy("block").applyInArrow(
        lambda block: bucket_window_hashes(block, length, num_buckets),
        "route bigint, windows binary",
    )
    return bucketed_hashes.groupBy("route").applyInArrow(
        find_repeats_in_bucket, SPAN_SCHEMA
    )
