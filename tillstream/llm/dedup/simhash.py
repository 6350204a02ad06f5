"""Near-duplicate document detection using SimHash fingerprints and Hamming distance."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, struct
from xxhash import xxh64_intdigest

from tillstream.llm.dedup.tiles import Tiling, find_similar_fingerprints
from tillstream.llm.documents import DOC_KEY_COLUMNS, identity, wrap_documents
from tillstream.llm.tasks import save_checkpoint, with_text_results
from tillstream.operators.graph import connected_components

HASH_SEED = 42
SHINGLE_BATCH_SIZE = 2**16 - 1


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add a `fingerprint` column with each text's 64-bit SimHash as a signed bigint.

    Text is lowercased (ASCII only) and split on ASCII whitespace. Every shingle of `shingle_words`
    words is hashed, including duplicates; a shorter text forms a single shingle. A bit is set if it
    is set in more than half of the hashes, so null text and text with no words both get zero.
    """
    compute = partial(_compute_fingerprints, shingle_words=shingle_words)
    return with_text_results(docs, compute, "fingerprint bigint")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, tiling: Tiling = Tiling()
) -> DataFrame:
    """Group near-duplicates and return `doc_id`, `fingerprint` and `component_id` for every row.

    Two documents share an edge if their fingerprints are within Hamming distance `radius`, and
    `component_id` is the smallest `doc_id` in the connected component. The search is exact.
    Fingerprints are deduplicated first, so large groups of duplicates add no comparisons.

    Fingerprints cover the full text. Null and empty texts match like any other with fingerprint
    zero. Duplicate rows are preserved, and empty input gives empty output. `component_id` is null
    only if every `doc_id` in the group is null. Other columns are ignored.
    """
    members, representatives = _find_duplicate_groups(
        docs, shingle_words, radius, tiling
    )
    return members.join(representatives, "group").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, tiling: Tiling = Tiling()
) -> DataFrame:
    """Keep one row, with all its columns, per group found by `near_duplicate_groups`.

    The row with the smallest `doc_id` is kept, with ties broken by text hash.
    """
    _, representatives = _find_duplicate_groups(docs, shingle_words, radius, tiling)
    retained_docs = wrap_documents(docs).join(
        representatives.select("leader.*"), DOC_KEY_COLUMNS, "left_semi"
    )
    row_number = F.row_number().over(
        Window.partitionBy(*DOC_KEY_COLUMNS).orderBy("version")
    )
    return (
        retained_docs.withColumn("copy", row_number).filter("copy = 1").select("doc.*")
    )


def _find_duplicate_groups(
    docs: DataFrame, shingle_words: int, radius: int, tiling: Tiling
) -> tuple[DataFrame, DataFrame]:
    """Return each document's `group` and each group's representative (smallest document key)."""
    keyed_docs = docs.select("doc_id", "text", struct(*identity()).alias("identity"))
    fingerprints = save_checkpoint(
        with_fingerprints(keyed_docs, shingle_words).drop("text"), "fingerprints"
    )
    components = connected_components(
        find_similar_fingerprints(fingerprints, radius, tiling)
    )
    components = save_checkpoint(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint-groups"
    )
    members = fingerprints.join(components, "fingerprint", "left")
    members = members.withColumn("group", coalesce("component", "fingerprint"))
    representatives = members.groupBy("group").agg(
        F.min("doc_id").alias("component_id"), F.min("identity").alias("leader")
    )
    return members, save_checkpoint(representatives, "group-leaders")


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> dict:
    fingerprints = [
        _compute_fingerprint(text, shingle_words)
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    return {"fingerprint": np.frombuffer(b"".join(fingerprints), np.int64)}


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(hash_batch := np.fromiter(islice(hashes, SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(hash_batch)
    return np.packbits(2 * bit_counts > num_shingles).tobytes()
