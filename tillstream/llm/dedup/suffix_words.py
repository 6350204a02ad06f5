"""Find repeated passages by word count, regardless of their length in bytes.

Each word is encoded as its 64-bit hash. A passage then becomes a fixed-length byte window, so its
suffixes can be sampled and sorted like those of any other text.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, floor
from xxhash import xxh3_64_digest

from tillstream.llm.arrays import binary_array, sizes_to_offsets, split_words
from tillstream.llm.dedup.suffix_index import find_suffix_matches
from tillstream.llm.dedup.suffix_matches import repeated_spans
from tillstream.llm.dedup.suffix_sampling import sample_suffixes
from tillstream.session import default_settings

CODE_BYTES = 8
PREFIX_WORDS = 8

# Keep Arrow batches small: sending one to Python holds several copies outside the executor heap.
BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def find_repeated_passages(docs: DataFrame, passage_words: int) -> DataFrame:
    """Return word index ranges covering exactly the repeated sequences of `passage_words` words."""
    length = passage_words * CODE_BYTES
    prefix_bytes = min(passage_words, PREFIX_WORDS) * CODE_BYTES
    with default_settings(docs.sparkSession, BATCH_SETTINGS):
        matches = find_suffix_matches(
            sample_suffixes(docs, length, prefix_bytes, _encode_words)
        )
        spans = repeated_spans(matches, docs, length, recode=_encode_words)
    # Hashes of different words can share leading or trailing bytes, so trim to whole words.
    return spans.withColumns(
        {
            "start": ceil(col("start") / CODE_BYTES),
            "end": floor(col("end") / CODE_BYTES),
        }
    )


def _encode_words(texts: pa.Array) -> pa.Array:
    words = split_words(texts.cast(pa.string(), safe=False))
    vocabulary = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.frombuffer(b"".join(map(xxh3_64_digest, vocabulary)), np.uint64)
    return binary_array(
        word_hashes[words.ids].view(np.uint8),
        sizes_to_offsets(words.counts) * CODE_BYTES,
    )
