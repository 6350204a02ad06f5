"""Minimizer sampling: select a small set of suffixes sufficient to find all long repeats.

A window is any `length` consecutive bytes of a text. Its anchor (minimizer) is the position whose
next eight bytes have the smallest hash (Roberts et al., "Reducing storage requirements for
biological sequence comparison", 2004). The anchor depends only on the window's content, so equal
windows have their anchors at the same offset, and the suffixes starting there share a prefix.

Consecutive windows usually share an anchor. The range they cover is that anchor's context.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest

from tillstream.llm.arrays import binary_array, flatten_bytes, is_run_start
from tillstream.llm.dedup.spans import SPAN_SCHEMA
from tillstream.llm.documents import DOC_KEY_COLUMNS, select_keyed_texts
from tillstream.llm.tasks import map_text_chunks

HASHED_BYTES = 8
DIGEST_DTYPE = np.dtype("V16")
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
POSITION_MASK = np.uint64(2**32 - 1)
WINDOW_BATCH_SIZE = 1 << 18

SUFFIX_SCHEMA = (
    f"{SPAN_SCHEMA}, lead bigint, prefix binary, digest binary, copies bigint"
)

Recode = Callable[[pa.Array], pa.Array]
"""Encodes each text as the bytes to match on. All sizes and ranges refer to the encoded bytes."""


def sample_suffixes(
    docs: DataFrame, length: int, prefix_bytes: int, recode: Recode | None = None
) -> DataFrame:
    """Return one row per anchor, with its suffix's `prefix` and its context's range and `digest`.

    `lead` is the anchor's byte offset within the context. Periodic text has an anchor in every
    period; those identical contexts are collapsed into one row, with their count in `copies`.
    """
    if not HASHED_BYTES <= prefix_bytes <= length:
        raise ValueError(
            f"the prefix must have between {HASHED_BYTES} and {length} bytes"
        )
    sample = partial(
        _sample_chunk, length=length, prefix_bytes=prefix_bytes, recode=recode
    )
    return map_text_chunks(
        select_keyed_texts(docs), sample, SUFFIX_SCHEMA, WINDOW_BATCH_SIZE
    )


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 128-bit hash of each range of `data`."""
    ranges = map(
        memoryview(data).__getitem__, map(slice, starts.tolist(), ends.tolist())
    )
    return np.frombuffer(b"".join(map(xxh3_128_digest, ranges)), DIGEST_DTYPE)


def _sample_chunk(
    chunk: pa.RecordBatch, length: int, prefix_bytes: int, recode: Recode | None
) -> Iterator[pa.RecordBatch]:
    data, doc_offsets = flatten_bytes(
        recode(chunk["text"]) if recode else chunk["text"]
    )
    for batch_start in range(0, len(data) - length + 1, WINDOW_BATCH_SIZE):
        window_anchors = _select_anchors(
            data[batch_start : batch_start + WINDOW_BATCH_SIZE + length - 1],
            length,
            prefix_bytes,
        )
        anchor_changes = np.flatnonzero(is_run_start(window_anchors))
        anchors = batch_start + window_anchors[anchor_changes]
        # Clip each context to its anchor's document so that no window crosses a document boundary.
        doc_indices = np.searchsorted(doc_offsets, anchors, "right") - 1
        starts = np.maximum(batch_start + anchor_changes, doc_offsets[doc_indices])
        ends = (
            batch_start
            + np.append(anchor_changes[1:], len(window_anchors))
            + length
            - 1
        )
        ends = np.minimum(ends, doc_offsets[doc_indices + 1])
        contexts = np.stack([anchors, doc_indices, starts, ends])
        anchors, doc_indices, starts, ends = contexts[:, ends - starts >= length]

        digests = hash_ranges(data, starts, ends)
        run_starts = np.flatnonzero(is_run_start(digests) | is_run_start(doc_indices))
        prefixes = data[anchors[run_starts, None] + np.arange(prefix_bytes)]
        row_offsets = np.arange(len(run_starts) + 1)
        yield pa.record_batch(
            {
                **{
                    name: chunk[name].take(doc_indices[run_starts])
                    for name in DOC_KEY_COLUMNS
                },
                "start": starts[run_starts] - doc_offsets[doc_indices[run_starts]],
                "end": ends[run_starts] - doc_offsets[doc_indices[run_starts]],
                "lead": anchors[run_starts] - starts[run_starts],
                "prefix": binary_array(prefixes.ravel(), row_offsets * prefix_bytes),
                "digest": binary_array(
                    digests[run_starts].view(np.uint8),
                    row_offsets * DIGEST_DTYPE.itemsize,
                ),
                "copies": np.diff(run_starts, append=len(digests)),
            }
        )


def _select_anchors(data: np.ndarray, length: int, prefix_bytes: int) -> np.ndarray:
    """Return each window's anchor: the leftmost minimum-hash position where a full prefix fits."""
    kmers = np.ndarray(len(data) - prefix_bytes + 1, "<u8", data, strides=(1,))
    min_keys = kmers * GOLDEN_RATIO & ~POSITION_MASK | np.arange(
        len(kmers), dtype=np.uint64
    )
    num_compared = 1
    num_candidates = length - prefix_bytes + 1
    while num_compared < num_candidates:
        step = min(num_compared, num_candidates - num_compared)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        num_compared += step
    return (min_keys & POSITION_MASK).view(np.int64)
