"""Find duplicate windows within a block of contexts by exact byte comparison.

Two windows with n bytes before their anchors are equal if they match for n bytes backwards and for
the remaining bytes forwards. The suffixes at the anchors and the reversed text before them are
therefore both sorted to full depth. Equal windows share a common-prefix group in both sort orders.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tillstream.llm.arrays import (
    binary_array,
    sizes_to_offsets,
    flatten_bytes,
    is_run_start,
)
from tillstream.llm.dedup.suffix_sampling import DIGEST_DTYPE, hash_ranges
from tillstream.llm.documents import DOC_KEY_COLUMNS

LOCATION_COLUMNS = [*DOC_KEY_COLUMNS, "start"]
WINDOW_RECORD_DTYPE = np.dtype(
    [("digest", DIGEST_DTYPE), ("doc_id", "<i8"), ("version", "<i8"), ("start", "<i4")]
)


class Windows(NamedTuple):
    """All sliding windows over a block's contexts, in order."""

    data: np.ndarray
    """The concatenated context bytes."""
    starts: np.ndarray
    places: dict[str, np.ndarray]
    """Each window's document key and start offset within that document."""
    kinds: np.ndarray
    """Content ids: two windows share an id if and only if they are equal."""


def find_repeats_in_block(block: pa.Table, length: int) -> pa.Table:
    """Return the spans covered by windows that occur more than once in a block."""
    windows = _extract_windows(block, length)
    _, content_ids, counts = np.unique(
        windows.kinds, return_inverse=True, return_counts=True
    )
    repeat_indices = np.flatnonzero(counts[content_ids] > 1)
    run_starts = np.flatnonzero(
        is_run_start(windows.starts[repeat_indices] - np.arange(len(repeat_indices)))
    )
    spans = {
        name: values[repeat_indices[run_starts]]
        for name, values in windows.places.items()
    }
    span_lengths = np.diff(run_starts, append=len(repeat_indices)) + length - 1
    return pa.table({**spans, "end": spans["start"] + span_lengths})


def bucket_window_hashes(block: pa.Table, length: int, num_buckets: int) -> pa.Table:
    """Pack the hash and location of each distinct window into one row per hash bucket (`route`)."""
    windows = _extract_windows(block, length)
    _, first_indices = np.unique(windows.kinds, return_index=True)
    digests = hash_ranges(
        windows.data,
        windows.starts[first_indices],
        windows.starts[first_indices] + length,
    )
    locations = [windows.places[name][first_indices] for name in LOCATION_COLUMNS]
    records = np.rec.fromarrays([digests, *locations], WINDOW_RECORD_DTYPE)
    bucket_ids = digests.view("<i8")[::2] % num_buckets
    bucket_order = np.argsort(bucket_ids)
    bucket_starts = np.flatnonzero(is_run_start(bucket_ids[bucket_order]))
    byte_offsets = (
        np.append(bucket_starts, len(bucket_ids)) * WINDOW_RECORD_DTYPE.itemsize
    )
    payloads = binary_array(records[bucket_order].view(np.uint8), byte_offsets)
    return pa.table(
        {"route": bucket_ids[bucket_order][bucket_starts], "windows": payloads}
    )


def _extract_windows(block: pa.Table, length: int) -> Windows:
    data, context_offsets = flatten_bytes(block["text"].combine_chunks())
    anchor_offsets = block["lead"].to_numpy()
    window_counts = np.diff(context_offsets) - length + 1
    context_indices = np.repeat(np.arange(len(block)), window_counts)
    window_offsets = (
        np.arange(len(context_indices))
        - sizes_to_offsets(window_counts)[context_indices]
    )
    locations = {
        name: block[name].to_numpy()[context_indices] for name in LOCATION_COLUMNS
    }
    locations["start"] += window_offsets

    # The sort keys include bytes outside a context, but none of its windows extend that far.
    windows_by_end = sliding_window_view(np.pad(data, length), length)
    anchors = context_offsets[:-1] + anchor_offsets
    bytes_before = anchor_offsets[context_indices] - window_offsets
    backward_ids = _prefix_group_ids(windows_by_end[anchors, ::-1])[
        context_indices, bytes_before
    ]
    forward_ids = _prefix_group_ids(windows_by_end[anchors + length])[
        context_indices, length - bytes_before
    ]
    content_ids = (bytes_before * len(block) + backward_ids) * len(block) + forward_ids
    return Windows(
        data, context_offsets[context_indices] + window_offsets, locations, content_ids
    )


def _prefix_group_ids(texts: np.ndarray) -> np.ndarray:
    """Return a group id for each row and prefix length. Rows with equal prefixes share an id."""
    num_rows, width = texts.shape
    order = np.argsort(np.ascontiguousarray(texts).view(f"V{width}").ravel())
    matches_previous = texts[order[1:]] == texts[order[:-1]]
    lcp_lengths = np.where(
        matches_previous.all(axis=1), width, matches_previous.argmin(axis=1)
    )
    group_ids = np.zeros((num_rows, width + 1), np.int32)
    group_ids[order[1:]] = np.cumsum(
        lcp_lengths[:, None] < np.arange(width + 1), axis=0, dtype=np.int32
    )
    return group_ids
