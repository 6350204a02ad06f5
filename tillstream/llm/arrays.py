"""Small numpy and Arrow helpers for the work inside tasks."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Words(NamedTuple):
    """The words of some texts, in order. A word is a run of anything but ASCII white space."""

    vocabulary: pa.Array
    """The distinct words."""
    ids: np.ndarray
    """Each word's place in the vocabulary."""
    owners: np.ndarray
    """The number of each word's text."""
    counts: np.ndarray
    """The number of words in each text."""


def split_words(texts: pa.Array) -> Words:
    """The words of an array of strings without nulls."""
    split = pc.ascii_split_whitespace(texts)
    coded = split.flatten().dictionary_encode()
    ids = coded.indices.to_numpy().astype(np.int64)
    # White space at either end of a text leaves an empty string.
    is_word = pc.binary_length(coded.dictionary).to_numpy()[ids] > 0
    owners = pc.list_parent_indices(split).to_numpy()[is_word]
    return Words(
        coded.dictionary,
        ids[is_word],
        owners,
        np.bincount(owners, minlength=len(texts)),
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries without nulls, end to end, and the bounds of each."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The stretches of `data` between consecutive `bounds`; the reverse of `flat_bytes`."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where things of these sizes start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """True for the first value, and for each one that differs from the one before."""
    opens = np.ones(len(values), bool)
    opens[1:] = values[1:] != values[:-1]
    return opens


def iter_chunk_slices(values: pa.Array, most_bytes: int) -> Iterator[slice]:
    """Cut strings or binaries into stretches of at most `most_bytes`. A longer one is alone."""
    bounds = sizes_to_offsets(pc.binary_length(values).to_numpy())
    start = 0
    while start < len(values):
        fitting = int(np.searchsorted(bounds, bounds[start] + most_bytes, "right")) - 1
        stop = max(fitting, start + 1)
        yield slice(start, stop)
        start = stop
