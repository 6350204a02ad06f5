"""Tokenize documents and split them into pieces that fit in a training sequence."""

from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer

from tillstream.llm.arrays import (
    binary_array,
    sizes_to_offsets,
    flatten_bytes,
    split_words,
)
from tillstream.llm.documents import text_or_empty
from tillstream.llm.tasks import map_text_chunks

ID_BYTES = 4
CACHE_BYTES = 64 << 20
WORD_BATCH_SIZE = 512
CHUNK_BYTES = 4 << 20
# If a tokenizer encodes this the same whole and word by word, assume it ignores ASCII whitespace.
PROBE_TEXT = " It's  one\tof the\n2 (two) tests,\r\nisn't\x0bit\x0c? "

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def tokenize_into_pieces(
    docs: DataFrame, definition: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split into pieces of at most `capacity` tokens.

    `definition` is the content of a tokenizer file; no special tokens are added. Each output row
    has the `doc_id`, the `piece` index, its `start` offset in the document, its `length`, and its
    `ids` as little-endian uint32. Only a document's last piece can be shorter than `capacity`.

    Null or empty text yields one piece containing only `end_id`. Rows are processed independently,
    so duplicate rows yield duplicate pieces, a null `doc_id` stays null, and empty input yields
    empty output. Other columns are ignored.
    """
    texts = docs.select(
        col("doc_id").cast("bigint"), make_valid_utf8(text_or_empty()).alias("text")
    )
    tokenize = partial(
        _tokenize_chunk, definition=definition, capacity=capacity, end_id=end_id
    )
    return map_text_chunks(texts, tokenize, PIECE_SCHEMA, CHUNK_BYTES)


def _tokenize_chunk(
    chunk: pa.RecordBatch, definition: str, capacity: int, end_id: int
) -> list[pa.RecordBatch]:
    data, offsets = _get_tokenizer(definition).encode(chunk["text"])
    ids = np.insert(data.view(np.uint32), offsets[1:] // ID_BYTES, end_id).astype(
        "<u4", copy=False
    )
    doc_lengths = np.diff(offsets) // ID_BYTES + 1
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(chunk)), piece_counts)
    piece_indices = (
        np.arange(len(doc_indices)) - sizes_to_offsets(piece_counts)[doc_indices]
    )
    piece_lengths = np.minimum(
        doc_lengths[doc_indices] - piece_indices * capacity, capacity
    )
    columns = {
        "doc_id": chunk["doc_id"].take(doc_indices),
        "piece": piece_indices.astype(np.int32),
        "start": piece_indices * capacity,
        "length": piece_lengths,
        "ids": binary_array(ids, sizes_to_offsets(piece_lengths) * ID_BYTES),
    }
    return [pa.record_batch(columns)]


class _WordCachingTokenizer:
    """Tokenizer wrapper that caches token ids per word when that does not change the output."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        ids_per_word = self._ask_words(PROBE_TEXT.split())
        self._ignores_space = self._ask_text(PROBE_TEXT) == b"".join(
            ids_per_word.to_pylist()
        )
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return all token ids as a flat byte buffer, along with each text's byte offsets."""
        if not self._ignores_space:
            return flatten_bytes(
                pa.array(map(self._ask_text, texts.to_pylist()), pa.binary())
            )
        words = split_words(texts)
        data, offsets = flatten_bytes(self._ids_of(words.vocabulary).take(words.ids))
        return data, offsets[sizes_to_offsets(words.counts)]

    def _ids_of(self, unique_words: pa.Array) -> pa.Array:
        unique_words = unique_words.cast(self._words.type)
        input_indices = pc.index_in(self._words, unique_words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(unique_words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        cache_misses = unique_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(cache_misses)
        )
        words = cache_misses.to_numpy(zero_copy_only=False).tolist()
        batches = (
            words[i : i + WORD_BATCH_SIZE]
            for i in range(0, len(words), WORD_BATCH_SIZE)
        )
        ids = pa.concat_arrays([self._ids, *map(self._ask_words, batches)])
        # Frequent words are seen early, so a full cache stops growing instead of evicting entries.
        if self._words.nbytes + cache_misses.nbytes + ids.nbytes <= CACHE_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, cache_misses]), ids
        return ids.take(cache_indices)

    def _ask_words(self, words: list[str]) -> pa.Array:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return binary_array(np.array(encoding.ids, np.uint32), offsets * ID_BYTES)

    def _ask_text(self, text: str) -> bytes:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        return np.array(encoding.ids, np.uint32).tobytes()


@lru_cache(maxsize=1)
def _get_tokenizer(definition: str) -> _WordCachingTokenizer:
    """Return a per-process tokenizer, so that workers reuse the word cache across tasks."""
    return _WordCachingTokenizer(definition)
