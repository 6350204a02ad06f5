"""Deduplicate passages across a corpus by matching spans of consecutive sentences."""

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, struct, when
from xxhash import xxh3_128_digest

from tillstream.llm.dedup.spans import SPAN_SCHEMA, remaining_bytes, with_removed_ranges
from tillstream.llm.documents import DOC_KEY_COLUMNS, select_keyed_texts
from tillstream.llm.tasks import map_text_chunks, save_checkpoint

# A sentence ends at a newline, or at terminal punctuation and any closing quotes followed by
# whitespace. Full-width punctuation needs no whitespace. Sentences include trailing whitespace.
SENTENCE_END = re.compile(r"""(?:[.!?](?:["')\]]|”|’|»)*\s|\n|。|！|？)\s*""".encode())
CLAUSE_END = re.compile(rb"[,;:]\s+")


@dataclass(frozen=True)
class SpanSize:
    """Thresholds that determine how many consecutive sentences form a span."""

    sentences: int = 3
    min_words: int = 16
    """Extend a span to at least this many words, to avoid chance matches like "No. Yes. No."."""
    enough_words: int = 24
    """End a span early once it has this many words, so passages of few, long sentences form one."""
    run_on_words: int = 24
    """Split sentences with more words than this into clauses, each treated as a sentence."""


def remove_repeated_sentences(
    docs: DataFrame, size: SpanSize = SpanSize()
) -> DataFrame:
    """Remove every sentence that belongs to a duplicate of an earlier span.

    Spans are generated to start and to end at each sentence. They are compared by their words,
    ignoring whitespace differences, and ordered by `doc_id`, then position. The first occurrence of
    a passage is kept, including within a single document. `text` is replaced with the remaining
    text, and `removed` lists the removed byte ranges. Only 128-bit hashes are compared. Skew, such
    as a span found in a third of all documents, is handled by partial aggregation and by adaptive
    query execution splitting the skewed join partition.

    Every row is returned regardless of length, and empty input gives empty output. Null and empty
    texts are unchanged. A null `doc_id` sorts last, and rows with the same id are ordered by text
    hash. Rows with the same id and text are treated as one document and get the same result. Other
    columns pass through, except that an existing `removed` column is overwritten.
    """
    hashed = map_text_chunks(
        select_keyed_texts(docs),
        partial(_hash_spans, size=size),
        f"{SPAN_SCHEMA}, digest binary",
    )
    spans = save_checkpoint(hashed, "sentence-spans")
    span_id = struct(*DOC_KEY_COLUMNS, "start")
    stats = spans.groupBy("digest").agg(
        F.min(span_id).alias("first"), count("*").alias("copies")
    )
    repeated_digests = save_checkpoint(stats.filter("copies > 1"), "repeated-spans")
    duplicates = spans.join(repeated_digests, "digest").filter(span_id != col("first"))
    duplicates = save_checkpoint(
        duplicates.select(*DOC_KEY_COLUMNS, "start", "end"), "later-spans"
    )
    deduplicated_text = when(isnotnull("text"), remaining_bytes().cast("string"))
    return with_removed_ranges(docs, duplicates).withColumn("text", deduplicated_text)


def _hash_spans(chunk: pa.RecordBatch, size: SpanSize) -> Iterator[pa.RecordBatch]:
    spans = [
        (row_index, *span)
        for row_index, text in enumerate(chunk["text"].to_pylist())
        for span in _spans(text, size)
    ]
    if spans:
        row_indices, starts, ends, digests = zip(*spans)
        doc_keys = chunk.select(DOC_KEY_COLUMNS).take(np.array(row_indices))
        columns = [
            *doc_keys.columns,
            pa.array(starts),
            pa.array(ends),
            pa.array(digests),
        ]
        yield pa.record_batch(columns, [*DOC_KEY_COLUMNS, "start", "end", "digest"])


def _spans(text: bytes, size: SpanSize) -> Iterator[tuple[int, int, bytes]]:
    """Yield (start, end, digest) for the shortest span that starts or ends at each sentence."""
    offsets, sentences = _split_sentences(text, size.run_on_words)
    word_offsets = list(accumulate(map(len, sentences), initial=0))
    normalized = list(map(b" ".join, sentences))
    stops = [
        max(
            bisect_left(word_offsets, word_offset + size.min_words),
            min(
                start + size.sentences,
                bisect_left(word_offsets, word_offset + size.enough_words),
            ),
        )
        for start, word_offset in enumerate(word_offsets)
    ]
    for start, (min_stop, next_stop) in enumerate(pairwise(stops)):
        for stop in range(min_stop, min(max(min_stop + 1, next_stop), len(offsets))):
            yield offsets[start], offsets[stop], xxh3_128_digest(
                b" ".join(normalized[start:stop])
            )


def _split_sentences(
    text: bytes, run_on_words: int
) -> tuple[list[int], list[list[bytes]]]:
    """Split `text` into sentences and return their boundary byte offsets and word lists."""
    offsets, sentences = [0], []
    for end in [*(match.end() for match in SENTENCE_END.finditer(text)), len(text)]:
        words = text[offsets[-1] : end].split()
        if len(words) > run_on_words:
            for match in CLAUSE_END.finditer(text, offsets[-1], end):
                sentences.append(text[offsets[-1] : match.end()].split())
                offsets.append(match.end())
            words = text[offsets[-1] : end].split()
        if words:
            sentences.append(words)
            offsets.append(end)
    return offsets, sentences
