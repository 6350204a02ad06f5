"""Exact substring deduplication: remove long byte sequences that repeat within a corpus."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillstream.llm.dedup.spans import remaining_bytes, with_ranges
from tillstream.llm.dedup.suffix_index import SuffixIndex
from tillstream.llm.dedup.suffix_matches import repeated_spans
from tillstream.llm.dedup.suffix_words import find_repeated_passages
from tillstream.llm.tasks import save_checkpoint
from tillstream.workspace import new_scratch_path

QUANTILE_ERROR = 0.001


def remove_repeated_substrings(
    docs: DataFrame,
    length: int = 400,
    batches: int = 4,
    passage_words: int | None = None,
) -> DataFrame:
    """Remove every byte covered by a `length`-byte window that occurs more than once.

    All occurrences are removed, including the first, overlapping ones and those in the same
    document. Matches never cross document boundaries. Adds `removed` (the merged byte ranges) and
    `kept` (the remaining bytes); a range boundary may split a multi-byte character. Documents are
    indexed in `batches` ranges of `doc_id`, which does not affect the result. To add batches
    incrementally, maintain a `SuffixIndex` and call `remove_indexed_repeats`.

    A repeated passage is not removed if it has too few bytes or its occurrences differ in
    whitespace. Set `passage_words` to report these too, in a `passages` column: the merged word
    index ranges covered by repeated sequences of that many words. It is computed on the input text
    and removes nothing.

    Every row is returned regardless of length, and empty input gives empty output. Null text is
    treated as empty. Duplicate rows count as repeats, and ids may be null or non-unique. Other
    columns pass through, except that those named like an output column are replaced.
    """
    spark = docs.sparkSession
    index = SuffixIndex(spark, new_scratch_path(spark, "suffix-index"), length)
    for batch in _split_by_id_range(docs, batches):
        index.add(batch)
    return remove_indexed_repeats(docs, index, passage_words)


def remove_indexed_repeats(
    docs: DataFrame, index: SuffixIndex, passage_words: int | None = None
) -> DataFrame:
    """Like `remove_repeated_substrings`, but use an existing index.

    `docs` must be the union of all batches added to `index`.
    """
    spans = repeated_spans(index.matches(), docs, index.manifest.length)
    spans_by_column = {"removed": save_checkpoint(spans, "repeated-bytes")}
    if passage_words is not None:
        spans_by_column["passages"] = save_checkpoint(
            find_repeated_passages(docs, passage_words), "repeated-words"
        )
    return with_ranges(docs, **spans_by_column).withColumn("kept", remaining_bytes())


def _split_by_id_range(docs: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split `docs` into similarly sized `doc_id` ranges. Files sorted by id are read only once."""
    probabilities = [i / num_batches for i in range(1, num_batches)]
    quantiles = (
        docs.approxQuantile("doc_id", probabilities, QUANTILE_ERROR)
        if probabilities
        else []
    )
    batches = []
    remaining = docs
    doc_id = col("doc_id")
    for upper_bound in sorted(
        {int(quantile) for quantile in quantiles if abs(quantile) < 2**63}
    ):
        batches.append(remaining.filter(doc_id <= upper_bound))
        remaining = docs.filter((doc_id > upper_bound) | doc_id.isNull())
    return [*batches, remaining]
