"""Quality rules that reject short or repetitive documents, using a word-level suffix array."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, lit, regexp_count, size, split

from tillstream.llm.arrays import sizes_to_offsets, split_words
from tillstream.llm.documents import text_or_empty
from tillstream.llm.quality.suffix_arrays import find_maximal_repeats
from tillstream.llm.tasks import with_text_results

SYMBOL_PATTERN = r"[#*$%&|<>]"
WORD_CHAR_PATTERN = r"[^\x20\x09-\x0D]"
WINDOW_WORDS = 3

METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_repeat_words bigint,"
    " n_covered_words bigint, longest_repeat bigint"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to be kept. All lengths are in words."""

    min_words: int = 50
    max_window_percent: int = 50
    """Maximum percentage of words covered by repeated word trigrams."""
    min_repeat: int = 5
    """Minimum repeat length counted towards coverage. Shorter repeats are normal in natural text."""
    max_covered_percent: int = 30
    max_repeat: int = 200


def apply_quality_rules(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Add quality metrics and pass/fail flags to each document. Words are split on ASCII whitespace.

    - `n_words`, `word_chars`: number of words and their total length in code points
    - `n_symbols`: occurrences of the characters # * $ % & | < >
    - `n_dup_lines`: non-blank lines that duplicate an earlier line
    - `n_repeat_words`: words covered by repeated word trigrams
    - `n_covered_words`: words in the union of all maximal repeats of at least `min_repeat` words
    - `longest_repeat`: words in the longest repeated span; its occurrences may overlap
    - `base_failed`: the document has too few words, or too many in repeated trigrams
    - `kept`: the base checks pass, and repeat coverage and the longest repeat are within limits

    Each row is evaluated independently on its full text, without a shuffle, so duplicate rows get
    the same result and empty input produces empty output. Null or empty text has no words and is
    rejected. Other columns pass through, including nulls; those with an output column's name are
    overwritten.
    """
    docs_with_metrics = with_text_results(
        docs,
        partial(_compute_metrics, min_repeat=thresholds.min_repeat),
        METRICS_SCHEMA,
    )
    num_words = col("n_words")
    base_failed = (num_words < thresholds.min_words) | (
        100 * col("n_repeat_words") > thresholds.max_window_percent * num_words
    )
    is_repetitive = (
        100 * col("n_covered_words") > thresholds.max_covered_percent * num_words
    ) | (col("longest_repeat") > thresholds.max_repeat)
    return docs_with_metrics.withColumns(
        {
            "n_symbols": regexp_count(text_or_empty(), lit(SYMBOL_PATTERN)).cast(
                "bigint"
            ),
            "n_dup_lines": _count_duplicate_lines(text_or_empty()).cast("bigint"),
            "base_failed": base_failed,
            "kept": ~base_failed & ~is_repetitive,
        }
    )


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_CHAR_PATTERN))
    return size(lines) - size(array_distinct(lines))


def _compute_metrics(texts: pa.Array, min_repeat: int) -> dict[str, np.ndarray]:
    words = split_words(texts)
    # Give each text a disjoint symbol range so the whole chunk can share one suffix array.
    symbols = words.owners * len(words.vocabulary) + words.ids
    text_indices, starts, ends = find_maximal_repeats(
        symbols, sizes_to_offsets(words.counts)
    )

    def sum_by_text(indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(indices, values, len(texts)).astype(np.int64)

    def count_covered_words(min_length: int) -> np.ndarray:
        mask = ends - starts >= min_length
        prev_ends = np.append(0, ends[mask])[:-1]
        return sum_by_text(
            text_indices[mask], ends[mask] - np.maximum(starts[mask], prev_ends)
        )

    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, text_indices, ends - starts)
    return {
        "n_words": words.counts,
        "word_chars": sum_by_text(
            words.owners, pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
        ),
        "n_repeat_words": count_covered_words(WINDOW_WORDS),
        "n_covered_words": count_covered_words(min_repeat),
        "longest_repeat": longest_repeat,
    }
