import random
import re
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    frame,
    create_docs_df,
    prose,
    with_conflicting_columns,
)
from tests.support.compare import collect_sorted_rows
from tillstream.llm.quality.rules import apply_quality_rules
from tillstream.llm.quality.suffix_arrays import build_lcp_array, build_suffix_array

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def count_words_in_repeats(words: list[str], size: int) -> int:
    ngrams = [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]
    ngram_counts = Counter(ngrams)
    repeat_starts = [i for i, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
    return len({start + offset for start in repeat_starts for offset in range(size)})


def reference_metrics(text: str) -> dict:
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    low, high = 0, len(words)
    while high - low > 1:
        size = (low + high) // 2
        low, high = (size, high) if count_words_in_repeats(words, size) else (low, size)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": count_words_in_repeats(words, 3),
        "n_covered_words": count_words_in_repeats(words, 5),
        "longest_repeat": low,
    }


@given(st.lists(st.integers(1, 3), max_size=60))
def test_suffix_array_is_sorted_and_lcp_array_is_exact(symbols):
    sequence = [*symbols, 0]
    suffix_array = build_suffix_array(np.array(sequence))
    assert suffix_array.tolist() == sorted(
        range(len(sequence)), key=lambda start: sequence[start:]
    )
    for prev_start, start, lcp in zip(
        suffix_array,
        suffix_array[1:],
        build_lcp_array(np.array(sequence), suffix_array)[1:],
    ):
        assert sequence[prev_start : prev_start + lcp] == sequence[start : start + lcp]
        assert sequence[prev_start + lcp] != sequence[start + lcp]


def test_metrics_match_reference(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "c\n", "é# ", "\n", "\t"]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randint(0, 90))) for _ in range(200)
    ]
    for row in apply_quality_rules(create_docs_df(spark, texts)).collect():
        expected = reference_metrics(row.text or "")
        assert {name: row[name] for name in expected} == expected


def test_rule_thresholds_at_boundary_values(spark):
    def build_text(num_words: int, span_length: int = 0, num_spans: int = 1) -> str:
        """Build a text of unique words, except for `num_spans` spans that each occur twice."""
        unique_words = (f"w{i}" for i in range(num_words))
        body = [
            word
            for span_index in [*range(num_spans)] * 2
            for word in [
                *(f"r{span_index}-{i}" for i in range(span_length)),
                next(unique_words),
            ]
        ]
        return " ".join(
            body + [next(unique_words) for _ in range(num_words - len(body))]
        )

    cases = [
        (build_text(49), True, False),
        (build_text(50), False, True),
        (build_text(96, span_length=3, num_spans=8), False, True),
        (build_text(95, span_length=3, num_spans=8), True, False),
        (build_text(100, span_length=15), False, True),
        (build_text(99, span_length=15), False, False),
        (build_text(2000, span_length=200), False, True),
        (build_text(2000, span_length=201), False, False),
    ]
    result_df = apply_quality_rules(create_docs_df(spark, [case[0] for case in cases]))
    expected = [(doc_id, *case[1:]) for doc_id, case in enumerate(cases)]
    assert collect_sorted_rows(result_df, "doc_id", "base_failed", "kept") == expected


def test_detects_repeat_at_end_of_long_text(spark):
    words = [f"w{i}" for i in range(400_000)]
    row = apply_quality_rules(
        create_docs_df(spark, [" ".join(words + words[:300])])
    ).first()
    assert (row.n_words, row.longest_repeat, row.kept) == (400_300, 300, False)


def test_handles_duplicate_rows_null_ids_extra_columns_and_empty_input(spark):
    text = prose(random.Random(2), 10)
    result_df = apply_quality_rules(
        with_conflicting_columns(frame(spark, [(1, text), (1, text), (None, None)]))
    )
    assert collect_sorted_rows(result_df, "doc_id", "kept") == [
        (None, False),
        (1, True),
        (1, True),
    ]
    assert_extra_columns_preserved(result_df, "kept", "n_words", "base_failed")
    assert apply_quality_rules(frame(spark, [])).collect() == []
