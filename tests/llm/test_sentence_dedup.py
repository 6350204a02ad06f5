import random

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    frame,
    create_docs_df,
    prose,
    random_sentence,
    with_conflicting_columns,
)
from tests.support.compare import nulls_first, collect_sorted_rows
from tillstream.llm.dedup.sentences import remove_repeated_sentences


def deduplicate_texts(spark, texts: list[str | None]) -> list[str | None]:
    result_df = remove_repeated_sentences(create_docs_df(spark, texts))
    return [text for _, text in collect_sorted_rows(result_df, "doc_id", "text")]


def reference_sentence_dedup(documents: list[list[str]]) -> list[str]:
    """Deduplicate by checking every sufficiently long sentence span, not just the shortest."""
    seen_spans, texts = set(), []
    for sentences in documents:
        removed_indices = set()
        for start in range(len(sentences)):
            for stop in range(start + 1, len(sentences) + 1):
                words = tuple("".join(sentences[start:stop]).split())
                if len(words) >= 24 or len(words) >= 16 and stop - start >= 3:
                    removed_indices |= (
                        set(range(start, stop)) if words in seen_spans else set()
                    )
                    seen_spans.add(words)
        texts.append(
            "".join(
                text for i, text in enumerate(sentences) if i not in removed_indices
            )
        )
    return texts


def test_matches_brute_force_reference(spark):
    rng = random.Random(1)
    sentence_pool = [
        random_sentence(rng, num_words) for num_words in (1, 2, 3, 5, 7, 9, 12, 15, 25)
    ]
    documents = [
        [
            rng.choice(sentence_pool) + rng.choice([" ", "\n", "  "])
            for _ in range(rng.randint(0, 25))
        ]
        for _ in range(120)
    ]
    assert deduplicate_texts(
        spark, list(map("".join, documents))
    ) == reference_sentence_dedup(documents)


def test_keeps_only_first_occurrence_of_frequent_passage(spark):
    rng = random.Random(2)
    passage = prose(rng, 7) + " "
    halves = [(prose(rng, 4) + " ", prose(rng, 4)) for _ in range(300)]
    texts = [
        (passage if i % 3 == 1 else "").join(parts) for i, parts in enumerate(halves)
    ]
    assert deduplicate_texts(spark, texts) == [*texts[:2], *map("".join, halves[2:])]


def test_deduplicates_by_clause_without_sentence_boundaries(spark):
    rng = random.Random(3)
    clauses = [random_sentence(rng, 10).replace(".", ", ") for _ in range(6)]
    texts = [
        f"{prefix} {''.join(clauses)}{prefix} end." for prefix in ("First", "Second")
    ]
    assert deduplicate_texts(spark, texts) == [
        texts[0],
        f"Second {clauses[0]}Second end.",
    ]


def test_preserves_short_common_phrases_and_edge_case_texts(spark):
    texts = ["No. Yes. No. Thank you.", "No. Yes. No. Thank you.", *EDGE_CASE_TEXTS]
    assert deduplicate_texts(spark, texts) == texts


def test_removes_duplicate_passage_at_end_of_long_text(spark):
    rng = random.Random(4)
    passage = prose(rng, 6)
    filler = prose(rng, 30_000)
    assert deduplicate_texts(spark, [f"{passage} {filler} {passage}"]) == [
        f"{passage} {filler} "
    ]


def test_handles_duplicate_rows_null_ids_extra_columns_and_empty_input(spark):
    text = prose(random.Random(5), 5)
    other_text = prose(random.Random(6), 5)
    rows = [(None, text), (7, text), (7, text), (8, text), (8, other_text)]
    result_df = remove_repeated_sentences(with_conflicting_columns(frame(spark, rows)))
    expected = [(None, ""), (7, text), (7, text), (8, ""), (8, other_text)]
    assert collect_sorted_rows(result_df, "doc_id", "text") == sorted(
        expected, key=nulls_first
    )
    assert_extra_columns_preserved(result_df, "removed")
    assert remove_repeated_sentences(frame(spark, [])).collect() == []
