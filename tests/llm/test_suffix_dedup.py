import random
from collections import Counter
from hashlib import sha256
from itertools import groupby

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    frame,
    create_docs_df,
    prose,
    with_conflicting_columns,
)
from tillstream.llm.dedup.spans import with_removed_ranges
from tillstream.llm.dedup.substrings import (
    remove_indexed_repeats,
    remove_repeated_substrings,
)
from tillstream.llm.dedup.suffix_index import SuffixIndex
from tillstream.llm.dedup.suffix_matches import repeated_spans
from tillstream.llm.queries import repeated_substring_stats


def reference_removed_ranges(
    texts: list[str | None], length: int
) -> list[list[tuple[int, int]]]:
    """Return the merged byte ranges of each text's repeated windows, computed by brute force."""
    encoded = [(text or "").encode() for text in texts]
    windows = [
        [hash(data[i : i + length]) for i in range(len(data) - length + 1)]
        for data in encoded
    ]
    window_counts = Counter(
        window for text_windows in windows for window in text_windows
    )
    ranges_per_text = []
    for text_windows in windows:
        ranges_per_text.append(ranges := [])
        for start in (
            i for i, window in enumerate(text_windows) if window_counts[window] > 1
        ):
            should_merge = ranges and start <= ranges[-1][1]
            ranges.append((ranges.pop()[0] if should_merge else start, start + length))
    return ranges_per_text


def assert_matches_reference(result_df, length: int) -> None:
    rows = result_df.collect()
    expected = reference_removed_ranges([row.text for row in rows], length)
    assert any(expected)
    assert [list(map(tuple, row.removed)) for row in rows] == expected


def generate_texts_with_repeats(rng: random.Random, count: int) -> list[str]:
    """Generate texts with variable-length repeats from excerpts, periodic runs and noise."""
    source = prose(rng, 12)

    def generate_fragment() -> str:
        start = rng.randrange(len(source))
        size = rng.randint(1, 70)
        noise = "".join(rng.choices("xyé", k=size))
        return rng.choice(
            [source[start : start + size], noise, (noise[:3] * size)[:size]]
        )

    return [
        "".join(generate_fragment() for _ in range(rng.randint(0, 6)))
        for _ in range(count)
    ]


def test_handles_edge_case_texts_duplicate_rows_null_ids_and_extra_columns(spark):
    rng = random.Random(1)
    passage = prose(rng, 30)
    long_text = prose(rng, 9000)
    duplicate = prose(rng, 12)
    at_threshold = rng.randbytes(200).hex()
    below_threshold = rng.randbytes(200).hex()[1:]
    texts = [
        *EDGE_CASE_TEXTS,
        f"{long_text} {passage}",
        long_text[200_000:300_000],
        passage[:300],
        passage[300:600],
    ]
    texts += [
        f"{marker}{part}{marker}"
        for part in (at_threshold, below_threshold, passage[700:])
        for marker in "<>"
    ]
    rows = [
        *enumerate(texts),
        (99, duplicate),
        (99, duplicate),
        (99, prose(rng, 9)),
        (None, passage[900:]),
    ]
    result_df = remove_repeated_substrings(
        with_conflicting_columns(frame(spark, rows))
    ).cache()
    assert result_df.count() == len(rows)
    assert_matches_reference(result_df, 400)
    for row in result_df.collect():
        data = bytearray((row.text or "").encode())
        for start, end in reversed(row.removed):
            del data[start:end]
        assert row.kept == data
    assert_extra_columns_preserved(result_df, "removed", "kept")


@pytest.fixture(scope="module")
def grown(spark, tmp_path_factory):
    """Build an index from six batches, reopening it and recording its level sizes for each."""
    index_dir = str(tmp_path_factory.mktemp("index"))
    texts = generate_texts_with_repeats(random.Random(2), 300)
    batches = [list(enumerate(texts))[i::6] for i in range(6)]
    duplicate_row = (1000, prose(random.Random(3), 2))
    batches[0].append(duplicate_row)
    batches[5].append(duplicate_row)
    level_sizes = []
    for batch in batches:
        index = SuffixIndex(spark, index_dir, length=30, prefix_bytes=8)
        index.add(frame(spark, batch))
        level_sizes.append(list(index.manifest.levels.values()))
    return index, frame(spark, [row for batch in batches for row in batch]), level_sizes


def test_index_levels_compact_into_power_of_two_sizes(grown):
    index, _, level_sizes = grown
    assert level_sizes == [[1], [1, 1], [2, 1], [2, 1, 1], [4, 1], [4, 1, 1]]
    prefixes = [bytes(row.prefix) for row in index.levels()[0].collect()]
    assert len(prefixes) == len(set(prefixes))


def test_finds_all_repeats_across_batches(grown):
    index, docs_df, _ = grown
    assert_matches_reference(remove_indexed_repeats(docs_df, index), 30)


def test_finds_all_repeats_when_prefix_spans_multiple_blocks(grown):
    index, docs_df, _ = grown
    seeds = sorted(row.seed for row in index.matches().collect())
    assert max(len(list(group)) for _, group in groupby(seeds)) > 10
    assert_matches_reference(
        with_removed_ranges(
            docs_df, repeated_spans(index.matches(), docs_df, 30, block_size=2)
        ),
        30,
    )


@pytest.mark.parametrize("texts", [[], ["short", None]], ids=["no rows", "no windows"])
def test_removes_nothing_from_empty_or_short_input(spark, texts):
    result_df = remove_repeated_substrings(
        create_docs_df(spark, texts), batches=1
    ).orderBy("doc_id")
    assert [row.kept for row in result_df.collect()] == [
        (text or "").encode() for text in texts
    ]


def test_reports_passages_over_50_words_even_below_removal_threshold(spark, tmp_path):
    def make_words(prefix: str, count: int, separator: str = " ") -> str:
        return separator.join(f"{prefix}{i:02}" for i in range(count))

    passage_words_by_text = {
        f"one {make_words('a', 51)} two": 51,
        make_words("a", 51, separator=" \n"): 51,
        f"three {make_words('b', 50)} four": 0,
        f"five {make_words('b', 50)} six": 0,
        make_words("alone", 200): 0,
        "": 0,
    }
    long_text = make_words("lengthy", 60)
    docs_df = create_docs_df(spark, [*passage_words_by_text, long_text, long_text])
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    report_df = repeated_substring_stats(spark, str(tmp_path))
    expected = [
        (len(text), 0, 0, sha256(text.encode()).hexdigest(), passage_words)
        for text, passage_words in passage_words_by_text.items()
    ]
    expected += [(599, 599, 1, sha256().hexdigest(), 60)] * 2
    assert [row[1:] for row in sorted(report_df.collect())] == expected
    assert (
        report_df.columns
        == "doc_id n_bytes n_removed n_spans kept_sha256 n_passage_words".split()
    )


@pytest.mark.parametrize("size", [3, 51])
def test_passages_exactly_cover_repeated_word_ngrams(spark, size):
    rng = random.Random(4)
    source_words = prose(rng, 40).split()
    duplicate = prose(rng, 12)
    boilerplate = " ".join(prose(rng, 9).split()[: size - 1])
    long_text = prose(rng, 5000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[200_000:300_000],
        "x y z " * 17 + "x",
        "u v w " * 18,
    ]
    for _ in range(20):
        start = rng.randrange(len(source_words))
        excerpt = rng.choice([" ", "\t\n"]).join(
            source_words[start : start + rng.randint(45, 70)]
        )
        texts.append(f"{prose(rng, 2)} {excerpt} {prose(rng, 1)}")
    texts += [
        f"{prose(rng, 1)} {boilerplate} {rng.randrange(600)} {prose(rng, 1)}"
        for _ in range(600)
    ]
    rows = [
        *enumerate(texts),
        (-1, duplicate),
        (-1, duplicate),
        (-1, prose(rng, 9)),
        (None, long_text[:900]),
    ]
    docs_df = with_conflicting_columns(frame(spark, rows))
    result_df = remove_repeated_substrings(
        docs_df, batches=1, passage_words=size
    ).cache()

    def get_word_ngrams(text: str | None) -> list[bytes]:
        words = (text or "").encode().split()
        return [b" ".join(words[i : i + size]) for i in range(len(words) - size + 1)]

    ngram_counts = Counter(ngram for _, text in rows for ngram in get_word_ngrams(text))
    assert result_df.count() == len(rows)
    for row in result_df.collect():
        starts = [
            i
            for i, ngram in enumerate(get_word_ngrams(row.text))
            if ngram_counts[ngram] > 1
        ]
        covered_positions = sorted(
            {i for start in starts for i in range(start, start + size)}
        )
        assert [
            i for start, end in row.passages for i in range(start, end)
        ] == covered_positions
    assert_matches_reference(result_df, 400)
    assert_extra_columns_preserved(result_df, "removed", "kept")
