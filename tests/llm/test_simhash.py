import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    frame,
    create_docs_df,
    prose,
    with_conflicting_columns,
)
from tests.support.compare import collect_sorted_rows
from tillstream.llm.dedup.simhash import drop_near_duplicates, near_duplicate_groups
from tillstream.llm.dedup.tiles import Tiling, find_similar_fingerprints


def fingerprint_plainly(text: str | None) -> int:
    lowercase_text = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercase_text)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {node: min(component) for node, component in components.items()}


def distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


@pytest.mark.parametrize(
    "tiling", [Tiling(), Tiling(tile=5, shelf=20)], ids=["one shelf", "many"]
)
def test_tiled_search_matches_all_pairs_connected_components(spark, tiling):
    rng = random.Random(1)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(30))]
    for _ in range(600):
        flipped_bits = rng.sample(range(rng.choice([20, 64])), rng.randint(1, 5))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints = [value - 2**63 for value in fingerprints]
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    similar_pairs = [
        pair for pair in combinations(fingerprints, 2) if distance(*pair) <= 3
    ]
    edges = find_similar_fingerprints(fingerprints_df, 3, tiling).collect()
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, similar_pairs
    )


def test_fingerprints_and_groups_match_reference(spark):
    rng = random.Random(2)
    originals = [prose(rng, 40) for _ in range(8)]
    variants = [f"{rng.choice(originals)} {prose(rng, 1)[:20]}" for _ in range(60)]
    texts = [
        *EDGE_CASE_TEXTS,
        prose(rng, 7000),
        *variants,
        *originals,
        *originals[:1] * 40,
    ]
    fingerprints = list(map(fingerprint_plainly, texts))
    doc_ids = range(len(texts))
    similar_pairs = [
        (a, b)
        for a, b in combinations(doc_ids, 2)
        if distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in similar_pairs)
    expected_groups = reference_components(doc_ids, similar_pairs)
    actual_rows = collect_sorted_rows(
        near_duplicate_groups(with_conflicting_columns(create_docs_df(spark, texts)))
    )
    assert [
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in actual_rows
    ] == [(doc_id, fingerprints[doc_id], expected_groups[doc_id]) for doc_id in doc_ids]


def test_keeps_one_row_per_group_with_duplicate_rows_and_null_ids(spark):
    text = prose(random.Random(3), 9)
    other_text = prose(random.Random(4), 9)
    rows = [
        (None, text),
        (5, text),
        (5, text),
        (6, f" {text}\n"),
        (None, other_text),
        (8, None),
        (9, ""),
    ]
    deduped_df = drop_near_duplicates(with_conflicting_columns(frame(spark, rows)))
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        (None, other_text),
        (5, text),
        (8, None),
    ]
    assert_extra_columns_preserved(deduped_df)


def test_handles_empty_input(spark):
    assert near_duplicate_groups(frame(spark, [])).collect() == []
