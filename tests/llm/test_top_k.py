import math
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import with_conflicting_columns
from tests.support.compare import collect_sorted_rows
from tillstream.llm.queries import nearest_embeddings, read_corpus_table
from tillstream.llm.search.bit_slices import SlicedBlock
from tillstream.llm.search.top_k import build_index, quantise, search_index

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"
COMPONENTS = st.integers(-2, 2) | st.integers(-(2**40), 2**40)
VECTORS = st.lists(COMPONENTS, min_size=3, max_size=3)


def brute_force_search(rows: list[tuple], query_stride: int, k: int = 5) -> list[tuple]:
    vectors = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in rows
    ]
    results = []
    for query_id, query in dict(vectors).items():
        if query_id % query_stride == 0:
            candidates = (row for row in vectors if row[0] != query_id)
            ranked = sorted(
                (-sum(a * b for a, b in zip(query, vector)), id_)
                for id_, vector in candidates
            )
            results += [
                (query_id, rank, id_, -neg_score)
                for rank, (neg_score, id_) in enumerate(ranked[:k], 1)
            ]
    return sorted(results)


def search(spark, rows: list[tuple], query_stride: int) -> list[tuple]:
    vectors_df = quantise(
        with_conflicting_columns(spark.createDataFrame(rows, EMBEDDINGS_SCHEMA))
    )
    queries_df = vectors_df.filter(f"vec_id % {query_stride} = 0")
    return collect_sorted_rows(
        search_index(
            build_index(vectors_df, block_rows=70), queries_df, 5, batch_size=8
        )
    )


@settings(deadline=None)
@given(st.lists(VECTORS, min_size=1, max_size=150), VECTORS, st.integers(1, 6))
def test_bit_sliced_search_returns_exact_top_k(vectors, query, k):
    block = SlicedBlock.build(np.arange(len(vectors)), np.array(vectors))
    scores = [
        (i, sum(a * b for a, b in zip(query, vector)))
        for i, vector in enumerate(vectors)
    ]
    expected = sorted(scores[1:], key=lambda hit: (-hit[1], hit[0]))[:k]
    assert sorted(block.search(np.array(query), k, without_id=0)) == sorted(expected)


def test_search_handles_multiple_blocks_ties_duplicates_and_invalid_vectors(spark):
    rng = random.Random(1)
    rows = [
        (id_, [rng.uniform(-1, 1) for _ in range(rng.randint(0, 6))])
        for id_ in range(-20, 200)
    ]
    rows += [(id_, [0.9, -0.9, 0.5]) for id_ in range(200, 300)] + rows[20:25]
    invalid_vectors = [None, [1.0, None], [math.nan], [math.inf, 1.0], [1e300]]
    invalid_rows = [
        (None, [9.0]),
        *((1000 + 10 * i, vector) for i, vector in enumerate(invalid_vectors)),
    ]
    assert search(spark, rows + invalid_rows, 10) == brute_force_search(rows, 10)


def test_search_handles_fewer_than_k_candidates_score_overflow_and_empty_input(spark):
    rows = [(0, [1e12]), (1, [1e12]), (2, [-1.0])]
    assert search(spark, rows, 50) == [(0, 1, 1, 2**63 - 1), (0, 2, 2, -65536 * 10**12)]
    assert search(spark, [], 50) == []


def test_nearest_embeddings_match_brute_force_on_sample_data(spark, sample_dir):
    rows = (
        read_corpus_table(spark, sample_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    assert collect_sorted_rows(
        nearest_embeddings(spark, sample_dir)
    ) == brute_force_search(rows, 50)
