from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    frame,
    create_docs_df,
    with_conflicting_columns,
)
from tests.support.compare import collect_sorted_rows
from tillstream.llm.queries import shard_assignments
from tillstream.llm.sharding import assign_shards, permute_index, write_shards


def places(spark, count: int, seed: int = 0) -> list[int]:
    return [
        row[0]
        for row in spark.range(count)
        .select(permute_index(col("id"), count, seed))
        .collect()
    ]


@pytest.mark.parametrize("count", [1, 2, 3, 5, 16, 17, 1000, 1025])
def test_cycle_walking_produces_a_permutation(spark, count):
    assert sorted(places(spark, count)) == list(range(count))


def test_permutation_is_uncorrelated_and_depends_on_seed(spark):
    first = places(spark, 5000)
    second = places(spark, 5000, seed=1)
    correlations = np.corrcoef([first, second, range(5000), np.roll(first, 1)])
    assert np.abs(correlations[0, 1:]).max() < 0.05


def test_shard_assignment_depends_on_rank_not_partitioning(spark):
    doc_ids = [i**3 for i in range(-300, 700)]
    expected = [
        (doc_id, position % 7, position // 7)
        for doc_id, position in zip(doc_ids, places(spark, 1000))
    ]
    docs = frame(spark, [(doc_id, "same") for doc_id in reversed(doc_ids)])
    for input_df in (docs, docs.repartition(5, "doc_id")):
        assert (
            collect_sorted_rows(assign_shards(input_df, 7), "doc_id", "shard", "slot")
            == expected
        )


def test_edge_case_and_duplicate_rows_get_unique_shard_slots(spark):
    rows = [
        (doc_id, text)
        for doc_id in (None, 1, 1)
        for text in [*EDGE_CASE_TEXTS, "long " * 10**6]
    ]
    sharded_df = assign_shards(with_conflicting_columns(frame(spark, rows)), 4)
    assert collect_sorted_rows(sharded_df, "slot", "shard") == [
        divmod(position, 4) for position in range(len(rows))
    ]
    assert_extra_columns_preserved(sharded_df, "shard", "slot")
    assert assign_shards(frame(spark, []), 4).collect() == []


def test_writes_each_shard_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(create_docs_df(spark, ["x"] * 200), 2), str(tmp_path / "shards")
    )
    for shard in range(2):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(100))


def test_sample_is_sharded_evenly_without_python_udfs(spark, sample_dir, capsys):
    assignments_df = shard_assignments(spark, sample_dir)
    shard_sizes = Counter(row.shard for row in assignments_df.collect())
    assert (
        len(shard_sizes) == 24
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )
    assignments_df.explain()
    plan = capsys.readouterr().out
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas", "RDD"))
