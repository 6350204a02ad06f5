import random

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    frame,
    prose,
    with_conflicting_columns,
)
from tests.support.compare import collect_sorted_rows
from tillstream.llm.queries import read_corpus_table
from tillstream.llm.tasks import save_checkpoint


def write_tables(spark, data_dir, rows: list[tuple], labels: list[tuple]) -> str:
    docs = with_conflicting_columns(
        frame(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    )
    docs.write.parquet(str(data_dir / "documents.parquet"))
    labels_df = spark.createDataFrame(labels, "doc_id bigint, quality int")
    labels_df.write.parquet(str(data_dir / "labels.parquet"))
    return str(data_dir)


def test_each_stage_removes_only_its_target_defects(spark, tmp_path):
    rng = random.Random(1)
    passage = prose(rng, 8)
    clean_docs = {doc_id: prose(rng, rng.randint(20, 60)) for doc_id in range(60)}
    clean_docs |= {
        0: prose(rng, 3000),
        1: f"{clean_docs[1]} {passage}",
        None: prose(rng, 30),
    }
    # Synthetic low-quality documents that pass the rule-based filter.
    low_quality_docs = {
        doc_id: prose(rng, 20).replace(" ", " | ") for doc_id in range(100, 130)
    }
    duplicates = [
        (200, clean_docs[3]),
        (201, f"{clean_docs[0]} More."),
        (4, clean_docs[4]),
    ]
    repeated_passage_docs = {2: f"{passage} {clean_docs[2]}", 300: passage}
    rejected_by_rules = [*enumerate(EDGE_CASE_TEXTS, 400), (500, f"{passage} " * 3)]

    after_near_dedup = list((clean_docs | repeated_passage_docs).items())
    after_classifier = after_near_dedup + duplicates
    after_rules = after_classifier + list(low_quality_docs.items())
    labels = [
        (doc_id, int(doc_id in clean_docs)) for doc_id in [*range(50), *range(100, 125)]
    ]
    data_dir = write_tables(spark, tmp_path, after_rules + rejected_by_rules, labels)

    docs = read_corpus_table(spark, data_dir)
    input_dtypes, (*filter_stages, (_, pack)) = docs.dtypes, corpus_pipeline.STAGES
    expected = [
        after_rules,
        after_classifier,
        after_near_dedup,
        list(clean_docs.items()),
    ]
    for (name, stage), rows in zip(filter_stages, expected, strict=True):
        docs = save_checkpoint(stage(spark, docs, data_dir), name)
        assert docs.dtypes == input_dtypes
        assert collect_sorted_rows(docs, "doc_id", "text") == collect_sorted_rows(
            frame(spark, rows)
        ), name
    assert_extra_columns_preserved(docs)
    assert docs.filter("n_chars <> length(text)").isEmpty()
    assert {row.doc_id for row in pack(spark, docs, data_dir).collect()} == set(
        clean_docs
    )


@pytest.mark.parametrize(
    "name, rows_left",
    list(zip(dict(corpus_pipeline.STAGES), [3, 6, 3, 5, 6], strict=True)),
)
def test_each_stage_handles_edge_case_rows_in_isolation(
    spark, tmp_path, name, rows_left
):
    text = prose(random.Random(2), 9)
    rows = [(1, text), (1, text), (None, text), (2, None), (3, ""), (4, "short")]
    data_dir = write_tables(spark, tmp_path, rows, [(1, None)])
    stage = dict(corpus_pipeline.STAGES)[name]
    assert (
        len(stage(spark, read_corpus_table(spark, data_dir), data_dir).collect())
        == rows_left
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "none kept"])
def test_empty_corpus_produces_no_pieces(spark, tmp_path, rows):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, rows, [])).collect()
        == []
    )
