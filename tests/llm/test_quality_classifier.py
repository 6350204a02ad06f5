import random
import zlib

import numpy as np
import pyarrow as pa

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    frame,
    create_docs_df,
    prose,
    with_conflicting_columns,
)
from tests.support.compare import collect_sorted_rows
from tillstream.llm.quality.classifier import score_quality, train_quality_model
from tillstream.llm.quality.statistics import text_statistics
from tillstream.llm.quality.trees import fit_forest
from tillstream.llm.queries import quality_scores, read_corpus_table, training_labels

LABELS_SCHEMA = "doc_id bigint, quality int"


def create_labelled_corpus(spark, size: int = 80):
    """Return documents and labels: clean text (1) for even IDs, corrupted text (0) for odd IDs."""
    rng = random.Random(3)
    texts = [
        prose(rng, 5).replace(" ", "$$ " if doc_id % 2 else " ")
        for doc_id in range(size)
    ]
    return create_docs_df(spark, texts), [
        (doc_id, 1 - doc_id % 2) for doc_id in range(size)
    ]


def test_forest_learns_feature_interaction_and_matches_reference_traversal():
    rows = np.random.default_rng(1).uniform(-1, 1, (4000, 4)).astype(np.float32)
    labels = ((rows[:, 0] > 0.3) ^ (rows[:, 1] > -0.2)).astype(float)
    forest = fit_forest(rows[:3000], labels[:3000])
    probabilities = forest.probabilities(rows[3000:])
    assert np.mean((probabilities > 0.5) == labels[3000:]) > 0.97

    for row, probability in zip(rows[3000:3020], probabilities):
        margin = forest.prior
        for features, thresholds, leaves in zip(
            forest.features, forest.thresholds, forest.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            margin += leaves[node - len(features)]
        assert np.isclose(probability, 1 / (1 + np.exp(-margin)))


def test_statistics_are_finite_and_independent_of_batching():
    texts = pa.array([text or "" for text in EDGE_CASE_TEXTS] * 2)
    batch_stats = text_statistics(texts)
    assert np.isfinite(batch_stats).all()
    per_row_stats = [text_statistics(texts[i : i + 1])[0] for i in range(len(texts))]
    np.testing.assert_array_equal(batch_stats, per_row_stats)


def test_classifies_held_out_documents_accurately(spark, sample_dir):
    labels_df = read_corpus_table(spark, sample_dir, "labels")
    rows = quality_scores(spark, sample_dir).join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        row.predicted == (row.score >= 0.3) and 0 <= row.score <= 1 for row in rows
    )
    assert (
        np.mean([row.predicted == row.quality for row in rows if row.held_out]) >= 0.97
    )
    training_ids = {row.doc_id for row in training_labels(spark, sample_dir).collect()}
    assert training_ids == {row.doc_id for row in rows if not row.held_out}


def test_training_ignores_invalid_labels_and_duplicates(spark):
    docs, labels = create_labelled_corpus(spark)
    baseline_model = train_quality_model(
        docs, spark.createDataFrame(labels[2:], LABELS_SCHEMA)
    )
    noisy_labels = [
        *labels[2:] * 2,
        (0, 0),
        (0, 1),
        (1, None),
        (None, 1),
        (999, 0),
        (5, 7),
    ]
    model = train_quality_model(
        with_conflicting_columns(docs.union(docs)),
        spark.createDataFrame(noisy_labels, LABELS_SCHEMA),
    )
    np.testing.assert_array_equal(model.leaves, baseline_model.leaves)


def test_training_sample_is_capped_at_max_examples(spark):
    docs, labels = create_labelled_corpus(spark)
    positive_labels_df = spark.createDataFrame(
        [(doc_id, 1) for doc_id, _ in labels], LABELS_SCHEMA
    )
    assert np.isclose(
        np.exp(train_quality_model(docs, positive_labels_df, max_examples=10).prior),
        10 + 1,
    )


def test_scoring_handles_edge_case_texts_duplicate_rows_and_extra_columns(spark):
    docs, labels = create_labelled_corpus(spark)
    model = train_quality_model(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    clean_text = prose(random.Random(4), 300)
    texts = [
        *EDGE_CASE_TEXTS,
        clean_text,
        clean_text + clean_text.replace(" ", "$$ ") * 80,
    ]
    scored_df = score_quality(
        with_conflicting_columns(frame(spark, [(None, text) for text in texts * 2])),
        model,
    )
    scores = dict(
        distinct_pairs := set(collect_sorted_rows(scored_df, "text", "score"))
    )
    assert len(distinct_pairs) == len(texts) and scores[None] == scores[""]
    assert scores[texts[-2]] > 0.9 and scores[texts[-1]] < 0.1
    assert_extra_columns_preserved(scored_df, "score", "predicted")


def test_empty_training_set_yields_neutral_score(spark):
    model = train_quality_model(
        frame(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert collect_sorted_rows(
        score_quality(create_docs_df(spark, ["x"]), model), "score", "predicted"
    ) == [(0.5, 1)]
    assert score_quality(frame(spark, []), model).collect() == []
