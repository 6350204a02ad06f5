"""A quality classifier that uses gradient-boosted trees with text statistics as its only features."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, coalesce, col, crc32, lit, xxhash64

from tillstream.llm.quality.statistics import text_statistics
from tillstream.llm.quality.trees import BoostingParams, Forest, fit_forest
from tillstream.llm.tasks import with_text_results

FOLDS = 5


def is_held_out() -> Column:
    """Return a column that is true if `doc_id` is null or in the 20% held out for testing."""
    return coalesce(crc32(col("doc_id").cast("string")) % FOLDS == 0, lit(True))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    params: BoostingParams = BoostingParams(),
) -> Forest:
    """Train a classifier on the `quality` (0 or 1) in `labels`, joined to `docs` on `doc_id`.

    The trees are fitted on a uniform, deterministic sample of at most `max_examples` labelled
    documents. This bounds both the broadcast ids and the features collected to the driver; no
    text is shuffled.

    Labels that are null, conflicting or have no matching document are ignored, and duplicates
    count once. With no usable labels, the model scores every text 0.5.
    """
    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .filter(col("label").isin(0, 1))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    examples = (
        with_text_results(labelled_docs, _statistics_column, "statistics array<float>")
        .groupBy("doc_id", "label")
        .agg(F.min("statistics").alias("statistics"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = np.array(list(examples["statistics"].to_numpy()))
    return fit_forest(features, examples["label"].to_numpy(), params)


def score_quality(docs: DataFrame, model: Forest, threshold: float = 0.3) -> DataFrame:
    """Add `score` (probability of good quality) and `predicted` (1 if score >= `threshold`, else 0).

    Each row is scored independently on its full text, without a shuffle, so duplicate rows get
    the same score and empty input produces empty output. Null text is scored as an empty string.
    Other columns pass through, including nulls; those with an output column's name are overwritten.
    """

    def score_batch(texts: pa.Array) -> dict:
        return {"score": model.probabilities(text_statistics(texts))}

    scored = with_text_results(docs, score_batch, "score double")
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _statistics_column(texts: pa.Array) -> dict:
    return {"statistics": pa.array(list(text_statistics(texts)))}
