"""Binary classification with MLlib, for rows that have numeric features and a 0/1 `label`."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exp, lit

from tillstream.sinks.revisions import RevisionStore

# If either class has fewer examples, training is skipped and every row gets the neutral score.
MIN_EXAMPLES = 5
NEUTRAL_SCORE = 0.5


def train(train_df: DataFrame, feature_cols: Sequence[str]) -> PipelineModel | None:
    """Fit a logistic regression, or return None if either class has too few examples."""
    if min(_label_counts(train_df)) < MIN_EXAMPLES:
        return None
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    classifier = LogisticRegression(regParam=0.003, maxIter=50, tol=1e-4)
    return Pipeline(stages=[assembler, classifier]).fit(train_df)


def score(df: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add `score`, the predicted probability of label 1.

    Uses a column expression built from the coefficients. `transform` would serialize a newly fitted
    model's session to the executors, which fails in Spark 4.1 once it has observed a metric.
    """
    if model is None:
        return df.withColumn("score", lit(NEUTRAL_SCORE))
    assembler, classifier = model.stages
    weights = zip(assembler.getInputCols(), classifier.coefficients.toArray().tolist())
    margin = sum(
        (col(name) * weight for name, weight in weights), lit(classifier.intercept)
    )
    return df.withColumn("score", 1 / (1 + exp(-margin)))


def save_model(spark: SparkSession, model: PipelineModel | None, path: str) -> None:
    """Save the result of `train` as a new revision at `path`."""
    RevisionStore(spark, path).commit(model and model.save, trained=model is not None)


def load_model(spark: SparkSession, path: str) -> PipelineModel | None:
    """Load the latest model saved to `path`, or return None if training was skipped."""
    store = RevisionStore(spark, path)
    if not store.has_revision():
        raise FileNotFoundError(f"no model has been saved to {path}")
    if not store.notes()["trained"]:
        return None
    return PipelineModel.load(store.folder(store.latest()))


def quality_report(predictions: DataFrame) -> DataFrame:
    """Return a single row with the class counts and the area under the ROC curve."""
    positives, negatives = _label_counts(predictions)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
    auc = evaluator.evaluate(predictions) if positives and negatives else None
    return predictions.sparkSession.range(1, numPartitions=1).select(
        lit(positives).cast("bigint").alias("positives"),
        lit(negatives).cast("bigint").alias("negatives"),
        lit(auc).cast("double").alias("area_under_roc"),
    )


def _label_counts(df: DataFrame) -> tuple[int, int]:
    return tuple(df.selectExpr("count_if(label = 1)", "count_if(label = 0)").first())
