"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve the input schema.

Every stage processes texts of any length without truncation and returns an empty result for empty
input. Columns other than `doc_id` and `text` may be null or have any name, and pass through
unchanged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, struct, when

from tillstream.llm.dedup.sentences import remove_repeated_sentences
from tillstream.llm.dedup.simhash import drop_near_duplicates
from tillstream.llm.quality.classifier import score_quality, train_quality_model
from tillstream.llm.quality.rules import apply_quality_rules
from tillstream.llm.queries import packing_plan, read_corpus_table, training_labels
from tillstream.llm.tasks import save_checkpoint


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or too repetitive.

    Null and empty texts count as too short. Duplicate rows and null IDs get no special handling.
    """
    return _unwrap_rows(apply_quality_rules(_wrap_rows(docs)).filter("kept"))


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train on the remaining labelled documents and drop documents classified as low quality.

    Null text is scored as an empty string, and duplicate rows get the same score. A document that
    scores exactly at the threshold is kept. If there are no usable labels, all documents are kept.
    """
    model = train_quality_model(docs, training_labels(spark, sf_dir))
    return _unwrap_rows(score_quality(_wrap_rows(docs), model).filter("predicted = 1"))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate group.

    Null and empty texts form one group. Null IDs sort last, and identical rows are deduplicated.
    """
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages, keeping the first occurrence, and drop documents that become empty.

    `n_chars` is recomputed for modified documents. Texts that were already null or empty are kept,
    null IDs sort last, and duplicate rows get identical results.
    """
    deduped_df = remove_repeated_sentences(_wrap_rows(docs))
    has_removals = size("removed") > 0
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = when(has_removals, length).otherwise(col("row.n_chars"))
        deduped_df = deduped_df.withColumn(
            "row", col("row").withField("n_chars", n_chars)
        )
    return _unwrap_rows(deduped_df.filter(~has_removals | (col("text") != "")))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack their pieces into 2,048-token sequences.

    Null or empty text yields a single-token piece. Duplicate rows and null IDs are also packed.
    """
    return packing_plan(docs)


STAGES = [
    ("quality_rules", filter_by_rules),
    ("quality_classifier", filter_by_classifier),
    ("simhash_near_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, checkpointing each result to the shared directory."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = save_checkpoint(stage(spark, docs, sf_dir), name)
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, nesting the rest in `row` so operators cannot overwrite it."""
    return docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )


def _unwrap_rows(wrapped_df: DataFrame) -> DataFrame:
    """Restore the original columns from the `row` struct, using the operator's output `text`."""
    return wrapped_df.withColumn(
        "row", col("row").withField("text", col("text"))
    ).select("row.*")
