"""Document columns shared by all operators, and the keys used to join results back to documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

DOC_KEY_COLUMNS = ["doc_id", "version"]
MAX_DOC_ID = 2**63 - 1


def text_or_empty() -> Column:
    """Return `text` with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    """Return `text` as UTF-8 bytes."""
    return text_or_empty().cast("binary")


def identity() -> list[Column]:
    """Return the non-null key columns that identify and order documents.

    A null `doc_id` sorts last. Rows that share an id are different documents if their texts differ.
    """
    return [
        coalesce(col("doc_id").cast("bigint"), lit(MAX_DOC_ID)).alias("doc_id"),
        xxhash64(text_or_empty()).alias("version"),
    ]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each document's key columns and its `text` as bytes."""
    return docs.select(*identity(), text_bytes().alias("text"))


def wrap_documents(docs: DataFrame) -> DataFrame:
    """Select the key columns and nest the full row in a `doc` struct to avoid name collisions."""
    return docs.select(*identity(), struct("*").alias("doc"))
