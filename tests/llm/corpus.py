"""Small test corpora. All texts are synthetic, including the deliberately malformed ones."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

SYLLABLES = "ka lo mi ren tu sa vel or ün dé bi zo".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "no\u00a0break\u2003wide \x1c \x00 nul",
    "émoji 🙂🙂 İSTANBUL ǅ 漢字。かな！",
    "it's <|endoftext|> #$% a\n\na\na\r\n \n ",
    "a" * 3000,
    "ab " * 900,
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "doc row version removed kept score predicted ids decoded fingerprint group copy shard slot"
    " number place _slice start end digest n_words base_failed length piece lot block vector host"
).split()


def random_sentence(rng: random.Random, num_words: int) -> str:
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(words).capitalize() + "."


def prose(rng: random.Random, num_sentences: int) -> str:
    return " ".join(
        random_sentence(rng, rng.randint(6, 14)) for _ in range(num_sentences)
    )


def frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a three-partition documents DataFrame from (doc_id, text) pairs."""
    columns = {"doc_id": [row[0] for row in rows], "text": [row[1] for row in rows]}
    table = pa.table(columns, pa.schema({"doc_id": pa.int64(), "text": pa.string()}))
    return spark.createDataFrame(table).repartition(3)


def create_docs_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return frame(spark, list(enumerate(texts)))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting names, a null column with a dotted name, and a map column."""
    extra_columns = {name: lit("extra") for name in CONFLICTING_COLUMNS}
    extra_columns |= {
        "a.b": lit(None).cast("int"),
        "tags": create_map(lit("k"), lit(1)),
    }
    return df.withColumns(extra_columns)


def assert_extra_columns_preserved(
    result_df: DataFrame, *overwritten_columns: str
) -> None:
    assert len(set(result_df.columns)) == len(result_df.columns)
    row = result_df.first().asDict()
    assert {name for name in CONFLICTING_COLUMNS if row[name] != "extra"} == set(
        overwritten_columns
    )
    assert (row["a.b"], row["tags"]) == (None, {"k": 1})
