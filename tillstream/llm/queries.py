"""Queries that run each operator with production settings on a full table in a data directory.

The results are reports, with digests in place of the texts and token ids the operators return.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from tillstream.llm.dedup.sentences import remove_repeated_sentences
from tillstream.llm.dedup.simhash import near_duplicate_groups
from tillstream.llm.dedup.substrings import remove_repeated_substrings
from tillstream.llm.documents import text_bytes
from tillstream.llm.pages.extraction import extract_main_text
from tillstream.llm.quality.classifier import (
    is_held_out,
    score_quality,
    train_quality_model,
)
from tillstream.llm.quality.rules import apply_quality_rules
from tillstream.llm.search.top_k import build_index, quantise, search_index
from tillstream.llm.sharding import assign_shards
from tillstream.llm.tokens.bpe import encode_and_decode
from tillstream.llm.tokens.files import read_tokenizer
from tillstream.llm.tokens.packing import pack_pieces
from tillstream.llm.tokens.pieces import tokenize_into_pieces
from tillstream.sources.tables import table_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS, END_OF_DOCUMENT = 2048, 0
SHARDS = 24
PASSAGE_WORDS = 51
NEIGHBOURS, QUERY_SPACING = 5, 50


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read the full `documents`, `labels`, `embeddings` or `pages` table."""
    return spark.read.parquet(table_path(data_dir, table))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels that are not held out for testing."""
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    docs = read_corpus_table(spark, data_dir)
    scored = score_quality(
        docs, train_quality_model(docs, training_labels(spark, data_dir))
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def quality_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size and repetition metrics and whether it passes the quality rules."""
    return apply_quality_rules(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_covered_words",
        "longest_repeat",
    )


def texts_without_repeated_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with previously seen passages removed, and the removed spans."""
    deduplicated = remove_repeated_sentences(read_corpus_table(spark, data_dir))
    return deduplicated.select(
        "doc_id", "text", size("removed").alias("n_spans"), "removed"
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the first document in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def repeated_substring_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics from removing all repeated 400-byte substrings.

    `n_passage_words` counts the words in repeated passages of over 50 words, removed or not.
    """
    docs = read_corpus_table(spark, data_dir)
    passage_word_count = aggregate(
        "passages",
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeated_substrings(docs, passage_words=PASSAGE_WORDS).select(
        "doc_id",
        length(text_bytes()).cast("bigint").alias("n_bytes"),
        (length(text_bytes()) - length("kept")).cast("bigint").alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        passage_word_count.alias("n_passage_words"),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir)
    return encode_and_decode(docs, read_tokenizer(BYTE_TOKENIZER)).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, with the size and checksum of its stored record."""
    return assign_shards(read_corpus_table(spark, data_dir), SHARDS).select(
        "doc_id",
        (length(text_bytes()).cast("bigint") + 8).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each whose id is a multiple of 50."""
    vectors = quantise(read_corpus_table(spark, data_dir, "embeddings"))
    queries = vectors.filter(col("vec_id") % QUERY_SPACING == 0)
    return search_index(build_index(vectors), queries, NEIGHBOURS)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in characters."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 2,048-token sequences."""
    return packing_plan(read_corpus_table(spark, data_dir))


def packing_plan(docs: DataFrame) -> DataFrame:
    """Tokenize and pack `docs`, returning each piece's position and a checksum of its token ids."""
    pieces = tokenize_into_pieces(
        docs, read_tokenizer(WORD_TOKENIZER), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )
