"""Byte-level BPE encoding and decoding that exactly matches the tokenizers library.

`definition` is the content of a tokenizer file. Each row is processed independently and in full,
without a shuffle, so duplicate rows get identical results and empty input yields empty output.
Other columns pass through, including nulls; existing output columns are overwritten.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tillstream.llm.tasks import ship_package, with_text_results
from tillstream.llm.tokens.codec import codec_for, parse_definition


def encode_texts(docs: DataFrame, definition: str) -> DataFrame:
    """Add each text's token ids as `ids`. Null or empty text yields an empty array.

    Special tokens are not added, but any that appear literally in the text are mapped to their ids.
    """
    parse_definition(definition)

    def encode(texts: pa.Array) -> dict:
        return {"ids": codec_for(definition).encode(texts)}

    return with_text_results(docs, encode, "ids array<int>")


def decode_ids(df: DataFrame, definition: str) -> DataFrame:
    """Decode each row's `ids` into a `decoded` text column, keeping special tokens.

    Null and unknown ids are skipped, a null array decodes to an empty string, and invalid UTF-8
    sequences are replaced with U+FFFD.
    """
    parse_definition(definition)
    ship_package(df.sparkSession)

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return codec_for(definition).decode(ids)

    return df.withColumn("decoded", decode("ids"))


def encode_and_decode(docs: DataFrame, definition: str) -> DataFrame:
    """Combine `encode_texts` and `decode_ids` in one pass to inspect how a corpus round-trips."""
    parse_definition(definition)

    def round_trip(texts: pa.Array) -> dict:
        codec = codec_for(definition)
        ids = codec.encode(texts)
        return {"ids": ids, "decoded": codec.decode(ids)}

    return with_text_results(docs, round_trip, "ids array<int>, decoded string")
