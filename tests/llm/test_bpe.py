import hashlib
import random
import sys

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    frame,
    prose,
    with_conflicting_columns,
)
from tests.support.compare import collect_sorted_rows
from tillstream.llm.queries import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    read_corpus_table,
    token_digests,
)
from tillstream.llm.tokens.bpe import decode_ids, encode_texts
from tillstream.llm.tokens.codec import codec_for
from tillstream.llm.tokens.files import read_tokenizer

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\u00a0\u2003\x85\x1c'stmdSé漢🙂1½!.\u0301\u088f\x00",
    *["re", "ve", "ll", " the", "ing", "<|endoftext|>", "<|", "|>", "aaa", "  "],
]


@pytest.fixture(scope="module")
def definition():
    return read_tokenizer(BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def library(definition):
    return Tokenizer.from_str(definition)


@pytest.fixture(scope="module")
def codec(definition):
    return codec_for(definition)


def reference_token_ids(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


@settings(max_examples=400, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_encoding_matches_reference_and_round_trips(codec, library, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == reference_token_ids(library, texts)
    assert codec.decode(ids).to_pylist() == texts


def test_encoding_matches_reference_across_unicode_range(codec, library):
    code_points = [
        code for code in range(0, sys.maxunicode, 29) if not 0xD800 <= code < 0xE000
    ]
    texts = [f"{chr(code)}'s 1{chr(code)}" for code in code_points]
    assert codec.encode(pa.array(texts)).to_pylist() == reference_token_ids(
        library, texts
    )


@settings(deadline=None)
@given(ids=st.lists(st.integers(0, 255) | st.integers(0, 50_300)))
def test_decoding_arbitrary_ids_matches_reference(codec, library, ids):
    decoded = codec.decode(pa.array([ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids, skip_special_tokens=False)]


def test_only_byte_pairs_absent_from_all_tokens_force_a_split(codec):
    assert not codec.forced_cuts[ord("t"), ord("h")]
    assert codec.forced_cuts[ord("q"), ord("Z")]


def test_edge_case_long_and_duplicate_texts_round_trip(spark, definition, library):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        prose(rng, 20_000),
        "a" * 200_001,
        prose(rng, 500).replace(" ", ""),
    ]
    docs = with_conflicting_columns(frame(spark, [(None, text) for text in texts]))
    result_df = decode_ids(encode_texts(docs, definition), definition)
    columns = result_df.select("text", "ids", "decoded").toArrow().to_pydict()
    assert columns["decoded"] == [text or "" for text in columns["text"]]
    assert len(columns["ids"]) == len(texts)
    assert columns["ids"] == reference_token_ids(library, columns["decoded"])
    assert_extra_columns_preserved(result_df.filter("text = 'one'"), "ids", "decoded")


def test_handles_null_token_ids_and_empty_input(spark, definition):
    ids_df = spark.createDataFrame([(None,), ([64, None, -1, 65],)], "ids array<int>")
    assert collect_sorted_rows(decode_ids(ids_df, definition), "decoded") == [
        ("",),
        ("ab",),
    ]
    assert encode_texts(frame(spark, []), definition).collect() == []


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        encode_texts(frame(spark, []), read_tokenizer(WORD_TOKENIZER))


def test_sample_digests_match_reference(spark, sample_dir, library):
    def hash_text(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    docs = collect_sorted_rows(read_corpus_table(spark, sample_dir), "doc_id", "text")
    assert collect_sorted_rows(token_digests(spark, sample_dir)) == [
        (doc_id, len(ids), hash_text(",".join(map(str, ids))), hash_text(text))
        for (doc_id, text), ids in zip(
            docs, reference_token_ids(library, [text for _, text in docs])
        )
    ]
