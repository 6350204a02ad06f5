import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    frame,
    create_docs_df,
    prose,
    with_conflicting_columns,
)
from tests.support.compare import collect_sorted_rows
from tillstream.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, packed_pieces
from tillstream.llm.tokens.files import read_tokenizer
from tillstream.llm.tokens.packing import (
    assemble_sequences,
    pack_pieces,
    pack_by_sum_of_squares,
)
from tillstream.llm.tokens.pieces import tokenize_into_pieces


def assert_contiguous_packing(packed_df, capacity: int) -> Counter:
    sequence_lengths = Counter()
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


@given(st.lists(st.integers(1, 12), max_size=60))
def test_each_placement_minimizes_sum_of_squares(lengths):
    def compute_sum_of_squares(gaps: list[int], bin_index: int, length: int) -> int:
        updated_gaps = [gap - length * (i == bin_index) for i, gap in enumerate(gaps)]
        return sum(
            count**2 for gap, count in Counter(updated_gaps).items() if 0 < gap < 12
        )

    gaps = []
    for length, bin_index, offset in zip(lengths, *pack_by_sum_of_squares(lengths, 12)):
        candidate_bins = [i for i, gap in enumerate(gaps) if gap >= length]
        if not candidate_bins or 12 * len(gaps) < sum(lengths):
            candidate_bins.append(len(gaps))
        costs = {
            i: compute_sum_of_squares([*gaps, 12], i, length) for i in candidate_bins
        }
        assert costs[bin_index] == min(costs.values())
        gaps += [12] * int(bin_index == len(gaps))
        assert offset == 12 - gaps[bin_index]
        gaps[bin_index] -= length


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="between 1 and 8"):
        pack_by_sum_of_squares([9], 8)


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_pieces_match_reference_token_ids_in_order(spark, name):
    definition = read_tokenizer(name)
    rng = random.Random(1)
    fragments = [*" \n\u00a0\u0301'sΣİe1.", "<|endoftext|>", "the"]
    fuzz_texts = ["".join(rng.choices(fragments, k=30)) for _ in range(200)]
    texts = [*EDGE_CASE_TEXTS, *fuzz_texts, "x " * 63, "x " * 64, prose(rng, 4000)]
    pieces_df = tokenize_into_pieces(
        with_conflicting_columns(create_docs_df(spark, texts)), definition, 64, end_id=0
    )
    tokenizer = Tokenizer.from_str(definition)
    expected = []
    for doc_id, text in enumerate(texts):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), 64)):
            piece_tokens = ids[start : start + 64]
            expected.append(
                (doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes())
            )
    assert collect_sorted_rows(pieces_df) == expected


def test_packing_preserves_all_pieces_with_duplicate_rows_and_null_ids(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice([None, doc_id]), prose(rng, rng.randint(0, 6)))
        for doc_id in range(150)
    ]
    rows += rows
    pieces_df = tokenize_into_pieces(
        frame(spark, rows), read_tokenizer(WORD_TOKENIZER), 128, end_id=0
    )
    packed_df = pack_pieces(pieces_df, 128, lot_size=100)
    assert collect_sorted_rows(packed_df, *pieces_df.columns) == collect_sorted_rows(
        pieces_df
    )
    assert_contiguous_packing(packed_df, 128)
    sequences = dict(
        collect_sorted_rows(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    for row in packed_df.collect():
        assert (
            sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)]
            == row.ids
        )


def test_handles_extra_columns_ties_and_empty_input(spark):
    pieces_df = with_conflicting_columns(create_docs_df(spark, [None] * 9)).withColumns(
        {"piece": lit(0), "length": lit(4)}
    )
    packed_df = pack_pieces(pieces_df, 8)
    assert len(assert_contiguous_packing(packed_df, 8)) == 5
    assert_extra_columns_preserved(packed_df, "piece", "length")
    placement_columns = ["doc_id", "sequence_id", "offset"]
    assert collect_sorted_rows(packed_df, *placement_columns) == collect_sorted_rows(
        pack_pieces(pieces_df.repartition(2), 8), *placement_columns
    )
    empty_df = tokenize_into_pieces(
        frame(spark, []), read_tokenizer(WORD_TOKENIZER), 8, end_id=0
    )
    assert pack_pieces(empty_df, 8).collect() == []


def test_sample_packing_efficiency_is_high(spark, sample_dir):
    sequence_lengths = assert_contiguous_packing(packed_pieces(spark, sample_dir), 2048)
    assert sequence_lengths.total() > 0.985 * 2048 * len(sequence_lengths)
