"""Test that sequence packing preserves all tokens in order and chooses minimum-cost split points."""

import itertools
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nextbuy.llm.jobs import BYTE_TOKENIZER
from nextbuy.llm.packing import (
    SplitPenalties,
    find_optimal_splits,
    pack_documents,
    build_padded_sequences,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_by_id,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_records, to_sorted_rows


def unpack_token_ids(row):
    return np.frombuffer(row["ids"], "<u4").tolist()


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 15)), min_size=1, max_size=8)
)
def test_optimal_splits_minimize_cost(steps):
    positions = [0, *itertools.accumulate(gap for gap, _ in steps)]
    penalty_by_position = dict(zip(positions, [0, *(penalty for _, penalty in steps)]))

    def compute_cost(splits):
        return sum(
            10 - (b - a) + penalty_by_position[b] if b - a <= 10 else np.inf
            for a, b in itertools.pairwise(splits)
        )

    candidates = (
        inner_splits
        for size in range(len(steps))
        for inner_splits in itertools.combinations(positions[1:-1], size)
    )
    optimal_splits = find_optimal_splits(
        positions, list(penalty_by_position.values()), 10
    )
    assert (optimal_splits[0], optimal_splits[-1]) == (0, positions[-1])
    assert compute_cost(optimal_splits) == min(
        compute_cost([0, *inner_splits, positions[-1]]) for inner_splits in candidates
    )


def test_chunks_contain_every_token_once_in_order(spark, byte_tokenizer):
    rng = random.Random(8)
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (doc_id, generate_text(rng, rng.randint(1, 400)))
            for doc_id in range(100, 300)
        ),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rng.sample(rows, len(rows))), "ids", "start"
    )
    packed_df = pack_documents(
        docs_df, BYTE_TOKENIZER, end_id=1, length=512, shard_documents=50
    )
    chunks = sorted(
        to_records(packed_df), key=lambda chunk: (chunk["sequence_id"], chunk["offset"])
    )

    reconstructed = []
    for chunk in chunks:
        if chunk["start"] == 0:
            reconstructed.append((chunk["doc_id"], [], chunk["doc_tokens"]))
        assert (chunk["start"], chunk["length"]) == (
            len(reconstructed[-1][1]),
            len(unpack_token_ids(chunk)),
        )
        reconstructed[-1][1].extend(unpack_token_ids(chunk))
    expected = [
        (doc_id, [*byte_tokenizer.encode(text).ids, 1])
        for doc_id, text in sort_by_id(rows)
    ]
    assert reconstructed == [(doc_id, ids, len(ids)) for doc_id, ids in expected]

    sequence_lengths = {}
    for chunk in chunks:
        assert chunk["offset"] == sequence_lengths.get(chunk["sequence_id"], 0)
        sequence_lengths[chunk["sequence_id"]] = chunk["offset"] + chunk["length"]
    assert max(sequence_lengths.values()) <= 512 and sum(
        sequence_lengths.values()
    ) > 0.92 * 512 * len(sequence_lengths)
    assert len({sequence_id >> 32 for sequence_id in sequence_lengths}) > 1

    repacked_df = pack_documents(
        docs_df.repartition(7), BYTE_TOKENIZER, end_id=1, length=512, shard_documents=50
    )
    assert to_sorted_rows(repacked_df) == to_sorted_rows(packed_df)


def test_sequences_split_at_sentence_boundaries_and_are_padded(spark, byte_tokenizer):
    docs_df = documents(
        spark, [(1, "One two three. Four five six seven eight."), (2, "Nine ten")]
    )
    chunks_df = pack_documents(docs_df, BYTE_TOKENIZER, end_id=50256, length=8)
    sequences = sorted(
        to_records(build_padded_sequences(chunks_df, pad_id=62, length=8)),
        key=lambda row: row["sequence_id"],
    )
    assert [
        byte_tokenizer.decode(unpack_token_ids(row), skip_special_tokens=False)
        for row in sequences
    ] == [
        "One two three.",
        " Four five six seven eight.<|endoftext|>_",
        "Nine ten<|endoftext|>_____",
    ]
    assert [row["piece_lengths"] for row in sequences] == [[4], [7], [3]]


def test_sequence_ids_stay_unique_when_shard_is_packed_in_batches(spark):
    docs_df = documents(spark, [(doc_id, "word " * 1500) for doc_id in range(4)])
    chunks = to_records(pack_documents(docs_df, BYTE_TOKENIZER, end_id=1, length=2))
    assert (
        len({(chunk["sequence_id"], chunk["offset"]) for chunk in chunks})
        == len(chunks)
        == 4 * 751
    )


def test_handles_empty_corpus_and_rejects_invalid_settings(no_docs):
    assert pack_documents(no_docs, BYTE_TOKENIZER, end_id=1).collect() == []
    with pytest.raises(ValueError, match="must be positive"):
        pack_documents(
            no_docs, BYTE_TOKENIZER, end_id=1, costs=SplitPenalties(stride=0)
        )
