"""Pack documents into training sequences in order, choosing split points by dynamic programming.

The token ids of a shard's documents are concatenated into one stream. Splitting between documents is free, splitting
between sentences has a small penalty, and splitting inside a long sentence has a large one. The chosen splits minimize
total padding plus penalties.
"""

import functools
import re
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    struct,
    when,
)

from nextbuy.llm.shards import DOCUMENTS_PER_SHARD, partition_texts_by_shard
from nextbuy.llm.tokenizing import ID_BYTES, DocumentEncoder, read_tokenizer_json
from nextbuy.llm.workers import WorkerSingleton

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"

# Sequences packed per batch. Batching bounds task memory and adds at most one sequence of padding per batch.
_SEQUENCE_BATCH_SIZE = 1024
_SEQUENCE_BITS = 32

_TERMINAL_PUNCTUATION = re.compile(r"[.!?…][\"')\]”’»]*\Z")
_SENTENCE_END = re.compile(r"(?:[\n。！？]|[.!?]</w>)\Z")


@dataclass(frozen=True)
class SplitPenalties:
    """Penalties for splitting inside a document, expressed as an equivalent number of padding tokens.

    A sentence longer than ``truncation`` or the sequence length may be split every ``stride`` tokens.
    For shorter sentences, moving the whole sentence to the next sequence is cheaper than splitting it.
    """

    sentence: int = 24
    truncation: int = 128
    stride: int = 8


def find_optimal_splits(
    positions: Sequence[int], penalties: Sequence[int], length: int
) -> list[int]:
    """Select the splits from ascending ``positions`` that minimize padding plus penalties, including both endpoints.

    Adjacent positions must be at most ``length`` apart. The token count up to a position is fixed, so its padding is
    ``length`` per window minus a constant, and the best window ending there starts at the lowest-cost position in
    range. A monotonic queue keeps that position at its head, so the search is O(n). Ties favor filling earlier windows.
    """
    costs = [0] * len(positions)
    predecessors = [0] * len(positions)
    candidates = deque([0])
    for end in range(1, len(positions)):
        min_start = positions[end] - length
        while positions[candidates[0]] < min_start:
            candidates.popleft()
        predecessors[end] = candidates[0]
        cost = costs[end] = costs[candidates[0]] + length + penalties[end]
        while candidates and costs[candidates[-1]] >= cost:
            candidates.pop()
        candidates.append(end)

    split_indices = [len(positions) - 1]
    while split_indices[-1]:
        split_indices.append(predecessors[split_indices[-1]])
    return [positions[index] for index in reversed(split_indices)]


class _Packer:
    """Encodes and packs the documents of one shard."""

    def __init__(
        self, tokenizer_json: str, length: int, end_id: int, costs: SplitPenalties
    ):
        self._encoder = DocumentEncoder(tokenizer_json, end_id)
        self._length, self._costs = length, costs
        tokenizer = self._encoder.tokenizer
        tokens = [
            tokenizer.decode([token_id])
            for token_id in range(max(tokenizer.get_vocab_size(), end_id + 1))
        ]
        self._ends_in_stop = np.array(
            [bool(_TERMINAL_PUNCTUATION.search(token)) for token in tokens]
        )
        self._ends_sentence = np.array(
            [bool(_SENTENCE_END.search(token)) for token in tokens]
        )
        self._starts_blank = np.array([token[:1].isspace() for token in tokens])

    def _possible_cuts(
        self, ids: np.ndarray, doc_boundaries: np.ndarray
    ) -> tuple[list[int], list[int]]:
        """Return the candidate split positions and their penalties."""
        penalties = np.full(len(ids) + 1, -1, np.int32)
        sentence_ends = self._ends_sentence[ids[:-1]] | (
            self._ends_in_stop[ids[:-1]] & self._starts_blank[ids[1:]]
        )
        penalties[1:-1][sentence_ends] = self._costs.sentence
        penalties[doc_boundaries] = 0

        boundaries = np.flatnonzero(penalties >= 0)
        stride = min(self._costs.stride, self._length)
        for index in np.flatnonzero(
            np.diff(boundaries) > min(self._costs.truncation, self._length)
        ):
            penalties[boundaries[index] + stride : boundaries[index + 1] : stride] = (
                self._costs.truncation
            )
        positions = np.flatnonzero(penalties >= 0)
        return positions.tolist(), penalties[positions].tolist()

    def _pieces(
        self,
        doc_ids: list[int | None],
        encoded: list[np.ndarray],
        first_sequence_id: int,
    ) -> pa.RecordBatch:
        stream = np.concatenate(encoded)
        doc_boundaries = np.cumsum([0, *map(len, encoded)])
        splits = np.array(
            find_optimal_splits(
                *self._possible_cuts(stream, doc_boundaries), self._length
            )
        )
        piece_boundaries = np.union1d(doc_boundaries, splits)
        starts = piece_boundaries[:-1]
        doc_indices = np.searchsorted(doc_boundaries, starts, "right") - 1
        sequence_indices = np.searchsorted(splits, starts, "right") - 1
        return pa.record_batch(
            {
                "doc_id": pa.array(doc_ids, pa.int64()).take(doc_indices),
                "start": starts - doc_boundaries[doc_indices],
                "length": np.diff(piece_boundaries),
                "doc_tokens": np.diff(doc_boundaries)[doc_indices],
                "sequence_id": first_sequence_id + sequence_indices,
                "offset": starts - splits[sequence_indices],
                "ids": [ids.tobytes() for ids in np.split(stream, starts[1:])],
            }
        )

    def _runs(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[int, list[int | None], list[np.ndarray]]]:
        """Yield (shard number, document ids, token ids) for each batch of consecutive documents to pack together."""
        doc_ids, encoded, n_tokens = [], [], 0
        for shard, doc_id, ids in self._encoder.documents(batches):
            doc_ids.append(doc_id)
            encoded.append(ids)
            n_tokens += len(ids)
            if n_tokens >= _SEQUENCE_BATCH_SIZE * self._length:
                yield shard, doc_ids, encoded
                doc_ids, encoded, n_tokens = [], [], 0
        if doc_ids:
            yield shard, doc_ids, encoded

    def pack(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_sequence_id = 0
        for shard, doc_ids, encoded in self._runs(batches):
            pieces = self._pieces(
                doc_ids, encoded, max(next_sequence_id, shard << _SEQUENCE_BITS)
            )
            next_sequence_id = pieces["sequence_id"][-1].as_py() + 1
            yield pieces


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    length: int = 2048,
    costs: SplitPenalties = SplitPenalties(),
    shard_documents: int = DOCUMENTS_PER_SHARD,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and pack them as pieces into sequences of at most ``length``.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` within the document, ``doc_tokens``,
    ``sequence_id``, ``offset`` within the sequence, and the token ``ids`` as little-endian unsigned 32-bit integers.
    Sorting pieces by sequence and offset gives all documents in ascending id order. Sequence ids have gaps between
    shards.

    Null or empty text is encoded as just ``end_id``, and long text can span multiple sequences. Every row is packed:
    null ids sort first, and rows with the same id are ordered by text. Other columns are ignored. The text is shuffled
    once, and the result is independent of the input partitioning.
    """
    if length < 1 or costs.stride < 1 or min(costs.sentence, costs.truncation) < 0:
        raise ValueError(
            "The length and the stride must be positive, and no penalty may be negative."
        )
    spark = docs.sparkSession
    packer_factory = functools.partial(
        _Packer, length=length, end_id=end_id, costs=costs
    )
    packer = WorkerSingleton(
        spark, packer_factory, read_tokenizer_json(spark, tokenizer_path)
    )
    return partition_texts_by_shard(docs, shard_documents).mapInArrow(
        lambda batches: packer.get().pack(batches), PIECE_SCHEMA
    )


def build_padded_sequences(
    pieces: DataFrame, pad_id: int, length: int = 2048
) -> DataFrame:
    """Concatenate pieces into one row per sequence: ``sequence_id``, ``n_tokens``, ``piece_lengths`` and ``ids``.

    A sequence is padded to ``length`` unless its token count is a power of two, since it then fits a shorter batch.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "length", "ids")))
    grouped = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("parts")
    )
    ids = aggregate("parts", lit(b""), lambda acc, piece: concat(acc, piece["ids"]))
    n_bytes = (
        when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(length).cast("int")
        * ID_BYTES
    )
    padded = rpad(ids, n_bytes, lit(pad_id.to_bytes(ID_BYTES, "little")))
    return grouped.select(
        "sequence_id",
        "n_tokens",
        col("parts.length").alias("piece_lengths"),
        padded.alias("ids"),
    )
