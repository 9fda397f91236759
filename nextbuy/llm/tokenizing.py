"""Load tokenizer files and encode texts with a word-level cache, so that common words are encoded only once."""

import json
import os
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from nextbuy.sources.files import read_text

# Token ids are represented as little-endian unsigned 32-bit integers.
ID_TYPE = "<u4"
ID_BYTES = 4

_ID_LISTS = pa.large_list(pa.int32())
_TEXT_BYTES_AT_ONCE = 10 << 20
_WORD_BYTES_AT_ONCE = 64 << 10
_WORDS_PER_CALL = 64
_REMEMBERED_BYTES = 64 << 20

# The last two UTF-8 bytes of each non-ASCII whitespace character, as an integer.
_WIDE_SPACE_ENDINGS = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]

# Tokenizer pipeline steps that process the text on either side of a word-space boundary independently.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


def read_tokenizer_json(spark: SparkSession, path: str) -> str:
    """Read a tokenizer's JSON. Paths without a scheme are local, and bare file names resolve to ``$TOKENIZER_DIR``.

    The file is read once and broadcast, so executors don't need a local copy.
    """
    path = str(path)
    if ":/" in path:
        return read_text(spark, path)
    base_dir = "" if os.path.dirname(path) else os.environ.get("TOKENIZER_DIR", "")
    return Path(base_dir, path).read_text(encoding="utf-8")


def is_byte_level_bpe(config: dict) -> bool:
    """Return whether the tokenizer is a byte-level BPE whose vocabulary covers every byte."""
    model = config["model"]
    pre_tokenizers = _get_pipeline_steps(config["pre_tokenizer"], "pretokenizers")
    if (
        model["type"] != "BPE"
        or not pre_tokenizers
        or pre_tokenizers[-1]["type"] != "ByteLevel"
    ):
        return False
    suffixes = {"", model["end_of_word_suffix"] or ""}
    return all(
        byte + suffix in model["vocab"]
        for byte in ByteLevel.alphabet()
        for suffix in suffixes
    )


def _get_pipeline_steps(step: dict | None, sequence_key: str) -> list[dict]:
    return step.get(sequence_key, [step]) if step else []


def _can_split_at_spaces(config: dict) -> bool:
    """Return whether splitting a text between a word and the following space is known to preserve its token ids."""
    pre_tokenizers = _get_pipeline_steps(config["pre_tokenizer"], "pretokenizers")
    if not pre_tokenizers or any(
        step.get("add_prefix_space") for step in pre_tokenizers
    ):
        return False
    first = pre_tokenizers[0]
    uses_byte_level_regex = first["type"] == "ByteLevel" and first.get(
        "use_regex", True
    )
    uses_word_regex = (
        first.get("pattern") == {"Regex": _WORD_PATTERN}
        and first["invert"]
        and first["behavior"] == "Removed"
    )
    return (
        (uses_byte_level_regex or uses_word_regex)
        and all(
            step in _WORDWISE_NORMALIZERS
            for step in _get_pipeline_steps(config["normalizer"], "normalizers")
        )
        and not any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in config["added_tokens"]
        )
    )


def _batch_by_bytes(texts: pa.Array, limit: int) -> Iterator[pa.Array]:
    """Yield consecutive batches of texts, each at most ``limit`` bytes excluding its first text."""
    batch_ids = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // limit
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(batch_ids, prepend=-1)), len(texts)]
    ):
        yield texts[start:end]


def _get_bytes_and_offsets(texts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit them."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the UTF-8 byte offsets that lie between a word and the following space."""
    space_offsets = np.flatnonzero((data[2:] == ord(" ")) & (data[1:-1] > ord(" "))) + 2
    preceding_bytes = (
        data[space_offsets - 2].astype(np.uint16) << 8 | data[space_offsets - 1]
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_offsets[~np.isin(preceding_bytes, _WIDE_SPACE_ENDINGS)]] = True
    return is_boundary


class CachedWordEncoder:
    """Encodes texts using a word-level cache, calling ``encode_fn`` only on cache misses.

    The cache size is bounded in bytes. If the tokenizer's ``config`` doesn't allow splitting at word boundaries,
    ``encode_fn`` receives whole texts instead. The optional ``token_byte_lengths`` gives the number of text bytes each
    token id represents; with it, many words are encoded as one text and their ids are split by word afterwards.
    """

    def __init__(
        self,
        encode_fn: Callable[[list[str]], Iterable],
        config: dict,
        token_byte_lengths: np.ndarray | None = None,
    ):
        self._encode = encode_fn
        self._wordwise = _can_split_at_spaces(config)
        self._token_bytes = token_byte_lengths
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], _ID_LISTS)

    def _encode_each(self, texts: pa.Array) -> list[pa.Array]:
        batches = _batch_by_bytes(texts.cast(pa.large_string()), _WORD_BYTES_AT_ONCE)
        return [
            pa.array(self._encode(batch.to_pylist()), _ID_LISTS) for batch in batches
        ]

    def _encode_words(self, words: pa.Array) -> list[pa.Array]:
        if self._token_bytes is None or not len(words):
            return self._encode_each(words)
        data, offsets = _get_bytes_and_offsets(words)
        can_join = _find_word_boundaries(data)[offsets] & (
            np.arange(len(offsets)) % _WORDS_PER_CALL > 0
        )
        ids = pa.concat_arrays(
            self._encode_each(_build_binary_array(data, offsets[~can_join]))
        ).flatten()
        token_ends = np.cumsum(self._token_bytes[ids.to_numpy()])
        return [
            pa.LargeListArray.from_arrays(
                np.searchsorted(token_ends, offsets, "right"), ids
            )
        ]

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of ``words``, which must be distinct, encoding and caching any misses."""
        # Evict the newer half of the cache, since the words seen first tend to be the most common.
        while self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        hits = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[hits.drop_null().to_numpy()] = pc.indices_nonzero(
            hits.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._ids = pa.concat_arrays(
            [self._ids, *self._encode_words(words.take(misses))]
        )
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        return self._ids.take(cache_indices)

    def _encode_by_words(self, texts: pa.LargeBinaryArray) -> pa.LargeListArray:
        data, text_offsets = _get_bytes_and_offsets(texts)
        is_boundary = _find_word_boundaries(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        dict_encoded = _build_binary_array(data, word_offsets).dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.LargeListArray.from_arrays(
            ids.offsets.take(np.searchsorted(word_offsets, text_offsets)), ids.values
        )

    def encode(self, texts: pa.Array) -> Iterator[pa.LargeListArray]:
        """Yield the token ids of each UTF-8 text in order, in batches of a few megabytes."""
        for batch in _batch_by_bytes(
            texts.cast(pa.large_binary()), _TEXT_BYTES_AT_ONCE
        ):
            encoded = (
                [self._encode_by_words(batch)]
                if self._wordwise
                else self._encode_each(batch)
            )
            # Arrow would otherwise retain the memory used by the word tables, which is many times the size of the text.
            pa.default_memory_pool().release_unused()
            yield from encoded


def _token_bytes(config: dict) -> np.ndarray | None:
    """Return the byte length of each token by id, or None if tokens may not reproduce the input text exactly."""
    model = config["model"]
    modifies_text = (
        config["normalizer"]
        or model.get("end_of_word_suffix")
        or model.get("continuing_subword_prefix")
    )
    if (
        modifies_text
        or not is_byte_level_bpe(config)
        or config["pre_tokenizer"]["type"] != "ByteLevel"
    ):
        return None
    byte_lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    byte_lengths |= {
        token["id"]: len(token["content"].encode()) for token in config["added_tokens"]
    }
    return np.array(
        [byte_lengths.get(token_id, 0) for token_id in range(max(byte_lengths) + 1)]
    )


class DocumentEncoder:
    """Encodes documents with the ``tokenizers`` library, with truncation, padding and automatic special tokens off."""

    def __init__(self, tokenizer_json: str, end_id: int):
        # A Spark task has one core, but by default the library starts a thread for every core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._end = np.array([end_id], ID_TYPE)
        config = json.loads(tokenizer_json)
        self._wordwise = CachedWordEncoder(self._encode, config, _token_bytes(config))

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self.tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def documents(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[int, int | None, np.ndarray]]:
        """Yield ``(shard, doc_id, token_ids)`` for each row of ``partition_texts_by_shard``, with ``end_id`` appended."""
        for batch in batches:
            encoded = (
                ids for chunk in self._wordwise.encode(batch["text"]) for ids in chunk
            )
            for shard, doc_id, ids in zip(
                batch["shard"].to_pylist(), batch["doc_id"].to_pylist(), encoded
            ):
                yield shard, doc_id, np.concatenate(
                    [ids.values.to_numpy().astype(ID_TYPE), self._end]
                )
