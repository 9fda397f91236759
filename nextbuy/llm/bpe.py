"""Byte-pair encoding (BPE) and decoding, with words pre-split at boundaries that no merge can cross.

A merge always yields a vocabulary token. So if two adjacent bytes never occur as a pair in any token, no merge can
join them, and the word can be split there up front. The fragments are merged independently and their ids are
concatenated. Because they are short and independent, all fragments in a batch can be merged in a few vectorized passes.

This module implements splitting, merging and decoding. Unicode normalization and pre-tokenization are delegated to the
components configured in the tokenizer file, so they use the same Unicode tables as every other consumer of that file.
"""

import json
import re
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    arrow_udf,
    get,
    make_valid_utf8,
    transform,
)
from tokenizers import Tokenizer

from nextbuy.llm.columns import constant_array, bind_once
from nextbuy.llm.merges import TOMBSTONE_ID, MergeTable
from nextbuy.llm.tokenizing import (
    CachedWordEncoder,
    is_byte_level_bpe,
    read_tokenizer_json,
)
from nextbuy.llm.workers import WorkerSingleton, text_bytes

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")

# Byte-level vocabularies map these bytes to the same code point, and all others to code points starting at U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_OTHER_BYTES = sorted(set(range(256)).difference(_PRINTABLE_BYTES))
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(256 + n): byte for n, byte in enumerate(_OTHER_BYTES)
}

# During encoding, each added token is replaced by a single symbol, numbered from this value, that is never merged.
_FIRST_ADDED_SYMBOL = 256 + len(_OTHER_BYTES)


class FragmentEncoder:
    """Encodes text using a byte-level BPE tokenizer definition. A symbol is the code point that represents a byte."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        model = config["model"]
        added_tokens = config["added_tokens"]
        vocab = model["vocab"]
        word_suffix = model["end_of_word_suffix"] or ""
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._merges = MergeTable(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        )

        def build_symbol_ids(suffix: str) -> np.ndarray:
            byte_ids = [
                vocab.get(chr(symbol) + suffix, 0)
                for symbol in range(_FIRST_ADDED_SYMBOL)
            ]
            return np.array(byte_ids + [token["id"] for token in added_tokens])

        self._inner_ids = build_symbol_ids("")
        self._final_ids = build_symbol_ids(word_suffix)
        self._joinable = np.zeros((len(self._inner_ids),) * 2, bool)
        for left, right in {
            pair
            for token in vocab
            for pair in pairwise(token.removesuffix(word_suffix))
        }:
            if left in _CHAR_TO_BYTE and right in _CHAR_TO_BYTE:
                self._joinable[ord(left), ord(right)] = True

        self._added = {
            token["content"]: chr(_FIRST_ADDED_SYMBOL + index)
            for index, token in enumerate(added_tokens)
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._around_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        tokenizer = Tokenizer.from_str(
            json.dumps({**config, "model": {**model, "vocab": {}, "merges": []}})
        )
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self.wordwise = CachedWordEncoder(self.encode, config)

    def _words(self, text: str) -> list[str]:
        words = []
        for part in self._around_added.split(text):
            if part in self._added:
                words.append(self._added[part])
            else:
                normalized = (
                    self._normalizer.normalize_str(part) if self._normalizer else part
                )
                words += [
                    word for word, _ in self._splitter.pre_tokenize_str(normalized)
                ]
        return words

    def forced_cuts(self, symbols: np.ndarray) -> np.ndarray:
        """Return the split offsets between adjacent symbols that never occur as a pair in any token."""
        return np.flatnonzero(~self._joinable[symbols[:-1], symbols[1:]]) + 1

    def encode(self, texts: list[str]) -> pa.LargeListArray:
        """Return the token ids of each text. Special token strings in the text are encoded as their ids."""
        words_per_text = list(map(self._words, texts))
        words = list(chain.from_iterable(words_per_text))
        symbols = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        word_offsets = np.cumsum([0, *map(len, words)])
        ids = self._inner_ids[symbols]
        last_indices = word_offsets[1:] - 1
        ids[last_indices] = self._final_ids[symbols[last_indices]]

        merged = self._merges.apply(
            ids, np.union1d(word_offsets, self.forced_cuts(symbols))
        )
        valid_indices = np.flatnonzero(merged != TOMBSTONE_ID)
        text_offsets = word_offsets[np.cumsum([0, *map(len, words_per_text)])]
        return pa.LargeListArray.from_arrays(
            np.searchsorted(valid_indices, text_offsets),
            merged[valid_indices].astype(np.int32),
        )


def _as_latin1(token: str) -> str:
    """Convert a byte-level token to a Latin-1 string with one character per byte."""
    return (
        bytes(map(_CHAR_TO_BYTE.get, token))
        if _CHAR_TO_BYTE.keys() >= set(token)
        else token.encode()
    ).decode("latin-1")


class BytePairCodec:
    """Column functions that encode and decode exactly as the ``tokenizers`` library does for a BPE tokenizer file.

    The constructor raises ``ValueError`` if the file uses unsupported options.
    """

    def __init__(self, spark: SparkSession, tokenizer_path: str):
        tokenizer_json = read_tokenizer_json(spark, tokenizer_path)
        self._settings = config = json.loads(tokenizer_json)
        if (
            not is_byte_level_bpe(config)
            or (config["decoder"] and config["decoder"]["type"] != "ByteLevel")
            or any(map(config["model"].get, _UNSUPPORTED_MODEL_OPTIONS))
            or any(
                token[option]
                for token in config["added_tokens"]
                for option in _UNSUPPORTED_TOKEN_OPTIONS
            )
        ):
            raise ValueError(
                f"{tokenizer_path} isn't a plain byte-level BPE tokenizer."
            )
        self._encoder = WorkerSingleton(spark, FragmentEncoder, tokenizer_json)

    def encode(self, text: Column | str = "text") -> Column:
        """Encode the full text as token ids, without adding special tokens. Null or empty text gives an empty array."""
        encoder = self._encoder

        def token_ids(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(encoder.get().wordwise.encode(texts)).cast(
                pa.list_(pa.int32())
            )

        return arrow_udf(token_ids, "array<int>")(text_bytes(text))

    def decode(self, ids: Column | str, skip_special_tokens: bool = False) -> Column:
        """Decode an array of token ids in the JVM. Unknown and null ids are skipped; a null array returns null.

        If the tokenizer file has no decoder, tokens are joined with spaces. Invalid UTF-8 is replaced with U+FFFD.
        """
        id_to_token = {
            token_id: token
            for token, token_id in self._settings["model"]["vocab"].items()
        }
        for added in self._settings["added_tokens"]:
            id_to_token[added["id"]] = (
                "" if skip_special_tokens and added["special"] else added["content"]
            )
        tokens = [
            id_to_token.get(token_id, "") for token_id in range(max(id_to_token) + 1)
        ]

        def lookup_tokens(vocab: list[str]) -> Column:
            return bind_once(
                constant_array(vocab, "string"),
                lambda table: transform(ids, lambda n: get(table, n)),
            )

        if not self._settings["decoder"]:
            return array_join(array_remove(lookup_tokens(tokens), ""), " ")
        utf8 = F.encode(
            array_join(lookup_tokens(list(map(_as_latin1, tokens))), ""), "ISO-8859-1"
        )
        return make_valid_utf8(utf8.cast("string"))
