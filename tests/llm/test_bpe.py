"""Test BPE encoding and decoding against the ``tokenizers`` library."""

import json
import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from nextbuy.llm import tokenizing
from nextbuy.llm.bpe import BytePairCodec, FragmentEncoder
from nextbuy.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER
from nextbuy.llm.tokenizing import DocumentEncoder, CachedWordEncoder
from nextbuy.scratch import literal_table
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, with_conflicting_columns
from tests.support import to_sorted_rows

EDGE_CASE_STRINGS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    "\u00a0",
    "\u2003",
    "\u3000",
    "\u0301",
    "'s",
    "'",
    "Σ",
    "é",
    "a",
    "7",
]
TEXTS = st.lists(
    st.sampled_from([*EDGE_CASE_STRINGS, "<|endoftext|>", "</w>"])
    | st.text(max_size=6),
    max_size=12,
).map("".join)


def read_tokenizer_definition(name):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def encode_texts(encoder, texts):
    return pa.concat_arrays(
        encoder.encode(pa.array(texts).cast(pa.binary()))
    ).to_pylist()


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def name(request):
    return request.param


@pytest.fixture(scope="module")
def library(name):
    return Tokenizer.from_str(read_tokenizer_definition(name))


@pytest.fixture(scope="module")
def encoder(name):
    return FragmentEncoder(read_tokenizer_definition(name))


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
def test_encoding_matches_reference_tokenizer(encoder, library, texts):
    assert encode_texts(encoder.wordwise, texts) == [
        library.encode(text).ids for text in texts
    ]


@pytest.fixture(scope="module")
def document_encoder(name):
    return DocumentEncoder(read_tokenizer_definition(name), end_id=3)


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
def test_per_word_encoding_matches_whole_text_encoding(
    document_encoder, library, texts
):
    batch = pa.record_batch(
        {"shard": [0] * len(texts), "doc_id": range(len(texts)), "text": texts}
    )
    encoded = [ids.tolist() for *_, ids in document_encoder.documents([batch])]
    assert encoded == [[*library.encode(text).ids, 3] for text in texts]


def test_splits_words_at_boundaries_no_token_spans(encoder, library):
    tokens = "\n".join(
        token.removesuffix("</w>")
        for token in library.get_vocab(with_added_tokens=False)
    )
    word = "theÃ©Ã¨qjzQxting"
    expected_splits = [
        index
        for index in range(1, len(word))
        if word[index - 1 : index + 1] not in tokens
    ]
    assert (
        expected_splits
        and encoder.forced_cuts(np.array(list(map(ord, word)))).tolist()
        == expected_splits
    )


def test_short_and_long_fragments_match_reference_tokenizer(encoder, library):
    rng = random.Random(4)
    words = [
        "".join(rng.choices(letters, k=size))
        for letters in ("a", "aeinrst")
        for size in (63, 64, 65, 300, 9000)
    ]
    assert encoder.encode(words).to_pylist() == [
        library.encode(word).ids for word in words
    ]


def test_encodes_and_decodes_edge_case_rows(spark, odd_docs, no_docs, name, library):
    codec = BytePairCodec(spark, name)
    encoded_df = with_conflicting_columns(odd_docs, "ids").withColumn(
        "ids", codec.encode()
    )
    result = to_sorted_rows(
        encoded_df.select("doc_id", "ids", codec.decode("ids").alias("decoded"))
    )
    expected = [
        (doc_id, library.encode(text or "").ids) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert Counter(
        (doc_id, tuple(ids), text) for doc_id, ids, text in result
    ) == Counter(
        (doc_id, tuple(ids), library.decode(ids, skip_special_tokens=False))
        for doc_id, ids in expected
    )
    assert no_docs.select(codec.encode()).collect() == []


def test_decoding_matches_reference_tokenizer(spark, name, library):
    rng = random.Random(0)
    vocab_size = library.get_vocab_size()
    candidate_ids = [
        *range(90, 260),
        vocab_size - 1,
        vocab_size + 5,
        *rng.sample(range(vocab_size), 50),
    ]
    rows = [(row_id, rng.choices(candidate_ids, k=12)) for row_id in range(300)]
    decoded_col = (
        BytePairCodec(spark, name).decode("ids", skip_special_tokens=True).alias("text")
    )
    decoded_df = literal_table(
        spark, [*rows, (300, None)], "number int, ids array<int>"
    ).select("number", decoded_col)
    assert to_sorted_rows(decoded_df) == [
        *((row_id, library.decode(ids)) for row_id, ids in rows),
        (300, None),
    ]


def test_cache_eviction_does_not_change_token_ids(monkeypatch, encoder, library):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 2000)
    monkeypatch.setattr(tokenizing, "_TEXT_BYTES_AT_ONCE", 1000)
    texts = [generate_text(random.Random(seed % 7), 100) for seed in range(20)]
    assert encode_texts(encoder.wordwise, texts) == [
        library.encode(text).ids for text in texts
    ]


def test_unrecognized_tokenizer_falls_back_to_whole_text_encoding():
    definition = {
        **json.loads(read_tokenizer_definition(BYTE_TOKENIZER)),
        "normalizer": {"type": "Strip"},
    }
    length_encoder = CachedWordEncoder(
        lambda texts: [[len(text)] for text in texts], definition
    )
    assert encode_texts(length_encoder, ["two words", ""]) == [[9], [0]]


def test_rejects_unsupported_tokenizer_options(spark, tmp_path):
    definition = json.loads(read_tokenizer_definition(WORD_TOKENIZER))
    definition["model"]["byte_fallback"] = True
    (tmp_path / "other.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="plain byte-level BPE"):
        BytePairCodec(spark, (tmp_path / "other.json").as_uri())
