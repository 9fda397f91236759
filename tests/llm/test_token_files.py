"""Round-trip tests for token files and their seekable Zstandard frames."""

import io
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from nextbuy.llm.jobs import BYTE_TOKENIZER
from nextbuy.llm.seekable import CorruptFileError, FrameReader, FrameWriter
from nextbuy.llm.token_files import read_token_files, write_token_files
from nextbuy.scratch import literal_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_by_id,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_sorted_rows

ROWS = [
    *EDGE_CASE_ROWS,
    *((i * 10, generate_text(random.Random(i), i)) for i in range(10, 90)),
]


def expected_rows(rows, tokenizer, end_id=0):
    offset = 0
    for doc_id, text in sort_by_id(rows):
        token_ids = [*tokenizer.encode(text).ids, end_id]
        yield doc_id, offset, len(token_ids), np.array(token_ids, "<u4").tobytes()
        offset += len(token_ids)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tokens") / "with space"
    docs_df = with_conflicting_columns(documents(spark, reversed(ROWS)), "file", "ids")
    write_token_files(docs_df, path, BYTE_TOKENIZER, end_id=0, shard_documents=16)
    return path


def test_round_trip_returns_all_documents_with_offsets(spark, folder, byte_tokenizer):
    assert Counter(to_sorted_rows(read_token_files(spark, folder))) == Counter(
        expected_rows(ROWS, byte_tokenizer)
    )


def test_standard_zstd_reader_decompresses_token_stream(folder, byte_tokenizer):
    files = sorted(folder.glob("v*/tokens-*.zst"))
    assert len(files) > 3
    compressed = io.BytesIO(b"".join(file.read_bytes() for file in files))
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .read()
    )
    expected = b"".join(
        token_bytes for *_, token_bytes in expected_rows(ROWS, byte_tokenizer)
    )
    assert np.frombuffer(decompressed, "<u2").astype("<u4").tobytes() == expected


def test_reads_only_requested_documents(spark, folder, byte_tokenizer):
    doc_ids = [-99, -7, 0, 6, 6, 500, 501, 890, 2**62]
    requested_df = literal_table(
        spark, [(doc_id,) for doc_id in [None, *doc_ids]], "doc_id long"
    )
    expected = [row for row in expected_rows(ROWS, byte_tokenizer) if row[0] in doc_ids]
    assert to_sorted_rows(read_token_files(spark, folder, requested_df)) == expected


def test_new_version_replaces_previous_and_large_ids_use_uint32(
    spark, no_docs, tmp_path, byte_tokenizer
):
    write_token_files(
        documents(spark, ROWS[-2:]), tmp_path, BYTE_TOKENIZER, end_id=70_000
    )
    assert to_sorted_rows(read_token_files(spark, tmp_path)) == list(
        expected_rows(ROWS[-2:], byte_tokenizer, 70_000)
    )
    write_token_files(no_docs, tmp_path, BYTE_TOKENIZER, end_id=0)
    assert read_token_files(spark, tmp_path).collect() == []


def test_corruption_is_detected_and_isolated_to_its_frame():
    payloads = [random.Random(seed).randbytes(200) for seed in range(3)]
    stream = pa.BufferOutputStream()
    writer = FrameWriter(stream)
    for payload in payloads:
        writer.add(payload)
    writer.finish(b"note")
    # Deliberately corrupt the second frame by flipping one bit.
    corrupted = bytearray(stream.getvalue())
    corrupted[300] ^= 1

    reader = FrameReader(pa.BufferReader(corrupted), "damaged")
    assert (reader.note, reader.read(np.array([0, 2]))) == (
        b"note",
        [payloads[0], payloads[2]],
    )
    with pytest.raises(CorruptFileError, match="Frame 1 of damaged"):
        reader.read(np.array([0, 1]))
    with pytest.raises(CorruptFileError, match="doesn't end in a seek table"):
        FrameReader(pa.BufferReader(corrupted[:-1]), "cut off")
