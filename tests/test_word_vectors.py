"""Tests for word vector training and the word vector text format."""

import itertools
import random

import numpy as np
import pytest
from nextbuy.plans.ingest import import_word_vectors
from nextbuy.sources.tables import Tables
from nextbuy.sources.word_vectors import read_word_vectors, write_word_vectors
from tests.support import to_sorted_rows


def test_text_format_round_trip_is_lossless(spark, configure, odd_dir, tmp_path):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    word_vectors = Tables(spark, odd_dir).words()
    for lang in ("pt", "es"):
        write_word_vectors(word_vectors, f"{tmp_path}/raw/{lang}", lang)
    imported_df = import_word_vectors(spark, f"{tmp_path}/raw", f"{tmp_path}/out")
    assert to_sorted_rows(imported_df.drop("vector_length")) == to_sorted_rows(
        word_vectors.table
    )


def test_parses_data_line_identical_to_header(spark, tmp_path):
    (tmp_path / "pt.txt").write_text("2 1\n2 1\nÁ -1.5e-3 \n")
    word_vectors = read_word_vectors(spark, f"{tmp_path}/pt.txt", "pt")
    assert to_sorted_rows(word_vectors) == [
        ("pt", "2", [1]),
        ("pt", "Á", [np.float32(-0.0015)]),
    ]


# These files are intentionally malformed.
@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ("a 1 2\n", "doesn't begin"),
        ("2 2\na 1 2\nb 1\n", "Line 2"),
        ("1 2\na 1 x\n", "Line 1"),
        ("2 1\na 1\n", "holds 1"),
    ],
)
def test_rejects_malformed_vector_files(spark, tmp_path, content, complaint):
    (tmp_path / "pt.txt").write_text(content)
    with pytest.raises(ValueError, match=complaint):
        read_word_vectors(spark, f"{tmp_path}/pt.txt", "pt")
