"""Test the corpus jobs and pipeline on the sample dataset and small synthetic datasets."""

import hashlib
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

import corpus_pipeline
from nextbuy.llm import jobs
from nextbuy.scratch import literal_table, spool, get_spool_dir
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_records, to_sorted_rows

# The password is a dummy test value.
SAMPLE_TEXT = "Hi! CC-BY, All rights\nreserved. password=hunter2hunter"


def write_corpus_dir(spark, output_dir, rows, labels=()):
    document_rows = [
        (doc_id, text, "en", None, len(text or "")) for doc_id, text in rows
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    literal_table(spark, document_rows, schema).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    literal_table(spark, labels, "doc_id long, quality int").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    return str(output_dir)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def crc32(token_ids):
    return zlib.crc32(np.array(token_ids, "<u4").tobytes())


@pytest.fixture(scope="module")
def tiny_dir(spark, tmp_path_factory):
    return write_corpus_dir(
        spark,
        tmp_path_factory.mktemp("tiny"),
        [(1, None), (2, "Hello  World"), (3, SAMPLE_TEXT)],
    )


def test_scan_reports_match_expected_values(spark, tiny_dir):
    assert to_sorted_rows(jobs.license_report(spark, tiny_dir)) == [
        (1, 0, 0, None, None, "", "", 0.0),
        (2, 2, 0, None, None, "", "", 0.0),
        (3, 8, 2, 1, 3, "cc-by,reserved", "cc-by,reserved", 1.0),
    ]
    assert to_sorted_rows(jobs.secret_report(spark, tiny_dir))[1:] == [
        (2, 0, 0, 0, sha256(""), ""),
        (3, 1, 0, 0, sha256("assign:32:54"), "assign:32:54"),
    ]
    assert to_sorted_rows(jobs.quality_verdicts(spark, tiny_dir))[:2] == [
        (1, 0, 0, 0, 0, 0, True, False),
        (2, 2, 10, 0, 0, 0, True, False),
    ]


def test_token_reports_match_expected_values(spark, tiny_dir):
    assert to_sorted_rows(jobs.token_digests(spark, tiny_dir))[:2] == [
        (1, 0, sha256(""), sha256("")),
        (2, 2, sha256("3306 1002"), sha256("hello</w> world</w>")),
    ]
    hello_ids = [15496, 220, 2159]
    exported_rows = to_sorted_rows(jobs.export_token_files(spark, tiny_dir))
    assert exported_rows[:2] == [
        (1, 0, 1, crc32([0])),
        (2, 1, 4, crc32([*hello_ids, 0])),
    ]
    assert to_sorted_rows(jobs.packed_pieces(spark, tiny_dir))[:2] == [
        (1, 0, 1, crc32([1]), 1, 0, 0),
        (2, 0, 4, crc32([*hello_ids, 1]), 4, 0, 1),
    ]


def test_line_over_fifty_words_in_two_documents_is_boilerplate(spark, tmp_path):
    rng = random.Random(7)
    short_line, passage, letter, unique_line = (
        " ".join(generate_text(rng, n_words).split()) for n_words in (50, 51, 80, 60)
    )
    first_text = f"{short_line}\n{passage}\n{letter}"
    rows = [
        (1, first_text),
        (2, f"{passage}\n{short_line}"),
        (3, f"Hello\n{letter[:-1]}!"),
        *[(4, f"{unique_line}\n{unique_line}")] * 2,
    ]
    assert to_sorted_rows(
        jobs.texts_without_boilerplate(spark, write_corpus_dir(spark, tmp_path, rows))
    ) == [
        (1, first_text, 0),
        (2, short_line, 1),
        (3, "Hello", 1),
        *[(4, f"{unique_line}\n{unique_line}", 0)] * 2,
    ]


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    scores = {
        row["doc_id"]: row for row in to_records(jobs.quality_scores(spark, sample_dir))
    }
    labels = to_sorted_rows(
        spark.read.parquet(f"{sample_dir}/labels.parquet").select("doc_id", "quality")
    )
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in scores.items()
    )
    is_correct = [
        scores[doc_id]["predicted"] == quality
        for doc_id, quality in labels
        if scores[doc_id]["held_out"]
    ]
    assert np.mean(is_correct) >= 0.97

    flipped_labels = [
        (doc_id, quality ^ scores[doc_id]["held_out"]) for doc_id, quality in labels
    ]
    texts = to_sorted_rows(
        jobs.read_documents(spark, sample_dir).select("doc_id", "text")
    )
    for row in to_records(
        jobs.quality_scores(
            spark, write_corpus_dir(spark, tmp_path, texts, flipped_labels)
        )
    ):
        assert row["score"] == pytest.approx(scores[row["doc_id"]]["score"], abs=1e-6)


def test_packed_sequences_reflect_all_pipeline_stages(spark, tmp_path, byte_tokenizer):
    rng = random.Random(11)
    clean = {doc_id: generate_text(rng, rng.randint(150, 300)) for doc_id in range(90)}
    low_quality = {
        doc_id: generate_text(rng, 100).replace(" ", "$$$ ")
        for doc_id in range(100, 130)
    }
    with_footer = {
        doc_id: f"{clean[doc_id]}\nPage {doc_id} of the archive"
        for doc_id in range(10, 20)
    }
    duplicates = {200: clean[1], 201: replace_random_words(rng, clean[2], 1)}
    # The password is a dummy test value.
    with_secret = {3: f"{clean[3]} password=correcthorse"}
    labels = [
        *((doc_id, 1) for doc_id in clean),
        *((doc_id, 0) for doc_id in low_quality),
    ]
    corpus_dir = write_corpus_dir(
        spark,
        tmp_path,
        (clean | low_quality | with_footer | duplicates | with_secret).items(),
        labels,
    )

    token_ids_by_doc = defaultdict(list)
    for chunk in sorted(
        to_records(corpus_pipeline.run(spark, corpus_dir)),
        key=lambda chunk: chunk["start"],
    ):
        token_ids_by_doc[chunk["doc_id"]] += np.frombuffer(chunk["ids"], "<u4").tolist()
    decoded_texts = {
        doc_id: byte_tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert decoded_texts == clean | {10: with_footer[10], 3: f"{clean[3]} [SECRET]"}


def test_stages_handle_edge_cases_and_preserve_conflicting_columns(spark, tiny_dir):
    rows = [*EDGE_CASE_ROWS, (8, "One line only"), (9, f"One line only\n{SAMPLE_TEXT}")]
    docs_df = with_conflicting_columns(
        documents(spark, rows),
        "score",
        "predicted",
        "statistics",
        "n_dropped_lines",
        "secrets",
    )
    docs_df, conflicting_cols = (
        docs_df.selectExpr("*", "CAST(length(text) AS long) AS n_chars"),
        docs_df.columns[2:],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = spool(stage(spark, docs_df, tiny_dir))
        assert result_df.dtypes == docs_df.dtypes
        docs_df = result_df
    output_rows = to_records(docs_df)
    assert all(row[name] == name for row in output_rows for name in conflicting_cols)
    assert all(
        row["n_chars"] == (row["text"] and len(row["text"])) for row in output_rows
    )
    assert Counter(row["doc_id"] for row in output_rows) == Counter(
        [None, -7, 2, 3, 4, 6, 7, 7, 9, 2**62]
    )
    assert corpus_pipeline.pack_sequences(spark, docs_df, tiny_dir).filter(
        "start = 0"
    ).count() == len(output_rows)


def test_pipeline_handles_empty_tables_and_cleans_up_intermediate_data(spark, tmp_path):
    spool_dir = Path(urlparse(get_spool_dir(spark)).path)
    existing_paths = set(spool_dir.glob("*"))
    assert (
        corpus_pipeline.run(spark, write_corpus_dir(spark, tmp_path, [])).collect()
        == []
    )
    assert len(set(spool_dir.glob("*")) - existing_paths) == 1
