"""Tests for ingesting raw files into stored tables."""

import pytest

from nextbuy.plans import ingest
from nextbuy.plans.catalog_sql import CATALOG_UPSERT, DELIVERED_ITEMS
from nextbuy.plans.common_sql import ACCEPTED_SESSIONS
from nextbuy.plans.ingest_sql import ingested_events_sql
from nextbuy.scratch import literal_table
from nextbuy.sources.outputs import PUBLISHED_MARKER, load
from nextbuy.sources.raw import parse_sessions, read_sessions, rejected_lines
from nextbuy.sources.tables import SCHEMAS
from tests.shop import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    to_records,
    to_sorted_rows,
    run_sql,
)


def test_parse_sessions_assigns_first_matching_status(spark):
    # Most of these lines are deliberately invalid.
    cases = [
        (
            "train",
            '{"x": {"user_history": 1}, "item_bought": -4, "user_history": [{}, {"y": []}]}',
            "ok",
        ),
        ("test", '{"item_bought": "ignored", "user_history": []}', "ok"),
        (
            "test",
            '{"item_bought": {"a": [1]}, "user_history": [{"event_info": {"b": 1}}]}',
            "ok",
        ),
        ("train", '{"user_history": [], "item_bought": 1} trailing', "malformed"),
        ("train", '[{"user_history": [], "item_bought": 1}]', "malformed"),
        ("train", '{"user_history": "[]", "item_bought": 1}', "no_history"),
        ("train", '{"user_history": {}, "item_bought": 1}', "no_history"),
        ("train", '{"user_history": [{}, 3]}', "no_history"),
        ("train", '{"user_history": [[{}]], "item_bought": 1}', "no_history"),
        ("train", '{"user_history": [null], "item_bought": 1}', "no_history"),
        ("train", '{"user_history": [], "item_bought": "1"}', "no_label"),
        ("train", '{"item_bought": 1.0, "user_history": []}', "no_label"),
        (
            "train",
            '{"item_bought": 99999999999999999999, "user_history": []}',
            "no_label",
        ),
        ("other", '{"user_history": []}', "unknown_dataset"),
    ]
    lines_df = literal_table(
        spark,
        [(line_no, *case[:2]) for line_no, case in enumerate(cases)],
        SCHEMAS["session_lines"],
    )
    assert to_sorted_rows(parse_sessions(lines_df).select("seq", "status")) == list(
        enumerate(case[2] for case in cases)
    )


def test_unquoted_numeric_search_query_is_preserved_verbatim(spark):
    numbers = ["1.50", "1e3", "-0", "-2.0E+2", "17"]
    entries = ", ".join(
        f'{{"event_type": "search", "event_info" : {number}}}' for number in numbers
    )
    lines = [
        (0, "test", f'{{"user_history": [{entries}]}}'),
        (1, "test", '{"user_history": [{"event_info": 01.5}]}'),
    ]
    sessions_df = parse_sessions(literal_table(spark, lines, SCHEMAS["session_lines"]))
    assert to_sorted_rows(sessions_df.select("seq", "user_history.event_info")) == [
        (0, numbers),
        (1, None),
    ]


def test_changing_input_paths_rebuilds_stored_events(spark, odd_dir, raw_dir, tmp_path):
    def run_ingest(raw_path, catalog_path):
        return to_records(
            ingest.ingest_sessions(spark, raw_path, str(tmp_path), "test", catalog_path)
        )

    assert len(run_ingest(f"{raw_dir}/test/part-0.jl.gz", None)) < len(
        run_ingest(f"{raw_dir}/test", None)
    )
    assert any(
        row["lang_seq"]
        for row in run_ingest(f"{raw_dir}/test", f"{odd_dir}/item_catalog.parquet")
    )


def test_limit_reads_only_first_lines(spark, raw_dir):
    sessions_df = read_sessions(spark, f"{raw_dir}/test", "test", limit=7)
    assert to_sorted_rows(sessions_df.select("seq")) == [(seq,) for seq in range(7)]


def test_every_line_is_accepted_or_quarantined(spark, odd_dir, raw_dir, tmp_path):
    validated_df = ingest.validate_session_files(spark, raw_dir, str(tmp_path))
    accepted_sql = f"SELECT dataset, seq, len(history)::INT AS history_length, item_bought FROM ({ACCEPTED_SESSIONS})"
    assert_same_rows(
        validated_df.filter("status = 'ok'").drop("status"),
        run_sql(odd_dir, accepted_sql),
    )
    accepted_keys = {
        (row["seq"], row["dataset"])
        for row in to_records(validated_df)
        if row["status"] == "ok"
    }
    quarantine_df = rejected_lines(load(spark, f"{tmp_path}/sessions"))
    expected_rejected = [
        line
        for line in generate_edge_case_tables()["session_lines"]
        if line[:2] not in accepted_keys
    ]
    assert to_sorted_rows(
        quarantine_df.select("line_no", "dataset", "raw_line")
    ) == sorted(expected_rejected)


def test_ingested_events_and_labels_match_reference_sql(
    spark, odd_dir, raw_dir, tmp_path
):
    catalog_path = f"{odd_dir}/item_catalog.parquet"
    events_df = ingest.ingest_sessions(
        spark, f"{raw_dir}/train", str(tmp_path), "train", catalog_path
    )
    events_sql = f"SELECT * EXCLUDE (dataset) FROM {ingested_events_sql('item_catalog')} WHERE dataset = 'train'"
    assert_same_rows(events_df, run_sql(odd_dir, events_sql))
    labels_sql = f"SELECT DISTINCT seq, item_bought, lang_seq FROM ({events_sql})"
    assert_same_rows(load(spark, f"{tmp_path}/labels"), run_sql(odd_dir, labels_sql))


def test_session_language_is_null_without_catalog(spark, raw_dir, tmp_path):
    events_df = ingest.ingest_sessions(
        spark, f"{raw_dir}/test", str(tmp_path), "test", None
    )
    assert {row["lang_seq"] for row in to_records(events_df)} == {None}


def test_ingest_catalog_keeps_latest_record_per_item(spark, odd_dir, raw_dir, tmp_path):
    items_df = ingest.ingest_catalog(spark, f"{raw_dir}/catalog", str(tmp_path))
    assert_same_rows(items_df.drop("lang"), run_sql(odd_dir, DELIVERED_ITEMS))
    assert_same_rows(
        load(spark, f"{tmp_path}/item_domain"),
        items_df.drop("title", "price", "item_condition"),
    )


def test_missing_inputs_raise_descriptive_errors(spark, raw_dir, tmp_path):
    with pytest.raises(FileNotFoundError, match="The item catalog is missing"):
        ingest.ingest_sessions(
            spark, f"{raw_dir}/test", str(tmp_path), "test", f"{tmp_path}/nowhere"
        )
    with pytest.raises(FileNotFoundError, match="The raw folder is missing"):
        ingest.prepare_dataset(spark, f"{tmp_path}/nowhere", str(tmp_path))
    with pytest.raises(FileNotFoundError, match="item_domain"):
        ingest.prepare_dataset(spark, raw_dir, str(tmp_path), stages=["train"])
    assert not get_file_mtimes(tmp_path)


def test_prepare_dataset_is_resumable_and_idempotent(spark, odd_dir, raw_dir, tmp_path):
    def prepare(**options):
        catalog_path = f"{odd_dir}/item_catalog.parquet"
        return ingest.prepare_dataset(
            spark, raw_dir, str(tmp_path), base_catalog=catalog_path, **options
        )

    assert {
        row["stage"] for row in to_records(prepare(stages=["train", "item_domain"]))
    } == {"item_domain", "train"}
    partial_run_mtimes = get_file_mtimes(tmp_path)
    stage_sizes = to_sorted_rows(prepare())
    full_run_mtimes = get_file_mtimes(tmp_path)
    assert partial_run_mtimes.items() < full_run_mtimes.items()
    assert (
        to_sorted_rows(prepare()) == stage_sizes
        and get_file_mtimes(tmp_path) == full_run_mtimes
    )

    events_sql = ingested_events_sql(f"({CATALOG_UPSERT})")
    test_events_sql = f"SELECT * EXCLUDE (dataset, item_bought, in_nav) FROM {events_sql} WHERE dataset = 'test'"
    assert_same_rows(load(spark, f"{tmp_path}/test"), run_sql(odd_dir, test_events_sql))

    incomplete_version_dir = tmp_path / "train" / "v000001"
    (incomplete_version_dir / PUBLISHED_MARKER).unlink()
    next(incomplete_version_dir.glob("part-*")).write_bytes(b"cut off")
    assert to_sorted_rows(prepare()) == stage_sizes
    assert {path.parent.name for path in tmp_path.glob("*/v000002")} == {
        "train",
        "labels",
    }
