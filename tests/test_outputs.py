"""Tests for persisted outputs: atomic overwrites, reuse, partition layout and the scratch directory location."""

import json
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from nextbuy.operators.sessions import filter_language
from nextbuy.plans import catalog, events, exploration, interactions
from nextbuy.scratch import CHECKPOINT_DIR, literal_table, get_shared_dir
from nextbuy.sources.outputs import (
    PUBLISHED_MARKER,
    Workspace,
    current_version,
    load,
    new_version,
    store,
    write_parquet,
)
from tests.support import get_executed_plan, to_records, to_sorted_rows


def read_in_file_order(spark, path):
    part_files = sorted(Path(current_version(spark, path)).glob("part-*"))
    return [
        row for part_file in part_files for row in pq.read_table(part_file).to_pylist()
    ]


def test_interrupted_write_keeps_previous_version(spark, tmp_path):
    path = str(tmp_path)
    store(spark.range(1), path)
    with pytest.raises(InterruptedError), new_version(spark, path) as version_dir:
        write_parquet(spark.range(5), version_dir)
        raise InterruptedError
    assert to_sorted_rows(load(spark, path)) == [(0,)]
    store(load(spark, path).selectExpr("id + 1 AS id"), path)
    assert to_sorted_rows(load(spark, path)) == [(1,)]


def test_steps_are_rebuilt_only_if_incomplete_stale_or_forced(spark, tmp_path):
    def run_steps(force=False, steps=("first", "second")):
        built_steps = []
        workspace = Workspace(spark, str(tmp_path), force)
        for index, name in enumerate(steps):
            workspace.table(
                name,
                lambda name=name: built_steps.append(name) or spark.range(1),
                after=steps[:index],
            )
        return built_steps

    assert run_steps() == ["first", "second"]
    assert run_steps() == []
    (tmp_path / "second" / "v000001" / PUBLISHED_MARKER).unlink()
    assert run_steps() == ["second"]
    assert run_steps(force=True, steps=("first",)) == ["first"]
    assert run_steps() == ["second"]


def test_step_raises_on_missing_dependency(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="item_domain"):
        Workspace(spark, str(tmp_path)).table(
            "train", lambda: spark.range(1), after=["item_domain"]
        )


def test_unusual_language_partitions_round_trip_and_are_pruned(spark, tmp_path):
    rows = [("", 1), ("007", 2), ("a/=", 3), ("pt", 4)]
    stored_df = store(
        literal_table(spark, rows, "lang string, seq long"), str(tmp_path), ["lang"]
    )
    assert to_sorted_rows(stored_df) == rows
    assert "PartitionFilters: []" not in get_executed_plan(
        filter_language(stored_df, "pt")
    )


def test_cluster_requires_explicit_checkpoint_dir(spark):
    def mock_session(master, overrides):
        spark_context = Mock(master=master, getCheckpointDir=lambda: None)
        conf = {"spark.sql.warehouse.dir": "file:/warehouse", **overrides}
        return Mock(
            conf=conf, sparkContext=spark_context, _jvm=spark._jvm, _jsc=spark._jsc
        )

    assert (
        get_shared_dir(mock_session("yarn", {CHECKPOINT_DIR: "hdfs:///shared/"}))
        == "hdfs:///shared"
    )
    assert get_shared_dir(mock_session("local[2]", {})).startswith(
        "file:/warehouse/scratch-"
    )
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
            get_shared_dir(mock_session(master, {}))


def test_catalog_upsert_is_idempotent(spark, odd_dir, tmp_path):
    first_run, second_run = (
        catalog.catalog_upsert(spark, odd_dir, str(tmp_path)) for _ in range(2)
    )
    assert to_sorted_rows(second_run.drop("outcome")) == to_sorted_rows(
        first_run.drop("outcome")
    )
    assert {row["outcome"] for row in to_records(second_run)} == {"unchanged"}
    reasons = [
        reason
        for _, reason, _ in to_sorted_rows(
            load(spark, f"{tmp_path}/catalog_quarantine")
        )
    ]
    assert reasons == [
        "no_item_id",
        "no_item_id",
        "no_category",
        "malformed",
        "malformed",
    ]


def test_new_report_fully_overwrites_previous_report(
    spark, odd_dir, empty_dir, tmp_path
):
    exploration.exploration_report(spark, odd_dir, str(tmp_path))
    exploration.exploration_report(spark, empty_dir, str(tmp_path))
    report_dir = current_version(spark, f"{tmp_path}/report")
    for name in ("condition_shares", "session_price_profile", "top_bought_domains"):
        assert spark.read.parquet(f"{report_dir}/{name}").isEmpty()


def test_id_assignment_and_sampling_are_deterministic_after_shuffle_file_loss(
    spark, configure, odd_dir
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    spark_env = spark._jsc.sc().env()
    for job in (interactions.encode_interactions, events.holdout_split):
        result = job(spark, odd_dir)
        expected = sorted(result.collect())
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        assert sorted(result.collect()) == expected
