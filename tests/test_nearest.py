"""Tests for top-k search, checked against a brute-force reference that scores and sorts every pair."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nextbuy.kernels import arrays, tiles
from nextbuy.kernels.arrays import from_matrix
from nextbuy.kernels.best_matches import find_top_k_matches, build_item_block
from nextbuy.operators import cells, embedding, sessions
from nextbuy.operators.blocks import map_groups
from nextbuy.operators.nearest import ShardedTileStore, topk_inner_product
from nextbuy.operators.search import deduplicate_queries, build_session_queries
from nextbuy.plans.common_sql import session_activity_sql
from nextbuy.scratch import literal_table
from nextbuy.settings import BROADCAST_BYTES_KEY, TASK_BYTES_KEY
from nextbuy.sources.tables import Tables
from tests import brute_force
from tests.support import to_ranked_lists, to_records, to_sorted_rows, run_sql

QUERY_SCHEMA = "seq long, lang string, vector array<double>"
ITEM_SCHEMA = "item_id long, lang string, vector array<double>"

VECTOR_DISTRIBUTIONS = {
    "lengths that differ widely": lambda rng, n: rng.normal(size=(n, 4))
    * rng.lognormal(0, 3, size=(n, 1)),
    "many copies and zeros": lambda rng, n: rng.integers(-1, 2, size=(n, 4)).astype(
        float
    ),
    "closer than single precision": lambda rng, n: 1
    + rng.integers(0, 1000, size=(n, 4)) * 2.0**-33,
}


@settings(max_examples=60, deadline=None, derandomize=True)
@given(
    shape=st.sampled_from(list(VECTOR_DISTRIBUTIONS)),
    count=st.sampled_from([1, 9, 64, 700, 5000]),
    k=st.sampled_from([1, 10, 100]),
    decimals=st.sampled_from([None, 6, 0]),
    seed=st.integers(0, 1000),
)
def test_top_k_kernel_matches_brute_force(shape, count, k, decimals, seed):
    rng = np.random.default_rng(seed)
    ids = rng.permutation(count) - 5
    vectors = VECTOR_DISTRIBUTIONS[shape](rng, count)
    queries = (
        rng.integers(-2, 3, size=(12, 4)).astype(float) * (np.arange(12) > 0)[:, None]
    )
    block = build_item_block(
        pa.table({"item_id": ids, "vector": from_matrix(vectors)}), k
    )
    actual = find_top_k_matches(
        pa.table({"seq": np.arange(12), "vector": from_matrix(queries)}),
        block,
        k,
        decimals,
    )
    items = dict(zip(ids.tolist(), vectors))
    digits = 15 if decimals is None else decimals
    assert to_ranked_lists(actual) == dict(
        enumerate(brute_force.top_k_items(query, items, k, digits) for query in queries)
    )


def lists_from_tiles(ids, vectors, queries, cell_count, k=10, decimals=None):
    centroids = tiles.fit_sample_centroids(vectors, cell_count)
    item_cells = tiles.find_nearest_centroids(vectors, centroids)
    items = pa.table({"item_id": ids, "vector": from_matrix(vectors)})
    item_tiles = [
        {"_group": "", "_cell": cell, **tile}
        for cell in np.unique(item_cells).tolist()
        for tile in tiles.build_item_tiles(items.filter(item_cells == cell), k, 300)
    ]
    query_cells = from_matrix(tiles.find_nearest_centroids(queries, centroids)[:, None])
    columns = {
        "seq": np.arange(len(queries)),
        "_group": [""] * len(queries),
        "_cells": query_cells,
    }
    query_table = pa.table({**columns, "vector": from_matrix(queries)})
    return to_ranked_lists(
        pa.concat_tables(
            tiles.search_tiles(
                query_table, lambda: item_tiles, k, decimals, exhaustive=True
            )
        )
    )


@settings(max_examples=120, deadline=None, derandomize=True)
@given(
    shape=st.sampled_from(list(VECTOR_DISTRIBUTIONS)),
    count=st.sampled_from([1, 9, 64, 700]),
    k=st.sampled_from([1, 10, 100]),
    decimals=st.sampled_from([None, 6, 0]),
    seed=st.integers(0, 1000),
)
def test_search_with_tile_pruning_matches_brute_force(shape, count, k, decimals, seed):
    rng = np.random.default_rng(seed)
    ids = rng.permutation(count) - 5
    vectors = VECTOR_DISTRIBUTIONS[shape](rng, count)
    queries = (
        rng.integers(-2, 3, size=(12, 4)).astype(float) * (np.arange(12) > 0)[:, None]
    )
    actual = lists_from_tiles(ids, vectors, queries, 1 + count // 20, k, decimals)
    items = dict(zip(ids.tolist(), vectors))
    digits = 15 if decimals is None else decimals
    assert actual == dict(
        enumerate(brute_force.top_k_items(query, items, k, digits) for query in queries)
    )


def test_exact_search_prunes_most_clustered_items(monkeypatch):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(40, 30))[rng.integers(40, size=4030)] + 0.2 * rng.normal(
        size=(4030, 30)
    )
    vectors, queries = np.split(
        points / np.linalg.norm(points, axis=1, keepdims=True), [4000]
    )
    scored_counts = []
    original_depths = tiles._TopKAccumulator._depths

    def spy_depths(accumulator, tile, rows):
        active_rows, item_counts = original_depths(accumulator, tile, rows)
        scored_counts.append(item_counts.sum())
        return active_rows, item_counts

    monkeypatch.setattr(tiles._TopKAccumulator, "_depths", spy_depths)
    actual = lists_from_tiles(np.arange(4000), vectors, queries, 160)
    assert actual == dict(
        enumerate(
            brute_force.top_k_items(query, dict(enumerate(vectors)))
            for query in queries
        )
    )
    assert sum(scored_counts) < len(queries) * len(vectors) / 5


@pytest.mark.parametrize("by", [["lang"], []], ids=["per language", "ungrouped"])
def test_returns_top_k_items_within_query_group(spark, either_path, by):
    rng = np.random.default_rng(1)
    items = [
        (item_id, "pt" if item_id > 3 else "es", rng.integers(-2, 3, 3).tolist())
        for item_id in range(120)
    ]
    queries = [
        (seq, ["pt", "pt", "es", "xx"][seq % 4], rng.integers(-2, 3, 3).tolist())
        for seq in range(60)
    ]
    actual = topk_inner_product(
        literal_table(spark, queries, QUERY_SCHEMA),
        literal_table(spark, items, ITEM_SCHEMA),
        by,
    )
    expected = {
        seq: brute_force.top_k_items(
            query,
            {
                item_id: vector
                for item_id, item_lang, vector in items
                if item_lang == lang or not by
            },
        )
        for seq, lang, query in queries
    }
    assert to_ranked_lists(actual) == {
        seq: top_items for seq, top_items in expected.items() if top_items
    }


def test_multi_cell_sharded_search_matches_broadcast_search(spark, configure):
    points = np.random.default_rng(5).normal(size=(3200, 5)).round(1).tolist()
    rows = [
        (row_id, ["pt", "es", None][row_id % 3], point)
        for row_id, point in enumerate(points)
    ]
    queries_df = literal_table(spark, rows[:200], QUERY_SCHEMA)
    items_df = literal_table(spark, rows[200:], ITEM_SCHEMA)
    expected = to_sorted_rows(
        topk_inner_product(queries_df, items_df, ["lang"], decimals=6)
    )
    configure({BROADCAST_BYTES_KEY: 0})
    assert (
        to_sorted_rows(topk_inner_product(queries_df, items_df, ["lang"], decimals=6))
        == expected
    )


def test_kernel_input_stays_within_task_byte_limit(spark, configure):
    configure(
        {TASK_BYTES_KEY: 8000, "spark.sql.execution.arrow.maxRecordsPerBatch": 100}
    )
    configure({"spark.sql.execution.arrow.maxBytesPerBatch": 800})
    sizes = map_groups(
        spark.range(0, 5000, 1, 1),
        [],
        lambda _, batch: pa.table({"size": [batch.nbytes]}),
        "size long",
    )
    assert max(to_sorted_rows(sizes)) <= (8000,)


def test_reads_only_row_groups_matching_filters(tmp_path, monkeypatch):
    table = pa.table({"group": list("aaabbbccc"), "cell": [0, 1, 2] * 3})
    pq.write_table(table, tmp_path / "full.parquet", row_group_size=2)
    pq.ParquetWriter(tmp_path / "empty.parquet", table.schema).close()
    row_groups_read = []
    original_read = pq.ParquetFile.read_row_group

    def spy_read_row_group(parquet_file, row_group, **kwargs):
        row_groups_read.append(row_group)
        return original_read(parquet_file, row_group, **kwargs)

    monkeypatch.setattr(pq.ParquetFile, "read_row_group", spy_read_row_group)
    filters = {"group": pa.array(["b", "c", "d"]), "cell": pa.array([0])}
    assert (
        list(arrays.stored_rows(tmp_path.as_uri(), filters))
        == table.take([3, 6]).to_pylist()
    )
    assert row_groups_read == [1, 3]
    assert list(arrays.stored_rows((tmp_path / "missing").as_uri(), filters)) == []


def test_probing_cells_avoids_full_tile_scan():
    vectors = np.random.default_rng(7).normal(size=(41, 4))
    items = pa.table({"item_id": np.arange(40), "vector": from_matrix(vectors[:40])})
    probed_tiles = [
        {"_group": "", "_cell": 3, **tile}
        for tile in tiles.build_item_tiles(items, 10, 16)
    ]
    query_table = pa.table(
        {
            "seq": [0],
            "_group": [""],
            "_cells": [[3]],
            "vector": from_matrix(vectors[40:]),
        }
    )
    actual = tiles.search_tiles(
        query_table,
        lambda: pytest.fail("All tiles were read."),
        10,
        None,
        False,
        lambda: probed_tiles,
    )
    assert to_ranked_lists(pa.concat_tables(actual)) == {
        0: brute_force.top_k_items(vectors[40], dict(enumerate(vectors[:40])))
    }


def test_small_query_set_limits_shard_scans_to_default_parallelism(spark, configure):
    configure({BROADCAST_BYTES_KEY: 0, "spark.sql.shuffle.partitions": 50})
    rows = [
        (row_id, "pt", point)
        for row_id, point in enumerate(
            np.random.default_rng(8).normal(size=(300, 3)).tolist()
        )
    ]
    matches = topk_inner_product(
        literal_table(spark, rows, QUERY_SCHEMA),
        literal_table(spark, rows, ITEM_SCHEMA),
    )
    partition_ids = to_sorted_rows(matches.selectExpr("spark_partition_id()"))
    assert (
        len(partition_ids) == 3000
        and len(set(partition_ids)) == spark.sparkContext.defaultParallelism
    )


def test_query_is_not_replicated_per_probed_cell(spark, monkeypatch):
    rows = [
        (row_id, "pt", point)
        for row_id, point in enumerate(
            np.random.default_rng(6).normal(size=(430, 6)).tolist()
        )
    ]
    captured_queries = []
    original_search = ShardedTileStore.search

    def spy_search(tile_store, queries, exhaustive):
        captured_queries.extend(to_records(queries))
        return original_search(tile_store, queries, exhaustive)

    monkeypatch.setattr(ShardedTileStore, "search", spy_search)
    cells.CellIndex(literal_table(spark, rows[30:], ITEM_SCHEMA), 0.95).search(
        literal_table(spark, rows[:30], QUERY_SCHEMA)
    )
    assert len(captured_queries) == 30 and all(
        len(query["_cells"]) > 1 for query in captured_queries
    )


def test_rare_language_is_calibrated_separately(spark):
    rng = np.random.default_rng(3)
    centroids = rng.normal(size=(20, 12))

    def generate_unit_vectors(lang, count):
        clustered = centroids[rng.integers(20, size=count)] + 0.05 * rng.normal(
            size=(count, 12)
        )
        vectors = clustered if lang == "pt" else rng.normal(size=(count, 12))
        return [
            (lang, vector.tolist())
            for vector in vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        ]

    items = [
        (item_id, *row)
        for item_id, row in enumerate(
            generate_unit_vectors("pt", 900) + generate_unit_vectors("es", 2500)
        )
    ]
    queries = [
        (seq, *row)
        for seq, row in enumerate(
            generate_unit_vectors("es", 20) + generate_unit_vectors("pt", 3000)
        )
    ]
    index = cells.CellIndex(literal_table(spark, items, ITEM_SCHEMA), 0.99)
    queries_df = literal_table(spark, queries, QUERY_SCHEMA)
    probe_plan = index.calibrate(queries_df)
    probe_counts = {row["lang"]: row["cells_visited"] for row in to_records(probe_plan)}
    assert probe_counts["es"] > 2 * probe_counts["pt"]
    approximate = to_ranked_lists(index.search(queries_df, probe_plan))
    exact = to_ranked_lists(index.exact.search(queries_df))
    for lang_seqs in (range(20), range(20, 3020)):
        assert (
            np.mean(
                [
                    item_id in approximate[seq]
                    for seq in lang_seqs
                    for item_id in exact[seq]
                ]
            )
            >= 0.97
        )


def test_processes_only_selected_sessions_and_distinct_texts(
    spark, configure, odd_dir, monkeypatch
):
    configure({BROADCAST_BYTES_KEY: 0, "spark.sql.autoBroadcastJoinThreshold": -1})
    captured_inputs = {}

    def spy_on(module, name):
        original = getattr(module, name)
        monkeypatch.setattr(
            module,
            name,
            lambda df, *args: original(captured_inputs.setdefault(name, df), *args),
        )

    spy_on(sessions, "attach_item_fields")
    spy_on(embedding, "embed_texts")
    tables = Tables(spark, odd_dir)
    session_queries = build_session_queries(
        tables.test, tables.catalog, tables.words(), max_views=3
    )
    session_mapping, distinct_queries = deduplicate_queries(
        session_queries.union(
            session_queries.selectExpr("seq + 1000", "lang", "vector")
        )
    )

    low_view_sessions = run_sql(
        odd_dir,
        f"SELECT seq FROM {session_activity_sql('test_events')} WHERE views <= 3",
    )
    assert to_sorted_rows(
        captured_inputs["attach_item_fields"].select("seq").distinct()
    ) == to_sorted_rows(low_view_sessions)
    texts = to_sorted_rows(captured_inputs["embed_texts"].select("lang", "query_text"))
    assert len(texts) == len(set(texts))
    assert 2 * distinct_queries.count() == session_mapping.count() == 22


def test_large_vocabulary_is_filtered_to_fit_broadcast_threshold(
    spark, configure, odd_dir
):
    word_vectors = Tables(spark, odd_dir).words()
    configure({BROADCAST_BYTES_KEY: word_vectors.size - 1})
    filtered = word_vectors.narrowed(
        literal_table(spark, [("pt", "Mesa azul xk9")], "lang string, text string"),
        "text",
    )
    assert to_sorted_rows(filtered.table.select("lang", "word")) == [
        ("pt", "azul"),
        ("pt", "mesa"),
    ]
    assert filtered.can_be_broadcast and not word_vectors.can_be_broadcast


def test_approximate_search_returns_full_lists_and_exact_scores_for_degenerate_vectors(
    spark,
):
    rng = np.random.default_rng(2)
    vectors = [
        *rng.normal(size=(100, 3)).tolist(),
        *[[1.0, 0.0, 0.0]] * 60,
        *[[0.0] * 3] * 44,
    ]
    items = [
        (item_id, "es" if item_id >= 200 else "pt", vector)
        for item_id, vector in enumerate(vectors)
    ]
    queries = [
        (seq, ["pt", "es", "xx"][seq % 3], rng.normal(size=3).tolist())
        for seq in range(30)
    ]
    index = cells.CellIndex(literal_table(spark, items, ITEM_SCHEMA), recall=0.3)
    matches = index.search(literal_table(spark, queries, QUERY_SCHEMA)).toArrow()
    expected_lengths = {
        seq: {"pt": 10, "es": 4}[lang] for seq, lang, _ in queries if lang != "xx"
    }
    assert {
        seq: len(set(item_ids)) for seq, item_ids in to_ranked_lists(matches).items()
    } == expected_lengths
    for row in to_records(matches):
        assert row["score"] == pytest.approx(
            np.dot(queries[row["seq"]][2], vectors[row["item_id"]])
        )
