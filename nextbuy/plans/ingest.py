"""Jobs that ingest raw files into tables.

A raw directory has ``catalog``, ``train`` and ``test`` subdirectories, each with JSON Lines files, usually gzipped.
``numbered`` controls how line numbers are assigned; see ``read_lines``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit

from nextbuy.functions.vectors import l2_norm
from nextbuy.operators.catalog import (
    get_item_domains,
    get_latest_items,
    upsert_items,
    with_item_language,
)
from nextbuy.operators.histories import build_session_events
from nextbuy.operators.joins import union_all
from nextbuy.session import run_concurrently
from nextbuy.sources.files import list_dir, require_path
from nextbuy.sources.outputs import Workspace, read_table, store
from nextbuy.sources.raw import DATASETS, read_catalog, read_sessions, rejected_lines
from nextbuy.sources.word_vectors import read_word_vectors

STAGES = ("item_domain", "train", "test", "labels")


def _store_catalog(
    workspace: Workspace, raw_path: str, numbered: bool, base_catalog: str | None = None
) -> DataFrame:
    source_params = {"raw_path": str(raw_path), "numbered": numbered}
    parsed_df = workspace.table(
        "catalog_lines",
        lambda: read_catalog(workspace.spark, raw_path, numbered),
        **source_params,
    )

    def build_catalog() -> DataFrame:
        latest_df = get_latest_items(parsed_df)
        if base_catalog is None:
            return latest_df
        return upsert_items(
            read_table(workspace.spark, base_catalog, "The base catalog"), latest_df
        ).drop("outcome")

    workspace.table(
        "catalog_quarantine", lambda: rejected_lines(parsed_df), after=["catalog_lines"]
    )
    catalog = workspace.table(
        "catalog", build_catalog, after=["catalog_lines"], base_catalog=base_catalog
    )
    workspace.table(
        "item_domain",
        lambda: get_item_domains(catalog),
        after=["catalog"],
        partition_by=["lang"],
    )
    return catalog


def _store_events(
    workspace: Workspace,
    raw_path: str,
    dataset: str,
    numbered: bool,
    catalog: DataFrame | None,
    after: Sequence[str] = (),
) -> DataFrame:
    """Write a dataset's event table, rebuilding it if the raw path or the catalog's input files change."""
    if dataset not in DATASETS:
        raise ValueError(f"The dataset must be one of {DATASETS}, not {dataset!r}.")
    sessions_table = f"{dataset}_sessions"
    source_params = {"raw_path": str(raw_path), "numbered": numbered}
    sessions_df = workspace.table(
        sessions_table,
        lambda: read_sessions(workspace.spark, raw_path, dataset, numbered),
        **source_params,
    )
    workspace.table(
        f"{dataset}_quarantine",
        lambda: rejected_lines(sessions_df),
        after=[sessions_table],
    )
    drop_cols = (
        ["dataset"] if dataset == "train" else ["dataset", "item_bought", "in_nav"]
    )
    files = None if catalog is None else sorted(catalog.inputFiles())
    return workspace.table(
        dataset,
        lambda: build_session_events(sessions_df, catalog).drop(*drop_cols),
        [sessions_table, *after],
        catalog=files,
    )


def _store_labels(workspace: Workspace) -> None:
    purchases_df = workspace.load("train").filter(col("event_type") == "buy")
    workspace.table(
        "labels",
        lambda: purchases_df.select("seq", "item_bought", "lang_seq").distinct(),
        after=["train"],
    )


def ingest_catalog(
    spark: SparkSession,
    raw_path: str,
    out_dir: str,
    force: bool = False,
    numbered: bool = False,
) -> DataFrame:
    """Ingest a raw catalog into a typed item table and an item-domain table partitioned by language.

    Invalid lines are quarantined.
    """
    return with_item_language(
        _store_catalog(Workspace(spark, out_dir, force), raw_path, numbered)
    )


def validate_session_files(
    spark: SparkSession,
    raw_dir: str,
    out_dir: str,
    numbered: bool = False,
    files: Mapping[str, str] | None = None,
) -> DataFrame:
    """Number and validate every line of the raw session files, and write the valid sessions without flattening them.

    ``files`` maps each dataset to its file or subdirectory, overriding the default ``train`` and ``test``.
    """
    dataset_paths = files or {dataset: dataset for dataset in DATASETS}

    def read_dataset(dataset: str) -> DataFrame:
        return read_sessions(
            spark, f"{raw_dir}/{dataset_paths[dataset]}", dataset, numbered
        )

    sessions_df = store(
        union_all(run_concurrently(spark, read_dataset, dataset_paths)),
        f"{out_dir}/sessions",
        ["dataset", "status"],
    )
    return sessions_df.select(
        "dataset", "seq", "status", "history_length", "item_bought"
    )


def ingest_sessions(
    spark: SparkSession,
    raw_path: str,
    out_dir: str,
    dataset: str,
    catalog_path: str | None,
    force: bool = False,
    numbered: bool = False,
) -> DataFrame:
    """Ingest one dataset's raw session histories into an event table. For ``train``, also write the labels table.

    Completed tables built from the same paths are reused unless ``force`` is set. If ``catalog_path`` is None,
    language inference is skipped.
    """
    workspace = Workspace(spark, out_dir, force)
    catalog = (
        None
        if catalog_path is None
        else read_table(spark, catalog_path, "The item catalog")
    )
    events_df = _store_events(workspace, raw_path, dataset, numbered, catalog)
    if dataset == "train":
        _store_labels(workspace)
    return events_df


def _stage_counts(workspace: Workspace, stage: str) -> DataFrame:
    lang_col, key_col = (
        ("lang", "item_id") if stage == "item_domain" else ("lang_seq", "seq")
    )
    grouped = workspace.load(stage).groupBy(
        lit(stage).alias("stage"), coalesce(lang_col, lit("unknown")).alias("lang")
    )
    return grouped.agg(
        count("*").alias("n_rows"), count_distinct(key_col).alias("n_keys")
    )


def prepare_dataset(
    spark: SparkSession,
    raw_dir: str,
    out_dir: str,
    force: bool = False,
    numbered: bool = False,
    base_catalog: str | None = None,
    stages: Sequence[str] = STAGES,
) -> DataFrame:
    """Run all or a subset of ``STAGES`` on a raw directory, and return their row and key counts per language.

    Runs are resumable: completed stages are skipped unless ``force`` is set. The raw catalog is upserted into
    ``base_catalog`` if one is given. A stage fails if its upstream stages have not run.
    """
    if not stages or not set(stages) <= set(STAGES):
        raise ValueError(
            f"The stages must be a list of some of {STAGES}, not {stages!r}."
        )
    require_path(spark, raw_dir, "The raw folder")
    workspace = Workspace(spark, out_dir, force)
    for stage in sorted(stages, key=STAGES.index):
        if stage == "item_domain":
            _store_catalog(workspace, f"{raw_dir}/catalog", numbered, base_catalog)
        elif stage == "labels":
            _store_labels(workspace)
        else:
            _store_events(
                workspace,
                f"{raw_dir}/{stage}",
                stage,
                numbered,
                workspace.load("item_domain"),
                after=["item_domain"],
            )
    return union_all(_stage_counts(workspace, stage) for stage in stages)


def import_word_vectors(spark: SparkSession, raw_dir: str, out_dir: str) -> DataFrame:
    """Validate and ingest word2vec text files from a directory with a file or subdirectory named after each language."""
    names = [
        name for name in list_dir(spark, raw_dir) if not name.startswith(("_", "."))
    ]
    if not names:
        raise FileNotFoundError(f"There are no word vectors in {raw_dir}.")

    def read_vectors(name: str) -> DataFrame:
        return read_word_vectors(spark, f"{raw_dir}/{name}", lang=name.split(".")[0])

    vectors_df = store(
        union_all(run_concurrently(spark, read_vectors, names)),
        f"{out_dir}/word_vectors",
        ["lang"],
    )
    return vectors_df.withColumn("vector_length", l2_norm("vector"))
