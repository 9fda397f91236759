"""Jobs that prepare input data for the matrix factorization model."""

from pyspark.sql import DataFrame, SparkSession

from nextbuy.operators import interactions
from nextbuy.operators.events import order_events, union_datasets, union_with_offset
from nextbuy.operators.interactions import BUY_WEIGHT, DECAY
from nextbuy.operators.joins import lookup_join
from nextbuy.operators.recommendations import decode_items
from nextbuy.scratch import spool, stage
from nextbuy.sources.models import store_id_maps
from nextbuy.sources.outputs import load, resolve_output_dir, read_table, store
from nextbuy.sources.tables import Tables


def interaction_rows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    buy_weight: float = BUY_WEIGHT,
) -> DataFrame:
    """Write each session's view counts, raw searches and weighted purchase, in that order."""
    tables = Tables(spark, data_dir)
    combined_df, _ = union_with_offset(tables.train, tables.test)
    interactions_df = interactions.interaction_rows(
        combined_df, buy_weight, with_search=True
    )
    return store(
        order_events(interactions_df, "kind").drop("pos"),
        f"{resolve_output_dir(spark, out_dir)}/interaction_rows",
    )


def interaction_matrix(
    spark: SparkSession, data_dir: str, buy_weight: float = BUY_WEIGHT
) -> DataFrame:
    """Build the session-item interaction matrix for the training data, with raw and session-normalized weights."""
    matrix_df = interactions.build_interaction_matrix(
        Tables(spark, data_dir).train, buy_weight
    )
    return interactions.normalize_weights(stage(matrix_df), "normalized_weight")


def decayed_view_weights(
    spark: SparkSession, data_dir: str, decay: float = DECAY
) -> DataFrame:
    """Weight each training session's viewed items with daily and hourly exponential time decay."""
    return interactions.decayed_view_weights(Tables(spark, data_dir).train, decay)


def encode_interactions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    buy_weight: float = 100,
) -> DataFrame:
    """Encode all session and item ids as contiguous 32-bit indices for sparse-matrix tools, and write both id maps."""
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_dir(spark, out_dir)
    combined_df, _ = union_with_offset(tables.train, tables.test)
    matrix_df = spool(interactions.build_interaction_matrix(combined_df, buy_weight))
    session_map_df, item_map_df = store_id_maps(matrix_df, output_dir)
    encoded_df = lookup_join(
        lookup_join(matrix_df, session_map_df, "seq"), item_map_df, "item_id"
    )
    return encoded_df.select("seq", "item_id", "seq_code", "item_code", "weight")


def decode_coded_lists(
    spark: SparkSession, lists_path: str, maps_dir: str
) -> DataFrame:
    """Decode an external model's recommendation lists into ranked rows with the original ids, using the id maps.

    Each input row has a ``recommender``, a ``seq_code`` and arrays of ``item_codes`` and ``scores``. ``maps_dir`` is
    the directory containing the id maps, such as the ``out_dir`` of ``encode_interactions``.
    """
    encoded_df = read_table(spark, lists_path, "The table of coded lists")
    with_session_ids_df = lookup_join(
        encoded_df, load(spark, f"{maps_dir}/session_map"), "seq_code"
    )
    ranked_df = decode_items(with_session_ids_df, load(spark, f"{maps_dir}/item_map"))
    return ranked_df.select(
        "recommender", "seq", "rank", "seq_code", "item_code", "item_id", "score"
    )


def dataset_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, sessions, items and interaction matrix entries per dataset and language."""
    tables = Tables(spark, data_dir)
    return interactions.dataset_shape(
        union_datasets(tables.train, tables.test), tables.catalog
    )
