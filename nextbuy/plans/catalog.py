"""Jobs that operate only on the item catalog."""

from pyspark.sql import DataFrame, SparkSession

from nextbuy.operators import catalog
from nextbuy.scratch import stage
from nextbuy.sources.outputs import materialize, resolve_output_dir, store
from nextbuy.sources.raw import parse_catalog, rejected_lines
from nextbuy.sources.tables import Tables


def items_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count catalog items per site."""
    return catalog.count_items_per_site(Tables(spark, data_dir).catalog)


def duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the items that share their exact title with another item."""
    return catalog.find_duplicate_titles(Tables(spark, data_dir).catalog)


def item_domains(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each item's domain and category, partitioned by language, for scoring and language tagging."""
    domains_df = catalog.get_item_domains(Tables(spark, data_dir).catalog)
    return store(
        domains_df, f"{resolve_output_dir(spark, out_dir)}/item_domain", ["lang"]
    )


def catalog_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert a batch of raw catalog lines into the stored catalog and quarantine invalid lines.

    The stored catalog is initialized from the one in ``data_dir``. ``outcome`` records whether this batch inserted
    an item, updated it or left it unchanged.
    """
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_dir(spark, out_dir)
    existing_df = materialize(spark, lambda: tables.catalog, f"{output_dir}/catalog")
    batch_df = stage(parse_catalog(tables.read("catalog_lines")))
    store(rejected_lines(batch_df), f"{output_dir}/catalog_quarantine")
    return store(
        catalog.upsert_items(existing_df, catalog.get_latest_items(batch_df)),
        f"{output_dir}/catalog",
    )
