"""Item catalog lookups, statistics and upserts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, struct, when

from nextbuy.functions.text import site_code, site_language
from nextbuy.operators.joins import lookup_join
from nextbuy.operators.ordering import latest_rows

ITEM_FIELDS = ("title", "domain_id", "category_id", "price", "item_condition")


def with_item_language(catalog: DataFrame, name: str = "lang") -> DataFrame:
    """Add each item's language, derived from the category because the domain can be null."""
    return catalog.withColumn(name, site_language("category_id"))


def get_item_domains(catalog: DataFrame, lang: str | None = None) -> DataFrame:
    """Select the catalog columns needed for scoring and language tagging, optionally filtered to one language."""
    domains = with_item_language(catalog.select("item_id", "domain_id", "category_id"))
    return domains if lang is None else domains.filter(col("lang") == lang)


def attach_item_fields(
    df: DataFrame, catalog: DataFrame, fields: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join the catalog ``fields``, which may include ``item_lang``, on ``item_id``."""
    return lookup_join(
        df,
        with_item_language(catalog, "item_lang").select("item_id", *fields),
        "item_id",
        how,
    )


def attach_domain(
    df: DataFrame,
    catalog: DataFrame,
    item_col: str = "item_id",
    name: str = "domain_id",
    how: str = "left",
) -> DataFrame:
    """Add the domain of the item in ``item_col``. An inner join drops rows whose item has no domain."""
    domains = (
        catalog.dropna(subset="domain_id")
        .select("item_id", "domain_id")
        .toDF(item_col, name)
    )
    return lookup_join(df, domains, item_col, how)


def count_items_per_site(catalog: DataFrame) -> DataFrame:
    """Count items per site, deriving the site from the domain. Items without a domain are excluded."""
    items_by_site = catalog.dropna(subset="domain_id").groupBy(
        site_code("domain_id").alias("site")
    )
    return items_by_site.agg(count("*").alias("n_items"))


def find_duplicate_titles(catalog: DataFrame) -> DataFrame:
    """Return the items whose title exactly matches another item's, with the title's count in ``copies``."""
    titles = catalog.select("item_id", "title").dropna(subset="title")
    duplicates = (
        titles.groupBy("title")
        .agg(count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    return lookup_join(titles, duplicates, "title", "inner")


def get_latest_items(catalog_lines: DataFrame) -> DataFrame:
    """Deduplicate parsed catalog lines by ``item_id``, taking all fields from each item's last valid line."""
    valid_lines = catalog_lines.filter(col("status") == "ok").select(
        "line_no", "item_id", *ITEM_FIELDS
    )
    return latest_rows(valid_lines, ["item_id"], "line_no").drop("line_no")


def upsert_items(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``existing`` by ``item_id``. Nulls overwrite existing values, and no items are deleted.

    ``outcome`` records whether each item was ``inserted``, ``updated`` or ``unchanged``.
    """
    old, new = col("old"), col("new")
    joined = existing.select("item_id", struct(*ITEM_FIELDS).alias("old")).join(
        updates.select("item_id", struct(*ITEM_FIELDS).alias("new")), "item_id", "full"
    )
    outcome = (
        when(old.isNull(), "inserted")
        .when(new.isNull() | (new == old), "unchanged")
        .otherwise("updated")
    )
    merged = joined.select(
        "item_id", coalesce(new, old).alias("item"), outcome.alias("outcome")
    )
    return merged.select("item_id", "item.*", "outcome")
