"""Count-based baseline recommenders: most viewed items, best sellers and top purchases by viewed domain."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from nextbuy.functions.events import is_view, repeats, viewed_item
from nextbuy.functions.lists import pad_with_first, pad_with_last
from nextbuy.operators.interactions import count_views
from nextbuy.operators.joins import lookup_join
from nextbuy.operators.navigation import viewed_domains
from nextbuy.operators.ordering import top_k
from nextbuy.scratch import stage
from nextbuy.settings import ALL_LANGUAGES, LIST_LENGTH

PaddingStrategy = Callable[[Column, int], Column]

PADDING_STRATEGIES: dict[str, PaddingStrategy] = {
    "repeat_last": pad_with_last,
    "repeat_first": pad_with_first,
}


def get_top_viewed_items(events: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Return each session's ``k`` most viewed items, breaking ties by ascending item id."""
    top_items = top_k(count_views(events), ["seq"], [desc("views"), "item_id"], k)
    return top_items.select("seq", "rank", "item_id", "views")


def collect_top_viewed_items(events: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Collect each session's ``k`` most viewed items into a ``viewed`` array, empty if the session has no views."""
    # Treat non-view events as a null item with zero views, so sessions without views are retained in a single pass.
    views = F.sum(when(is_view(), repeats(events)).otherwise(0)).alias("views")
    view_counts = events.groupBy("seq", viewed_item().alias("item_id")).agg(views)
    entry = when(col("item_id").isNotNull(), struct("rank", "item_id", "views"))
    top_items = top_k(view_counts, ["seq"], [desc("views"), "item_id"], k)
    return top_items.groupBy("seq").agg(sort_array(collect_list(entry)).alias("viewed"))


def pad_and_explode_lists(
    viewed_lists: DataFrame, pad_fn: PaddingStrategy, k: int = LIST_LENGTH
) -> DataFrame:
    """Pad each list from ``collect_top_viewed_items`` to length ``k`` and explode it into one row per rank.

    ``padded`` flags the rows added by padding, and is null if the row has no item.
    """
    exploded = viewed_lists.select(
        "seq", posexplode(pad_fn(col("viewed"), k)).alias("index", "entry")
    )
    return exploded.selectExpr(
        "seq",
        "index + 1 AS rank",
        "entry.item_id",
        "entry.views",
        "entry.rank <= index AS padded",
    )


def get_most_recommended_item(recs: DataFrame) -> int | None:
    """Return the most frequent item id, breaking ties by ascending id, or None if there are no non-null items."""
    item_counts = recs.dropna(subset="item_id").groupBy("item_id").count()
    top_row = item_counts.orderBy(desc("count"), "item_id").first()
    return top_row["item_id"] if top_row else None


def most_viewed_baseline(
    viewed_lists: DataFrame, pad_fn: PaddingStrategy, k: int = LIST_LENGTH
) -> tuple[DataFrame, int | None]:
    """Build recommendations by padding the output of ``collect_top_viewed_items``.

    Sessions without views fall back to the most frequent item after padding. Returns the recommendations, with the
    ``source`` of each row, and the fallback item. Scans ``viewed_lists`` twice.
    """
    recs = pad_and_explode_lists(viewed_lists, pad_fn, k)
    fallback_item = get_most_recommended_item(recs)
    source = (
        when(col("item_id").isNull(), "fallback")
        .when(col("padded"), "padded")
        .otherwise("viewed")
    )
    item_id = coalesce("item_id", lit(fallback_item).cast("long"))
    return (
        recs.select("seq", "rank", item_id.alias("item_id"), source.alias("source")),
        fallback_item,
    )


def baseline_repeat_last(events: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Recommend each session's most viewed items, padded to ``k`` by repeating the last item."""
    return most_viewed_baseline(
        stage(collect_top_viewed_items(events, k)), pad_with_last, k
    )[0]


def baseline_repeat_first(events: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Recommend each session's most viewed items, padded to ``k`` by repeating the first item."""
    return most_viewed_baseline(
        stage(collect_top_viewed_items(events, k)), pad_with_first, k
    )[0]


def count_purchases(labels: DataFrame, *group_cols: str) -> DataFrame:
    """Count ``purchases`` per item, optionally within ``group_cols``."""
    return labels.groupBy(*group_cols, col("item_bought").alias("item_id")).agg(
        count("*").alias("purchases")
    )


def rank_by_purchases(
    purchase_counts: DataFrame, *group_cols: str, k: int = LIST_LENGTH
) -> DataFrame:
    """Return the top ``k`` items per group by ``purchases``, breaking ties by ascending item id."""
    return top_k(purchase_counts, group_cols, [desc("purchases"), "item_id"], k)


def top_sellers(labels: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Return the ``k`` most purchased items."""
    return rank_by_purchases(count_purchases(labels), k=k).select(
        "rank", "item_id", "purchases"
    )


def top_sellers_by_language(labels: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Return the ``k`` best sellers per session ``lang``, plus the overall best sellers under ``both``."""
    exploded = labels.withColumn("lang", explode(array("lang", lit(ALL_LANGUAGES))))
    return rank_by_purchases(count_purchases(exploded, "lang"), "lang", k=k).select(
        "lang", "rank", "item_id", "purchases"
    )


def recommend_domain_targets(
    events: DataFrame, catalog: DataFrame, targets: DataFrame
) -> DataFrame:
    """Recommend the ``targets_by_viewed_domain`` items for each session's most viewed domain."""
    top_domains = top_k(
        viewed_domains(events, catalog), ["seq"], [desc("views"), "domain_id"], 1
    )
    recs = lookup_join(
        top_domains.select("seq", "domain_id"), targets, "domain_id", "inner"
    )
    return recs.select(
        "seq", "rank", "domain_id", "item_id", col("sessions").alias("votes")
    )
