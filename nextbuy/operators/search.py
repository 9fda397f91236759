"""The search recommender, which ranks items by the similarity of their titles to a session's searches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, lit, xxhash64

from nextbuy.functions.vectors import is_nonzero
from nextbuy.operators.catalog import with_item_language
from nextbuy.operators.cells import CellIndex, build_item_index
from nextbuy.operators.embedding import WordVectors, embed_sessions, embed_titles
from nextbuy.operators.joins import lookup_join, join_on_session
from nextbuy.operators.navigation import viewed_domains
from nextbuy.operators.nearest import VectorIndex, merge_matches, topk_inner_product
from nextbuy.operators.sessions import (
    filter_language,
    low_activity_sessions,
    session_language,
)
from nextbuy.scratch import stage
from nextbuy.session import run_concurrently
from nextbuy.settings import ALL_LANGUAGES, LIST_LENGTH

# Scores that are equal to this many decimals are ties, broken by the smaller item id.
SCORE_DECIMALS = 6


def build_session_queries(
    events: DataFrame,
    catalog: DataFrame,
    word_vectors: WordVectors,
    max_views: int | None = None,
    lang: str = ALL_LANGUAGES,
    languages: DataFrame | None = None,
) -> DataFrame:
    """Return each session's ``lang`` and search ``vector``, optionally filtered by language and ``max_views``.

    The view filter runs first, so only the selected sessions are joined to the catalog and word vectors. Sessions
    whose searches are entirely out of vocabulary are dropped, since every item would tie. ``languages`` is an
    optional precomputed ``session_language`` result for ``events``.
    """
    if max_views is not None:
        low_activity = low_activity_sessions(events, max_views).select("seq")
        events = stage(
            join_on_session(events.drop("event_timestamp"), low_activity, "left_semi")
        )
    sessions = filter_language(
        session_language(events, catalog) if languages is None else languages, lang
    )
    return (
        embed_sessions(events, sessions, word_vectors)
        .filter(is_nonzero("vector"))
        .select("seq", "lang", "vector")
    )


def deduplicate_queries(session_queries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each session's ``query`` hash (of language and vector), and the distinct queries with it as ``seq``."""
    digest = concat_ws(
        ":", *[F.hex(xxhash64(lit(seed), "lang", "vector")) for seed in (1, 2)]
    )
    hashed = stage(session_queries.withColumn("query", digest))
    return (
        hashed.select("seq", "query"),
        hashed.selectExpr("query AS seq", "lang", "vector").distinct(),
    )


def match_session_queries(
    title_index: VectorIndex | CellIndex, session_queries: DataFrame
) -> DataFrame:
    """Return each session's top items. Identical queries are deduplicated so that each is scored only once."""
    query_map, queries = deduplicate_queries(session_queries)
    recs = lookup_join(
        query_map,
        title_index.search(queries).withColumnRenamed("seq", "query"),
        "query",
        "inner",
    )
    return recs.select("seq", "rank", "lang", "item_id", "score")


def build_title_index(
    titles: DataFrame, k: int = LIST_LENGTH, recall: float | None = None
) -> VectorIndex | CellIndex:
    """Build an index over title vectors. See ``build_item_index``."""
    return build_item_index(titles, k, SCORE_DECIMALS, recall)


def build_catalog_index(
    catalog: DataFrame,
    word_vectors: WordVectors,
    k: int = LIST_LENGTH,
    recall: float | None = None,
    lang: str = ALL_LANGUAGES,
) -> VectorIndex | CellIndex:
    """Embed and index the catalog titles of one language, or of all. See ``build_title_index``."""
    return build_title_index(
        stage(
            embed_titles(
                filter_language(with_item_language(catalog), lang), word_vectors
            )
        ),
        k,
        recall,
    )


def recommend_by_search(
    events: DataFrame,
    catalog: DataFrame,
    word_vectors: WordVectors,
    max_views: int | None = None,
    k: int = LIST_LENGTH,
    recall: float | None = None,
    lang: str = ALL_LANGUAGES,
    languages: DataFrame | None = None,
    title_index: VectorIndex | CellIndex | None = None,
) -> DataFrame:
    """Return the top ``k`` same-language items for each session from ``build_session_queries``.

    The search is exact unless a target ``recall`` is given. ``title_index`` is an optional precomputed
    ``build_catalog_index`` result for the same arguments.
    """
    builders = [
        lambda: title_index
        or build_catalog_index(catalog, word_vectors, k, recall, lang),
        lambda: build_session_queries(
            events, catalog, word_vectors, max_views, lang, languages
        ),
    ]
    return match_session_queries(
        *run_concurrently(events.sparkSession, lambda build: build(), builders)
    )


def recommend_within_viewed_domains(
    events: DataFrame,
    catalog: DataFrame,
    word_vectors: WordVectors,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Like ``recommend_by_search``, but restricted to items in the domains that the session viewed."""
    domains = viewed_domains(events, catalog).drop("views")
    queries = lookup_join(
        domains, build_session_queries(events, catalog, word_vectors), "seq", "inner"
    )
    titles = stage(
        embed_titles(
            catalog.dropna(subset="domain_id"), word_vectors, keep=["domain_id"]
        )
    )
    per_domain = topk_inner_product(
        queries, titles, ["lang", "domain_id"], k, SCORE_DECIMALS
    )
    return merge_matches(per_domain, ["seq"], k, SCORE_DECIMALS).select(
        "seq", "rank", "item_id", "domain_id", "score"
    )
