"""Embed titles, search queries and sessions by joining their tokens to a word vector table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    octet_length,
    posexplode_outer,
    sort_array,
    struct,
    when,
    xxhash64,
)

from nextbuy.functions.events import is_search, repeats, session_keys
from nextbuy.functions.text import digest, normalize_text, tokens, vocabulary_language
from nextbuy.functions.vectors import (
    cosine_similarity,
    divide,
    l2_normalize,
    vector_sum,
)
from nextbuy.operators.catalog import with_item_language
from nextbuy.operators.joins import lookup_join, join_on_session, map_distinct
from nextbuy.operators.sessions import purchase_labels, session_language
from nextbuy.scratch import spool, stage
from nextbuy.settings import get_broadcast_bytes, get_task_count

_BYTES_PER_ROW = 64


@dataclass(frozen=True)
class WordVectors:
    """A table of ``lang``, ``word`` and ``vector``, with its vector dimension, estimated byte size and content hash."""

    table: DataFrame
    width: int
    size: int
    fingerprint: str

    @classmethod
    def of(cls, table: DataFrame, default_dim: int = 50) -> "WordVectors":
        """Wrap a table and compute its metadata. An empty vocabulary yields zero vectors of length ``default_dim``."""
        row_bytes = _BYTES_PER_ROW + octet_length("word") + 4 * F.size("vector")
        content_hash = bit_xor(xxhash64("lang", "word", "vector"))
        dim, size_bytes, fingerprint = table.agg(
            F.max(F.size("vector")), F.sum(row_bytes), F.hex(content_hash)
        ).first()
        return cls(table, dim or default_dim, size_bytes or 0, fingerprint or "empty")

    @property
    def can_be_broadcast(self) -> bool:
        """Whether the estimated size is within the broadcast threshold."""
        return self.size <= get_broadcast_bytes(self.table.sparkSession)

    def narrowed(self, texts: DataFrame, text: str) -> "WordVectors":
        """Prune the vocabulary to the words used in ``texts`` if it is too large to broadcast."""
        if self.can_be_broadcast:
            return self
        used_words = texts.select(
            vocabulary_language(col("lang")).alias("lang"),
            explode(tokens(text)).alias("word"),
        )
        return self.of(
            spool(
                self.table.join(used_words.distinct(), ["lang", "word"], "left_semi")
            ),
            self.width,
        )


def _lookup_token_vectors(
    texts: DataFrame, keys: Sequence[str], text: str, words: WordVectors
) -> DataFrame:
    """Return one row per token with its position (``place``), ``word`` and ``vector`` (null if out of vocabulary).

    A text without tokens yields one row of nulls. Only the ``keys`` are duplicated per token, not the text. If the
    vocabulary can be broadcast, the texts are first repartitioned by ``keys`` so that a later aggregation on those
    keys does not shuffle vectors.
    """
    words = words.narrowed(texts, text)
    vocabulary = words.table.select(col("lang").alias("vocabulary"), "word", "vector")
    if words.can_be_broadcast:
        texts = texts.repartition(get_task_count(texts.sparkSession), *keys)
        vocabulary = broadcast(vocabulary)
    vocabulary_lang = vocabulary_language(col("lang")).alias("vocabulary")
    exploded = texts.select(
        *keys, vocabulary_lang, posexplode_outer(tokens(text)).alias("place", "word")
    )
    return lookup_join(exploded, vocabulary, ["vocabulary", "word"])


def embed_texts(
    texts: DataFrame,
    keys: Sequence[str],
    text: str,
    words: WordVectors,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Embed each text as the L2-normalized sum of the word vectors for its ``lang``.

    ``known_tokens`` counts the in-vocabulary tokens; a text with none gets a zero vector. Only the ``keys`` and
    ``keep`` input columns are retained, and together they must uniquely identify a text.
    """
    vector_sums = (
        _lookup_token_vectors(texts, [*keys, *keep], text, words)
        .groupBy(*keys, *keep)
        .agg(
            count("vector").cast("int").alias("known_tokens"),
            vector_sum("vector", words.width).alias("vector"),
        )
    )
    return vector_sums.withColumn("vector", l2_normalize("vector"))


def embed_titles(
    catalog: DataFrame, words: WordVectors, keep: Sequence[str] = ()
) -> DataFrame:
    """Embed each item's title in the item's ``lang``, retaining the catalog columns in ``keep``."""
    return embed_texts(
        with_item_language(catalog), ["item_id"], "title", words, ["lang", *keep]
    )


def _select_searches(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the search events of ``sessions``, with the session columns and the lowercased ``query_text``."""
    keys = session_keys(sessions)
    searches = events.filter(is_search()).drop(*set(sessions.columns) - set(keys))
    return join_on_session(searches, sessions, "inner").withColumn(
        "query_text", normalize_text("search_text")
    )


def _embed_distinct(searches: DataFrame, words: WordVectors) -> DataFrame:
    """Add each row's query ``vector``, embedding each distinct (``lang``, ``query_text``) pair only once."""

    def embed(texts: DataFrame) -> DataFrame:
        return embed_texts(texts, ["digest"], "query_text", words).drop("known_tokens")

    return map_distinct(searches, ["lang", "query_text"], embed)


def embed_queries(
    events: DataFrame, sessions: DataFrame, words: WordVectors
) -> DataFrame:
    """Return the search events of ``sessions``, with each ``query_text`` embedded in its session's ``lang``."""
    return _embed_distinct(_select_searches(events, sessions), words)


def average_query_vectors(query_vectors: DataFrame, dim: int) -> DataFrame:
    """Average each session's query vectors, including repeats and zero vectors. The mean is not normalized."""
    vector_sums = (
        query_vectors.withColumn("repeats", repeats(query_vectors))
        .groupBy(*session_keys(query_vectors), "lang")
        .agg(
            F.sum("repeats").alias("searches"),
            vector_sum("vector", dim, "repeats").alias("vector"),
        )
    )
    return vector_sums.withColumn("vector", divide("vector", col("searches")))


def embed_sessions(
    events: DataFrame, sessions: DataFrame, words: WordVectors
) -> DataFrame:
    """Compute ``average_query_vectors`` directly from events, pre-aggregating each session's repeated queries."""
    keys = session_keys(sessions)
    grouped_queries = events.filter(is_search()).groupBy(
        *keys, normalize_text("search_text").alias("query_text")
    )
    query_counts = grouped_queries.agg(
        F.min("pos").alias("pos"), F.sum(repeats(events)).alias("repeats")
    )
    queries_with_lang = stage(
        lookup_join(query_counts, sessions.select(*keys, "lang"), keys, "inner")
    )
    return average_query_vectors(_embed_distinct(queries_with_lang, words), words.width)


def infer_session_language(
    events: DataFrame, catalog: DataFrame, words: WordVectors
) -> DataFrame:
    """Infer each session's ``lang`` from its views, falling back to its searches if it viewed no known item.

    ``pt_tokens`` and ``es_tokens`` count the query tokens exclusive to each vocabulary. ``search_lang`` is the
    language with the higher count, or null on a tie.
    """
    keys = session_keys(events)
    count_cols = ["pt_tokens", "es_tokens"]
    grouped_words = words.table.filter(col("lang").isin("pt", "es")).groupBy("word")
    exclusive_words = grouped_words.agg(
        F.min("lang").alias("lang"), F.max("lang").alias("last")
    ).filter("lang = last")
    query_tokens = events.filter(is_search()).select(
        *keys, explode(tokens("search_text")).alias("word")
    )
    token_counts = (
        lookup_join(
            query_tokens,
            broadcast(exclusive_words) if words.can_be_broadcast else exclusive_words,
            "word",
            "inner",
        )
        .groupBy(*keys)
        .agg(*[count_if(col("lang") == name[:2]).alias(name) for name in count_cols])
    )
    sessions = (
        session_language(events, catalog)
        .join(token_counts, keys, "left")
        .fillna(0, count_cols)
    )
    search_lang = expr(
        "CASE WHEN pt_tokens > es_tokens THEN 'pt' WHEN es_tokens > pt_tokens THEN 'es' END"
    )
    lang = coalesce("lang_seq", search_lang, "lang")
    return sessions.select(
        *keys,
        "lang_seq",
        *count_cols,
        search_lang.alias("search_lang"),
        lang.alias("lang")
    )


def find_oov_tokens(
    events: DataFrame, sessions: DataFrame, words: WordVectors
) -> DataFrame:
    """Return the searches of ``sessions`` with ``n_tokens`` and out-of-vocabulary ``unknown_tokens`` in text order."""

    def collect_oov_tokens(texts: DataFrame) -> DataFrame:
        oov_token = when(
            col("word").isNotNull() & col("vector").isNull(), struct("place", "word")
        )
        return (
            _lookup_token_vectors(texts, ["digest"], "query_text", words)
            .groupBy("digest")
            .agg(
                count("word").cast("int").alias("n_tokens"),
                sort_array(collect_list(oov_token))["word"].alias("unknown_tokens"),
            )
        )

    return map_distinct(
        _select_searches(events, sessions), ["lang", "query_text"], collect_oov_tokens
    )


def query_title_similarity(
    events: DataFrame, catalog: DataFrame, words: WordVectors
) -> DataFrame:
    """Compute the cosine similarity between each query and the title of the item purchased in its session.

    Both texts are embedded in the item's language. Purchases of items missing from the catalog are excluded.
    """
    item_languages = with_item_language(catalog).select(
        col("item_id").alias("item_bought"), "lang"
    )
    purchases = stage(
        lookup_join(purchase_labels(events), item_languages, "item_bought", "inner")
    )
    purchased_items = catalog.join(
        purchases.select(col("item_bought").alias("item_id")).distinct(),
        "item_id",
        "left_semi",
    )
    title_vectors = embed_titles(purchased_items, words).selectExpr(
        "item_id AS item_bought", "vector AS title_vector"
    )

    def compute_similarity(texts: DataFrame) -> DataFrame:
        pairs = lookup_join(
            embed_texts(texts, ["digest"], "query_text", words, ["item_bought"]),
            title_vectors,
            "item_bought",
        )
        return pairs.select(
            "digest", cosine_similarity("vector", "title_vector").alias("similarity")
        )

    searches = map_distinct(
        _select_searches(events, purchases),
        ["item_bought", "lang", "query_text"],
        compute_similarity,
    )
    return searches.select("seq", "pos", "item_bought", "similarity")


def with_title_digest(catalog: DataFrame) -> DataFrame:
    """Add a digest of the lowercased title, used to detect stale stored vectors."""
    return catalog.withColumn("title_digest", digest(normalize_text("title")))


def refresh_title_vectors(
    stored_vectors: DataFrame, catalog: DataFrame, words: WordVectors
) -> DataFrame:
    """Incrementally refresh stored title vectors, embedding only new or changed items.

    ``catalog`` must be the full catalog, not just the latest updates. ``action`` is ``added`` for a new item,
    ``recomputed`` if its language or lowercased title changed or its stored digest is null, and ``kept`` otherwise.
    """
    existing = stored_vectors.selectExpr(
        "item_id", "struct(lang, title_digest) AS embedded", "known_tokens", "vector"
    )
    action = (
        when(col("embedded").isNull(), "added")
        .when(col("embedded") == struct("lang", "title_digest"), "kept")
        .otherwise("recomputed")
    )
    items = (
        with_title_digest(with_item_language(catalog))
        .join(existing, "item_id", "left")
        .withColumn("action", action)
    )
    new_vectors = embed_titles(
        items.filter(col("action") != "kept"), words, keep=["title_digest", "action"]
    )
    new_vectors = new_vectors.withColumn(
        "vector", col("vector").cast(stored_vectors.schema["vector"].dataType)
    )
    return (
        items.filter(col("action") == "kept")
        .select(*new_vectors.columns)
        .union(new_vectors)
    )
