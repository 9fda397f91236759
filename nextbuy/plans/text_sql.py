"""DuckDB SQL reference queries for the jobs in ``text``, assuming 50-dimensional word vectors."""

from nextbuy.plans.catalog_sql import CATALOG_UPSERT
from nextbuy.plans.common_sql import BOTH_DATASETS, ITEM_LANGUAGE, languages, purchases

_TOKENS = r"regexp_extract_all(text, '[\p{L}\p{N}]+(?:[.,][0-9]+)*')"
_VOCABULARY = "if(lang = 'pt', 'pt', 'es')"


def _elementwise_agg_sql(agg_func: str) -> str:
    return (
        "["
        + ", ".join(
            f"coalesce({agg_func}(vector[{i}]::DOUBLE), 0)" for i in range(1, 51)
        )
        + "]"
    )


def _token_rows_sql(texts: str) -> str:
    return f"""(
    SELECT t.lang, text, place, t.word, vector FROM (
        SELECT lang, text, {_VOCABULARY} AS vocabulary, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM (SELECT DISTINCT lang, text, {_TOKENS} || [NULL] AS words FROM {texts})
    ) t LEFT JOIN word_vectors w ON w.lang = vocabulary AND w.word = t.word)"""


def embedded(texts: str) -> str:
    """Return SQL that adds ``known_tokens`` and a unit ``vector`` to rows with ``lang`` and lowercased ``text``."""
    return f"""(
    WITH texts AS MATERIALIZED {texts}
    SELECT texts.*, known_tokens, [if(length = 0, 0, x / length) FOR x IN total] AS vector
    FROM texts JOIN (
        SELECT *, sqrt(list_dot_product(total, total)) AS length FROM (
            SELECT lang, text, count(vector)::INT AS known_tokens, {_elementwise_agg_sql("sum")} AS total
            FROM {_token_rows_sql("texts")} GROUP BY lang, text)
    ) USING (lang, text))"""


def titles_sql(catalog: str = "item_catalog") -> str:
    """Return SQL for each item's ``lang`` and lowercased title."""
    return f"(SELECT item_id, domain_id, {ITEM_LANGUAGE} AS lang, lower(coalesce(title, '')) AS text FROM {catalog})"


def searches(events: str, keys: str = "seq") -> str:
    """Return SQL for each lowercased search query, with its session's ``lang``."""
    return f"""(
    SELECT {keys}, pos, lang, lower(coalesce(search_text, '')) AS text
    FROM {events} JOIN {languages(events, keys)} USING ({keys}) WHERE event_type = 'search')"""


def session_vectors_sql(events: str) -> str:
    """Return SQL for the mean of each session's search query vectors."""
    return f"""(
    SELECT seq, lang, count(*) AS searches, {_elementwise_agg_sql("avg")} AS session_vector
    FROM {embedded(searches(events))} GROUP BY seq, lang)"""


WORD_OCCURRENCES = f"""
SELECT lang, word, count(*) AS occurrences FROM (
    SELECT {_VOCABULARY} AS lang, unnest({_TOKENS}) AS word
    FROM (SELECT lang, text FROM {titles_sql()} UNION ALL SELECT lang, text FROM {searches(BOTH_DATASETS, "dataset, seq")})
) GROUP BY ALL HAVING occurrences >= 5
"""

EMBED_CATALOG_TITLES = f"SELECT item_id, lang, known_tokens, vector::FLOAT[] AS title_vector FROM {embedded(titles_sql())}"

REFRESH_TITLE_VECTORS = f"""
SELECT item_id, new.lang,
       CASE WHEN old.lang IS NULL THEN 'added' WHEN old.lang = new.lang AND old.text = new.text THEN 'kept'
            ELSE 'recomputed' END AS action,
       vector::FLOAT[] AS title_vector
FROM {embedded(titles_sql(f"({CATALOG_UPSERT})"))} new LEFT JOIN {titles_sql()} old USING (item_id)
"""

EMBED_SEARCH_QUERIES = f"""
SELECT dataset, seq, pos, lang, text AS query_text, vector::FLOAT[] AS query_vector
FROM {embedded(searches(BOTH_DATASETS, "dataset, seq"))}
"""

SESSION_QUERY_VECTORS = f"SELECT * FROM {session_vectors_sql('train_events')}"

_SEARCHES_WITH_PURCHASE = f"""(
    SELECT seq, pos, p.item_bought, {ITEM_LANGUAGE} AS lang, lower(coalesce(search_text, '')) AS text
    FROM train_events JOIN {purchases()} p USING (seq) JOIN item_catalog c ON c.item_id = p.item_bought
    WHERE event_type = 'search')"""

QUERY_TITLE_SIMILARITY = f"""
SELECT seq, pos, item_bought, list_dot_product(search.vector, title.vector) AS similarity
FROM {embedded(_SEARCHES_WITH_PURCHASE)} search JOIN {embedded(titles_sql())} title ON item_id = item_bought
"""

OOV_TOKENS = f"""
WITH searches AS MATERIALIZED {searches("train_events")}
SELECT seq, pos, lang, text AS query_text, n_tokens, coalesce(unknown, []) AS unknown_tokens
FROM searches JOIN (
    SELECT lang, text, count(word)::INT AS n_tokens,
           list(word ORDER BY place) FILTER (word IS NOT NULL AND vector IS NULL) AS unknown
    FROM {_token_rows_sql("searches")} GROUP BY lang, text
) USING (lang, text)
"""

SESSION_LANGUAGE_FROM_SEARCHES = f"""
WITH typed AS (SELECT dataset, seq, unnest({_TOKENS}) AS word FROM {searches(BOTH_DATASETS, "dataset, seq")}),
known AS (SELECT word, bool_or(lang = 'pt') AS pt, bool_or(lang = 'es') AS es FROM word_vectors GROUP BY word)
SELECT *, CASE sign(pt_tokens - es_tokens) WHEN 1 THEN 'pt' WHEN -1 THEN 'es' END AS search_lang,
       coalesce(lang_seq, search_lang, 'pt') AS lang
FROM (
    SELECT dataset, seq, lang_seq,
           count(*) FILTER (pt AND NOT es) AS pt_tokens, count(*) FILTER (es AND NOT pt) AS es_tokens
    FROM {languages(BOTH_DATASETS, "dataset, seq")} LEFT JOIN typed USING (dataset, seq) LEFT JOIN known USING (word)
    GROUP BY ALL)
"""
