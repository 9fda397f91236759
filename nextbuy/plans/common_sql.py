"""Subqueries shared by the SQL reference queries. They favour readability over performance."""

VIEW = "event_type = 'view' AND item_id IS NOT NULL"

BOTH_DATASETS = """(
    SELECT 'train' AS dataset, * FROM train_events
    UNION ALL BY NAME SELECT 'test' AS dataset, * FROM test_events)"""

TEST_OFFSET = "(SELECT coalesce(max(seq) + 1, 0) FROM train_events)"

COMBINED_EVENTS = f"""(
    SELECT * FROM train_events
    UNION ALL BY NAME SELECT * REPLACE (seq + {TEST_OFFSET} AS seq) FROM test_events)"""

ITEM_LANGUAGE = "CASE category_id[1:3] WHEN 'MLB' THEN 'pt' WHEN 'MLM' THEN 'es' ELSE category_id[1:3] END"

ACCEPTED_SESSIONS = """
SELECT dataset, line_no AS seq, json_extract(line, '$.user_history[*]') AS history,
       if(dataset = 'train', try_cast(line ->> 'item_bought' AS BIGINT), NULL) AS item_bought
FROM (SELECT *, try_cast(raw_line AS JSON) AS line FROM session_lines)
WHERE json_type(line, '$.user_history') = 'ARRAY'
  AND len([entry FOR entry IN history IF json_type(entry) IS DISTINCT FROM 'OBJECT']) = 0
  AND (dataset = 'test' OR json_type(line, '$.item_bought') IN ('BIGINT', 'UBIGINT') AND item_bought IS NOT NULL)
"""


def purchases(events: str = "train_events", keys: str = "seq") -> str:
    """Return a subquery for each session's last non-null ``item_bought``."""
    return f"""(
    SELECT {keys}, item_bought FROM {events} WHERE item_bought IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY pos DESC) = 1)"""


def languages(events: str, keys: str = "seq", catalog: str = "item_catalog") -> str:
    """Return a subquery for each session's ``lang_seq``, ``lang`` and ``votes``."""
    return f"""(
    SELECT {keys}, lang_seq, coalesce(lang_seq, 'pt') AS lang, coalesce(votes, 0) AS votes
    FROM (SELECT DISTINCT {keys} FROM {events})
    LEFT JOIN (
        SELECT {keys}, {ITEM_LANGUAGE} AS lang_seq, count(*) AS votes
        FROM {events} JOIN {catalog} USING (item_id) WHERE event_type = 'view' GROUP BY {keys}, lang_seq
        QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY votes DESC, lang_seq) = 1
    ) USING ({keys}))"""


def session_activity_sql(events: str) -> str:
    """Return a subquery that counts each session's ``views`` and ``searches``."""
    return f"""(
    SELECT seq, count(*) FILTER ({VIEW}) AS views, count(*) FILTER (event_type = 'search') AS searches
    FROM {events} GROUP BY seq)"""


def top_ten_sql(query: str, order_by: str, partition_by: str = "") -> str:
    """Return a subquery for the top ten rows of ``query``, overall or per partition, with their ``rank``."""
    partition_clause = f"PARTITION BY {partition_by}" if partition_by else ""
    return f"""(
    SELECT *, (row_number() OVER ({partition_clause} ORDER BY {order_by}))::INT AS rank FROM ({query}) QUALIFY rank <= 10)"""


def graded_relevance_sql(recs: str) -> str:
    """Return a subquery that adds the session's purchase, both items' domains and ``relevance`` to ranked items."""
    return f"""(
    SELECT recs.*, listed.domain_id, item_bought, bought.domain_id AS bought_domain_id,
           if(recs.item_id = item_bought, 12, 0) + if(listed.domain_id = bought.domain_id, 1, 0) AS relevance
    FROM {recs} recs LEFT JOIN {purchases()} USING (seq)
    LEFT JOIN item_catalog listed ON listed.item_id = recs.item_id
    LEFT JOIN item_catalog bought ON bought.item_id = item_bought)"""


def ndcg_sql(recs: str, keys: str) -> str:
    """Return a subquery for each recommendation list's ``item_ids``, ``item_bought``, ``grades`` by rank and ``ndcg``."""
    return f"""(
    SELECT {keys}, list(item_id ORDER BY rank) AS item_ids, any_value(item_bought) AS item_bought,
           map(list(rank ORDER BY rank), list(relevance ORDER BY rank)) AS grades,
           if(sum(relevance) = 0, 0, sum(relevance / log2(rank + 1)) / sum(relevance / log2(ideal + 1))) AS ndcg
    FROM (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY relevance DESC) AS ideal FROM {graded_relevance_sql(recs)})
    GROUP BY {keys})"""
