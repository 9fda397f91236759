"""DuckDB SQL reference queries for the jobs in ``baselines``."""

from nextbuy.plans.common_sql import VIEW, top_ten_sql, languages, purchases, ndcg_sql


def most_viewed_sql(events: str) -> str:
    """Return a subquery for each session's ten most viewed items."""
    view_counts = f"SELECT seq, item_id, count(*) AS views FROM {events} WHERE {VIEW} GROUP BY ALL"
    return top_ten_sql(view_counts, "views DESC, item_id", "seq")


def padded(events: str, padding_rank: str) -> str:
    """Return ten ranks per session with views, padding ranks beyond ``length`` with the item at ``padding_rank``."""
    return f"""(
    SELECT places.seq, place::INT AS rank, item_id, views, place > length AS padded
    FROM (SELECT seq, count(*) AS length, unnest(range(1, 11)) AS place FROM {most_viewed_sql(events)} GROUP BY seq) places
    JOIN {most_viewed_sql(events)} best
    ON best.seq = places.seq AND best.rank = if(place > length, {padding_rank}, place))"""


def _baseline_sql(events: str, padding_rank: str) -> str:
    return f"""(
    WITH lists AS {padded(events, padding_rank)},
    places AS (
        SELECT seq, unnest(range(1, 11))::INT AS rank,
               (SELECT item_id FROM lists GROUP BY item_id ORDER BY count(*) DESC, item_id LIMIT 1) AS fallback_item
        FROM (SELECT DISTINCT seq FROM {events})
    )
    SELECT seq, rank, coalesce(item_id, fallback_item) AS item_id, fallback_item,
           CASE padded WHEN true THEN 'padded' WHEN false THEN 'viewed' ELSE 'fallback' END AS source
    FROM places LEFT JOIN lists USING (seq, rank))"""


TOP_VIEWED_ITEMS = (
    f"SELECT seq, rank, item_id, views FROM {most_viewed_sql('test_events')}"
)

SLOT_COVERAGE = """
WITH sessions AS (SELECT count(DISTINCT item_id) FILTER (event_type = 'view') AS items FROM test_events GROUP BY seq)
SELECT *, avg(empty_share) OVER () AS overall_empty_share FROM (
    SELECT rank, (SELECT count(*) FROM sessions WHERE items < rank) AS empty_sessions,
           (SELECT avg((items < rank)::INT) FROM sessions) AS empty_share
    FROM (SELECT unnest(range(1, 11))::INT AS rank)
)
"""

BASELINE_REPEAT_LAST_SUBMISSION = (
    f"SELECT seq, rank, item_id, source FROM {_baseline_sql('test_events', 'length')}"
)

BASELINE_REPEAT_FIRST_SUBMISSION = (
    f"SELECT seq, rank, item_id, source FROM {_baseline_sql('test_events', '1')}"
)

_BOTH_BASELINES = f"""(
    SELECT 'repeat_last' AS baseline, * FROM {_baseline_sql("train_events", "length")}
    UNION ALL SELECT 'repeat_first', * FROM {_baseline_sql("train_events", "1")})"""

BASELINE_NDCG_COMPARISON = f"""
SELECT baseline, fallback_item, count(*) AS sessions, avg(ndcg) AS mean_ndcg, avg((ndcg > 0)::INT) AS ndcg_gt_0
FROM {ndcg_sql(_BOTH_BASELINES, "baseline, fallback_item, seq")} GROUP BY ALL
"""

_PURCHASES_BY_LANGUAGE = f"""
    SELECT coalesce(s.lang, 'both') AS lang, item_bought AS item_id, count(*) AS purchases
    FROM {purchases()} JOIN {languages("train_events")} s USING (seq) GROUP BY item_bought, ROLLUP (s.lang)"""

TOP_SELLERS = f"""
SELECT lang, rank, item_id, purchases FROM {top_ten_sql(_PURCHASES_BY_LANGUAGE, "purchases DESC, item_id", "lang")}
"""

_PURCHASES_BY_VIEWED_DOMAIN = f"""
    SELECT domain_id, p.item_bought AS item_id, count(DISTINCT seq) AS sessions
    FROM train_events JOIN item_catalog USING (item_id) JOIN {purchases()} p USING (seq)
    WHERE event_type = 'view' AND domain_id IS NOT NULL GROUP BY ALL"""

TARGETS_BY_VIEWED_DOMAIN = f"""
SELECT domain_id, rank, item_id, sessions FROM {top_ten_sql(_PURCHASES_BY_VIEWED_DOMAIN, "sessions DESC, item_id", "domain_id")}
"""

DOMAIN_TARGET_RECOMMENDATIONS = f"""
SELECT seq, rank, domain_id, item_id, sessions AS votes
FROM (
    SELECT seq, domain_id FROM test_events JOIN item_catalog USING (item_id)
    WHERE event_type = 'view' AND domain_id IS NOT NULL GROUP BY seq, domain_id
    QUALIFY row_number() OVER (PARTITION BY seq ORDER BY count(*) DESC, domain_id) = 1
) JOIN ({TARGETS_BY_VIEWED_DOMAIN}) USING (domain_id)
"""
