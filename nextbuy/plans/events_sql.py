"""DuckDB SQL reference queries for the jobs in ``events``."""

from nextbuy.plans.common_sql import (
    ACCEPTED_SESSIONS,
    BOTH_DATASETS,
    COMBINED_EVENTS,
    ITEM_LANGUAGE,
    TEST_OFFSET,
    session_activity_sql,
    languages,
    purchases,
)


def gaps(events: str, keys: str = "seq") -> str:
    """Return a subquery that adds ``gap_seconds`` and ``time_diff`` to the events."""
    return f"""(
    SELECT *, (gap_seconds % 86400 + 86400) % 86400 AS time_diff FROM (
        SELECT * EXCLUDE (second), second - lag(second) OVER (PARTITION BY {keys} ORDER BY pos) AS gap_seconds
        FROM (SELECT *, floor(epoch(event_timestamp))::BIGINT AS second FROM {events})))"""


PURCHASE_LABELS = f"""
SELECT seq, item_bought, domain_id FROM {purchases()} LEFT JOIN item_catalog ON item_id = item_bought
"""

SESSION_LANGUAGE = f"SELECT * FROM {languages(BOTH_DATASETS, 'dataset, seq')}"

EVENTS_BY_LANGUAGE = f"""
SELECT dataset, seq, pos, coalesce(event_type, 'buy') AS event_type, item_id, search_text, votes = 0 AS defaulted
FROM {BOTH_DATASETS} JOIN ({SESSION_LANGUAGE}) USING (dataset, seq) WHERE lang = 'pt'
"""

LABEL_EVENTS = f"""
SELECT seq, pos, coalesce(e.event_type, 'buy') AS event_type, p.item_bought,
       bought.domain_id AS bought_domain_id, viewed.domain_id AS nav_domain_id,
       coalesce(e.event_type = 'view' AND e.item_id = p.item_bought, false) AS in_nav,
       coalesce(bought.domain_id = viewed.domain_id, false) AS in_nav_domain
FROM train_events e LEFT JOIN {purchases()} p USING (seq)
LEFT JOIN item_catalog bought ON bought.item_id = p.item_bought
LEFT JOIN item_catalog viewed ON viewed.item_id = if(e.event_type = 'view', e.item_id, NULL)
"""

ENRICH_EVENTS = f"""
SELECT seq, pos, event_type, item_id, price, item_condition, domain_id, {ITEM_LANGUAGE} AS item_lang
FROM (
    SELECT seq, pos, coalesce(event_type, 'buy') AS event_type, coalesce(item_id, item_bought) AS item_id
    FROM train_events
) LEFT JOIN item_catalog USING (item_id)
WHERE event_type <> 'search'
"""

EVENT_GAPS = f"SELECT seq, pos, gap_seconds, time_diff FROM {gaps('train_events')}"

TIME_ZONE_USAGE = f"""
SELECT dataset, utc_offset, count(*) AS events, count(DISTINCT seq) AS sessions,
       count(DISTINCT seq) FILTER (zones > 1) AS mixed_sessions
FROM (
    SELECT *, count(DISTINCT utc_offset) OVER (PARTITION BY dataset, seq) AS zones
    FROM (SELECT dataset, seq, right(unnest(history) ->> 'event_timestamp', 5) AS utc_offset FROM ({ACCEPTED_SESSIONS}))
    WHERE regexp_full_match(utc_offset, '[+-][0-9]{{4}}')
) GROUP BY ALL
"""

SEARCHES_BY_COUNTRY = f"""
SELECT seq, pos, coalesce(e.event_type, 'buy') AS event_type,
       if(e.event_type = 'search', lower(coalesce(search_text, '')), '') AS query_text,
       p.item_bought, c.domain_id[1:3] AS country
FROM train_events e LEFT JOIN {purchases()} p USING (seq) LEFT JOIN item_catalog c ON c.item_id = p.item_bought
WHERE e.event_type IS DISTINCT FROM 'view'
"""

EVENTS_BY_HISTORY_LENGTH = """
SELECT seq, pos, event_type, item_id, search_text, event_timestamp, item_bought,
       count(*) OVER (PARTITION BY seq) AS history_length
FROM train_events
"""

LOW_ACTIVITY_SESSIONS = f"SELECT *, views = 0 AS no_views FROM {session_activity_sql('test_events')} WHERE views < 4"

HIGH_RISK_SESSIONS = """
SELECT seq, ndcg_zero_pred, quantile_cont(ndcg_zero_pred, 0.9) OVER () AS threshold
FROM session_risk QUALIFY ndcg_zero_pred > threshold + 1e-12
"""

COMBINE_TRAIN_TEST = f"""
SELECT seq, pos, coalesce(event_type, 'buy') AS event_type, item_id, search_text, event_timestamp, item_bought,
       {TEST_OFFSET} AS test_offset
FROM {COMBINED_EVENTS}
"""
