"""DuckDB SQL that computes the expected final results of the streaming jobs over the full event feed."""

from nextbuy.plans.baselines_sql import padded
from nextbuy.plans.common_sql import (
    session_activity_sql,
    top_ten_sql,
    languages,
    purchases,
)
from nextbuy.plans.events_sql import gaps
from nextbuy.plans.ingest_sql import ingested_events_sql
from nextbuy.plans.interactions_sql import interaction_weights_sql
from nextbuy.plans.search_sql import top_title_matches_sql

_DEDUPLICATED_FEED = "(SELECT DISTINCT * FROM event_feed)"

STREAM_EVENT_STORE = f"""
SELECT seq, pos, coalesce(e.event_type, 'buy') AS event_type, item_id, search_text, event_timestamp, time_diff,
       p.item_bought, coalesce(e.event_type = 'view' AND item_id = p.item_bought, false) AS in_nav
FROM {gaps(_DEDUPLICATED_FEED)} e LEFT JOIN {purchases(_DEDUPLICATED_FEED)} p USING (seq)
"""

STREAM_INTERACTION_UPSERT = (
    f"SELECT * FROM {interaction_weights_sql(_DEDUPLICATED_FEED, 200)}"
)

STREAM_SESSION_ROUTING = f"""
SELECT seq, views, searches, lang,
       CASE WHEN searches > 0 AND views < 4 THEN 'search' WHEN views > 0 THEN 'als' ELSE 'top_sellers' END AS route
FROM {session_activity_sql(_DEDUPLICATED_FEED)} JOIN {languages(_DEDUPLICATED_FEED)} USING (seq)
"""

STREAM_TOP_VIEWED = f"SELECT * FROM {padded(_DEDUPLICATED_FEED, 'length')}"

_ALL_PURCHASES = f"""
    SELECT item_bought AS item_id, count(*) AS purchases, count(*) FILTER (live) AS live_purchases
    FROM (SELECT *, false AS live FROM {purchases()} UNION ALL SELECT *, true FROM {purchases(_DEDUPLICATED_FEED)}) GROUP BY ALL"""

STREAM_TOP_SELLERS = f"""
SELECT rank, item_id, purchases, live_purchases FROM {top_ten_sql(_ALL_PURCHASES, "purchases DESC, item_id")}
"""

STREAM_SEARCH_RECOMMENDATIONS = f"SELECT seq, rank, lang, item_id, score FROM {top_title_matches_sql(_DEDUPLICATED_FEED, 'views < 4')}"

STREAM_INGEST_SESSIONS = f"SELECT * FROM {ingested_events_sql('item_catalog')}"
