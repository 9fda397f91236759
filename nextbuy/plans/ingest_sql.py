"""DuckDB SQL reference queries for the jobs in ``ingest``, over the raw ``session_lines`` table."""

from nextbuy.plans.common_sql import ACCEPTED_SESSIONS, languages
from nextbuy.plans.events_sql import gaps


def ingested_events_sql(catalog: str) -> str:
    """Return a subquery for the events of all valid session lines, with languages inferred from ``catalog``."""
    return rf"""(
    WITH sessions AS ({ACCEPTED_SESSIONS}),
    entries AS (
        SELECT dataset, seq, item_bought, pos::INT AS pos, entry ->> 'event_type' AS event_type,
               entry ->> 'event_info' AS info, (entry ->> 'event_timestamp')[1:19] AS time
        FROM (
            SELECT *, generate_subscripts(history, 1) - 1 AS pos, unnest(history) AS entry FROM sessions
            UNION ALL SELECT *, len(history), json_object('event_type', 'buy') FROM sessions WHERE dataset = 'train')
    ),
    events AS MATERIALIZED (
        SELECT dataset, seq, pos, event_type, item_bought,
               if(event_type = 'view' AND regexp_full_match(info, '-?\d+'), try_cast(info AS BIGINT), NULL) AS item_id,
               if(event_type = 'search', info, NULL) AS search_text,
               if(len(time) = 19, try_strptime(time, '%Y-%m-%dT%H:%M:%S'), NULL) AS event_timestamp
        FROM entries
    )
    SELECT dataset, seq, pos, event_type, item_id, search_text, event_timestamp, time_diff, lang_seq, item_bought,
           coalesce(item_id = item_bought, false) AS in_nav
    FROM {gaps("events", "dataset, seq")} JOIN {languages("events", "dataset, seq", catalog)} USING (dataset, seq))"""
