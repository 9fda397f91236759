"""DuckDB SQL reference queries for the jobs in ``interactions``."""

from nextbuy.plans.common_sql import (
    BOTH_DATASETS,
    COMBINED_EVENTS,
    VIEW,
    languages,
    purchases,
)


def interaction_weights_sql(events: str, buy_weight: int, keys: str = "seq") -> str:
    """Return a subquery for the ``views`` and ``weight`` of each session-item pair with a view or purchase."""
    return f"""(
    SELECT {keys}, item_id, coalesce(n, 0) AS views, (coalesce(n, 0) + coalesce(bonus, 0))::DOUBLE AS weight
    FROM (SELECT {keys}, item_id, count(*) AS n FROM {events} WHERE {VIEW} GROUP BY ALL)
    FULL JOIN (SELECT {keys}, item_bought AS item_id, {buy_weight} AS bonus FROM {purchases(events, keys)})
    USING ({keys}, item_id))"""


INTERACTION_ROWS = f"""
SELECT seq, 'view' AS event_type, item_id, NULL::VARCHAR AS search_text, count(*)::DOUBLE AS weight
FROM {COMBINED_EVENTS} WHERE {VIEW} GROUP BY seq, item_id
UNION ALL SELECT seq, 'buy', item_bought, NULL, 200 FROM {purchases()}
UNION ALL SELECT seq, 'search', NULL, search_text, NULL FROM {COMBINED_EVENTS} WHERE event_type = 'search'
"""

INTERACTION_MATRIX = f"""
SELECT *, weight / sum(weight) OVER (PARTITION BY seq) AS normalized_weight FROM {interaction_weights_sql("train_events", 200)}
"""

DECAYED_VIEW_WEIGHTS = f"""
SELECT seq, item_id, count(*) AS views,
       coalesce(sum(pow(0.98, round_even(age / 86400, 0))), 0) AS day_weight,
       coalesce(sum(pow(0.98, age / 3600)), 0) AS hour_weight
FROM (
    SELECT *, (epoch_us(last_value(event_timestamp IGNORE NULLS) OVER whole) - epoch_us(event_timestamp)) / 1e6 AS age
    FROM train_events WHERE {VIEW}
    WINDOW whole AS (PARTITION BY seq ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
) GROUP BY ALL
"""

ENCODE_INTERACTIONS = f"""
SELECT seq, item_id, (dense_rank() OVER (ORDER BY seq) - 1)::INT AS seq_code,
       (dense_rank() OVER (ORDER BY item_id) - 1)::INT AS item_code, weight
FROM {interaction_weights_sql(COMBINED_EVENTS, 100)}
"""

DATASET_SHAPE = f"""
WITH sessions AS {languages(BOTH_DATASETS, "dataset, seq")}
SELECT dataset, lang, n_rows, n_sessions, coalesce(n_items, 0) AS n_items, coalesce(n_pairs, 0) AS n_pairs
FROM (
    SELECT dataset, lang, count(*) AS n_rows, count(DISTINCT seq) AS n_sessions
    FROM {BOTH_DATASETS} JOIN sessions USING (dataset, seq) GROUP BY ALL
) LEFT JOIN (
    SELECT dataset, lang, count(DISTINCT item_id) AS n_items, count(*) AS n_pairs
    FROM {interaction_weights_sql(BOTH_DATASETS, 1, "dataset, seq")} JOIN sessions USING (dataset, seq) GROUP BY ALL
) USING (dataset, lang)
"""
