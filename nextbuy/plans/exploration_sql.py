"""DuckDB SQL reference queries for the jobs in ``exploration``."""

from nextbuy.plans.common_sql import BOTH_DATASETS, VIEW, top_ten_sql, purchases

_VIEWED_ITEMS = f"(SELECT seq, pos, c.* FROM train_events JOIN item_catalog c USING (item_id) WHERE {VIEW})"
_PURCHASED_ITEMS = f"(SELECT seq, c.* FROM {purchases()} LEFT JOIN item_catalog c ON item_id = item_bought)"

CONDITION_SHARES = f"""
SELECT scope, item_condition, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY scope) AS share
FROM (
    SELECT 'catalog' AS scope, item_condition FROM item_catalog
    UNION ALL SELECT 'views_and_purchases', item_condition FROM {_VIEWED_ITEMS}
    UNION ALL SELECT 'views_and_purchases', item_condition FROM {_PURCHASED_ITEMS}
    UNION ALL SELECT 'purchases', item_condition FROM {_PURCHASED_ITEMS}
) WHERE item_condition IS NOT NULL GROUP BY scope, item_condition
"""

SESSION_CONDITION_MIX = f"""
SELECT seq, count(*) AS n_known,
       nullif(count(*) FILTER (item_condition = 'new'), 0) / count(*) AS new_share,
       nullif(count(*) FILTER (item_condition = 'used'), 0) / count(*) AS used_share
FROM (SELECT seq, item_condition FROM {_VIEWED_ITEMS} UNION ALL SELECT seq, item_condition FROM {_PURCHASED_ITEMS})
WHERE item_condition IS NOT NULL GROUP BY seq
"""

SESSION_PRICE_PROFILE = f"""
SELECT seq, view_mean, if(spread < 1e-6, 0, spread) AS view_std, buy_price, if(abs(gap) < 1e-6, 0, gap) AS delta
FROM (
    SELECT *, coalesce(price, last_price) AS buy_price, 100 * (view_mean - buy_price) / nullif(buy_price, 0) AS gap
    FROM {_PURCHASED_ITEMS} LEFT JOIN (
        SELECT seq, avg(price) AS view_mean, stddev_samp(price) AS spread, arg_max(price, pos) AS last_price
        FROM {_VIEWED_ITEMS} WHERE price IS NOT NULL GROUP BY seq
    ) USING (seq)
)
"""

PRICE_DELTA_SUMMARY = f"""
SELECT count(delta) AS n, avg(delta) AS mean_delta, stddev_samp(delta) AS std_delta, min(delta) AS min_delta,
       quantile_cont(delta, 0.1) AS p10, quantile_cont(delta, 0.5) AS p50, quantile_cont(delta, 0.9) AS p90,
       quantile_cont(delta, 0.95) AS p95, max(delta) AS max_delta,
       count(bounded) AS bounded_n, avg(bounded) AS bounded_mean
FROM (SELECT delta, if(delta > -50.17 AND delta < 1555.93, delta, NULL) AS bounded FROM ({SESSION_PRICE_PROFILE}))
"""

PRICE_DELTA_HISTOGRAM = f"""
WITH kept AS MATERIALIZED (SELECT delta FROM ({SESSION_PRICE_PROFILE}) WHERE delta > -50.17 AND delta < 1555.93),
span AS (
    SELECT if(min(delta) = max(delta), 0.5, 0) AS margin, min(delta) - margin AS low, max(delta) + margin AS high
    FROM kept HAVING count(*) > 0
),
bins AS (
    SELECT bin, low + (high - low) * (bin - 1) / 10 AS lower_edge, low + (high - low) * bin / 10 AS upper_edge
    FROM (SELECT *, unnest(range(1, 11))::INT AS bin FROM span)
)
SELECT *, (SELECT count(*) FROM kept WHERE delta >= lower_edge AND (delta < upper_edge OR bin = 10)) AS sessions
FROM bins
"""

PRICE_COMPARISON_SHARES = f"""
WITH profile AS ({SESSION_PRICE_PROFILE})
SELECT *, sessions_above / nullif(sessions, 0) AS share FROM (
    SELECT factor, (SELECT count(*) FROM profile) AS sessions,
           (SELECT count(*) FROM profile WHERE view_mean - factor * buy_price > 1e-6) AS sessions_above
    FROM (SELECT unnest([0.5, 1, 2])::DOUBLE AS factor)
)
"""

UPSELL_RATIO_SUMMARY = f"""
SELECT count(ratio) AS n, avg(ratio) AS mean_ratio, stddev_samp(ratio) AS std_ratio, min(ratio) AS min_ratio,
       quantile_cont(ratio, 0.5) AS p50, quantile_cont(ratio, 0.9) AS p90, max(ratio) AS max_ratio
FROM (
    SELECT buy_price / view_mean AS ratio FROM ({SESSION_PRICE_PROFILE})
    WHERE view_mean <> 0 AND view_mean - buy_price <= 1e-6
)
"""

ITEM_HIT_RATES = f"""
SELECT count(*) AS n_events, count(*) FILTER (hit) AS hit_events, hit_events / nullif(n_events, 0) AS event_share,
       count(DISTINCT seq) AS sessions, count(DISTINCT seq) FILTER (hit) AS hit_sessions,
       hit_sessions / nullif(sessions, 0) AS session_share
FROM (
    SELECT seq, event_type = 'view' AND item_id = p.item_bought AS hit
    FROM train_events LEFT JOIN {purchases()} p USING (seq) WHERE event_type IS DISTINCT FROM 'search'
)
"""

DOMAIN_HIT_RATE = f"""
SELECT count(*) AS sessions, count(*) FILTER (hit) AS hit_sessions, hit_sessions / nullif(sessions, 0) AS share
FROM (SELECT EXISTS (FROM {_VIEWED_ITEMS} v WHERE v.seq = b.seq AND v.domain_id = b.domain_id) AS hit FROM {_PURCHASED_ITEMS} b)
"""

DOMAIN_OVERLAP = f"""
WITH viewed AS (SELECT domain_id FROM {_VIEWED_ITEMS}), bought AS (SELECT domain_id FROM {_PURCHASED_ITEMS})
SELECT (SELECT count(domain_id) FROM (FROM viewed EXCEPT FROM bought)) AS viewed_only,
       (SELECT count(domain_id) FROM (FROM bought EXCEPT FROM viewed)) AS bought_only,
       (SELECT count(domain_id) FROM (FROM viewed INTERSECT FROM bought)) AS viewed_and_bought
"""

_PURCHASES_BY_DOMAIN = f"SELECT domain_id, count(*) AS purchases FROM {_PURCHASED_ITEMS} WHERE domain_id IS NOT NULL GROUP BY ALL"

TOP_BOUGHT_DOMAINS = f"""
SELECT rank, domain_id, purchases, count(*) AS catalog_items
FROM {top_ten_sql(_PURCHASES_BY_DOMAIN, "purchases DESC, domain_id")} JOIN item_catalog USING (domain_id) GROUP BY ALL
"""

EXACT_DOMAIN_REACH = f"""
SELECT dataset, domain_id, count(*) AS views, count(DISTINCT seq) AS sessions, count(DISTINCT item_id) AS items
FROM {BOTH_DATASETS} JOIN item_catalog USING (item_id) WHERE {VIEW} AND domain_id IS NOT NULL GROUP BY ALL
"""

EXPLORATION_REPORT = f"""
WITH new_shares AS (SELECT * FROM ({CONDITION_SHARES}) WHERE item_condition = 'new')
SELECT 'catalog_new_share' AS metric, (SELECT share FROM new_shares WHERE scope = 'catalog') AS value
UNION ALL SELECT 'bought_new_share', (SELECT share FROM new_shares WHERE scope = 'purchases')
UNION ALL SELECT 'median_price_delta', p50 FROM ({PRICE_DELTA_SUMMARY})
UNION ALL SELECT 'bounded_mean_price_delta', bounded_mean FROM ({PRICE_DELTA_SUMMARY})
UNION ALL SELECT 'viewed_dearer_share', share FROM ({PRICE_COMPARISON_SHARES}) WHERE factor = 1
UNION ALL SELECT 'event_hit_share', event_share FROM ({ITEM_HIT_RATES})
UNION ALL SELECT 'session_hit_share', session_share FROM ({ITEM_HIT_RATES})
UNION ALL SELECT 'domain_hit_share', share FROM ({DOMAIN_HIT_RATE})
UNION ALL SELECT 'shared_domains', viewed_and_bought FROM ({DOMAIN_OVERLAP})
"""
