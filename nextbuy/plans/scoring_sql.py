"""DuckDB SQL reference queries for the jobs in ``scoring``."""

from nextbuy.plans.baselines_sql import TOP_SELLERS
from nextbuy.plans.common_sql import (
    session_activity_sql,
    graded_relevance_sql,
    ndcg_sql,
)

_RANKED_RECS = """(
    SELECT DISTINCT recommender, seq, slot AS rank, item_id, score FROM outside_recs WHERE slot BETWEEN 1 AND 10)"""
_SCORED_LISTS = ndcg_sql(_RANKED_RECS, "recommender, seq")

GRADED_RELEVANCE = f"""
SELECT recommender, seq, rank AS slot, item_id, domain_id, item_bought, bought_domain_id, relevance
FROM {graded_relevance_sql(_RANKED_RECS)}
"""

SESSION_NDCG = f"""
SELECT recommender, seq, [coalesce(grades[slot::INT], 0) FOR slot IN range(1, 11)] AS relevances, ndcg FROM {_SCORED_LISTS}
"""

RANK_RECOMMENDERS = f"""
SELECT recommender, count(*) AS sessions, avg(ndcg) AS mean_ndcg, avg((ndcg > 0)::INT) AS ndcg_gt_0,
       (row_number() OVER (ORDER BY round(avg(ndcg), 9) DESC, recommender))::INT AS rank
FROM {_SCORED_LISTS} GROUP BY recommender
"""

NDCG_BY_VIEW_COUNT = f"""
SELECT recommender, least(coalesce(views, 0), 4)::INT AS view_group, count(*) AS sessions, avg(ndcg) AS mean_ndcg,
       avg((ndcg = 0)::INT) AS zero_share
FROM {_SCORED_LISTS} LEFT JOIN {session_activity_sql("train_events")} USING (seq) GROUP BY ALL
"""

RECS_TO_WIDE = f"""
SELECT recommender, seq, {", ".join(f"max(item_id) FILTER (rank = {rank}) AS item_{rank}" for rank in range(1, 11))},
       max(score) FILTER (rank = 1) AS top_score
FROM {_RANKED_RECS} GROUP BY ALL
"""

TOP_SCORE_HISTOGRAM = f"""
SELECT recommender, bin, (bin - 1) / 20 AS lower_edge, count(seq) AS sessions
FROM (SELECT recommender, unnest(range(1, 40))::INT AS bin FROM outside_recs GROUP BY recommender)
LEFT JOIN (
    SELECT recommender, seq, least(39, floor(round(score * 1e6) / 50000) + 1) AS bin
    FROM {_RANKED_RECS} WHERE rank = 1 AND round(score * 1e6) BETWEEN 0 AND 1950000
) USING (recommender, bin)
GROUP BY recommender, bin
"""

FILL_WITH_TOP_SELLERS = f"""
WITH usable AS (SELECT recommender, seq FROM {_RANKED_RECS} WHERE rank = 1 AND item_id IS NOT NULL),
due AS (SELECT unnest((SELECT list(DISTINCT recommender) FROM outside_recs)) AS recommender, seq
        FROM (SELECT DISTINCT seq FROM outside_recs)),
sellers AS (SELECT list(struct_pack(rank, item_id)) AS places FROM ({TOP_SELLERS}) WHERE lang = 'both')
SELECT recommender, seq, rank AS slot, item_id, 'model' AS source FROM {_RANKED_RECS} JOIN usable USING (recommender, seq)
UNION ALL
SELECT recommender, seq, place.rank, place.item_id, 'top_sellers'
FROM (SELECT *, unnest((SELECT places FROM sellers)) AS place FROM due ANTI JOIN usable USING (recommender, seq))
"""

EXPLAIN_RECOMMENDATIONS = f"""
SELECT seq, kind, origin, place, item_id, title, domain_id, search_text, score
FROM (
    SELECT seq, 'recommended' AS kind, recommender AS origin, rank AS place, item_id, NULL AS search_text, score
    FROM {_RANKED_RECS}
    UNION ALL
    SELECT seq, 'history', coalesce(event_type, 'buy'), pos, coalesce(item_id, item_bought), search_text, NULL
    FROM train_events WHERE seq IN (SELECT seq FROM {_RANKED_RECS})
) LEFT JOIN item_catalog USING (item_id)
"""
