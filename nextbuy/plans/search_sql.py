"""DuckDB SQL reference queries for the jobs in ``search``. They score all pairs, so they only suit small datasets."""

from nextbuy.plans.common_sql import session_activity_sql, top_ten_sql, ndcg_sql
from nextbuy.plans.text_sql import embedded, session_vectors_sql, titles_sql


def top_title_matches_sql(events: str, condition: str = "true") -> str:
    """Return SQL for each session's top 10 items among those in its language that satisfy ``condition``."""
    scored_pairs = f"""
    SELECT seq, lang, item_id, domain_id, list_dot_product(session_vector, vector) AS score
    FROM {session_vectors_sql(events)} JOIN {session_activity_sql(events)} USING (seq) JOIN {embedded(titles_sql())} USING (lang)
    WHERE list_dot_product(session_vector, session_vector) > 0 AND {condition}"""
    return top_ten_sql(scored_pairs, "round(score, 6) DESC, item_id", "seq")


SEARCH_RECOMMENDATIONS = f"SELECT seq, rank, lang, item_id, score FROM {top_title_matches_sql('test_events', 'views < 4')}"

_IN_A_VIEWED_DOMAIN = """domain_id IS NOT NULL AND (seq, domain_id) IN (
        SELECT (seq, domain_id) FROM test_events JOIN item_catalog USING (item_id)
        WHERE event_type = 'view' AND domain_id IS NOT NULL)"""

SEARCH_WITHIN_VIEWED_DOMAINS = f"""
SELECT seq, rank, item_id, domain_id, score FROM {top_title_matches_sql("test_events", _IN_A_VIEWED_DOMAIN)}
"""

_TRAIN_RECS = (
    f"(SELECT seq, lang, rank, item_id FROM {top_title_matches_sql('train_events')})"
)

SEARCH_VALIDATION = f"SELECT seq, lang, item_ids, item_bought, ndcg FROM {ndcg_sql(_TRAIN_RECS, 'seq, lang')}"
