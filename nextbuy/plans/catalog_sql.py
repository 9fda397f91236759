"""DuckDB SQL reference queries for the jobs in ``catalog``."""

from nextbuy.plans.common_sql import ITEM_LANGUAGE

ITEMS_PER_SITE = """
SELECT domain_id[1:3] AS site, count(*) AS n_items FROM item_catalog WHERE domain_id IS NOT NULL GROUP BY ALL
"""

DUPLICATE_TITLES = """
SELECT item_id, title, count(title) OVER (PARTITION BY title) AS copies FROM item_catalog QUALIFY copies > 1
"""

ITEM_DOMAINS = (
    f"SELECT item_id, domain_id, category_id, {ITEM_LANGUAGE} AS lang FROM item_catalog"
)

DELIVERED_ITEMS = """
SELECT * EXCLUDE (line_no) REPLACE (if(isfinite(price), price, NULL) AS price)
FROM (
    SELECT line_no, try_cast(item ->> 'item_id' AS BIGINT) AS item_id, item ->> 'title' AS title,
           item ->> 'domain_id' AS domain_id, item ->> 'category_id' AS category_id,
           try_cast(item ->> 'price' AS DOUBLE) AS price, item ->> 'condition' AS item_condition
    FROM (SELECT line_no, try_cast(raw_line AS JSON) AS item FROM catalog_lines)
    WHERE json_type(item, '$.item_id') IN ('BIGINT', 'UBIGINT')
)
WHERE item_id IS NOT NULL AND category_id IS NOT NULL
QUALIFY line_no = max(line_no) OVER (PARTITION BY item_id)
"""

CATALOG_UPSERT = f"""
WITH delivered AS ({DELIVERED_ITEMS}),
stored AS (SELECT item_id, title, domain_id, category_id, price, item_condition FROM item_catalog),
changed AS (SELECT * FROM delivered EXCEPT SELECT * FROM stored)
SELECT *, if(item_id IN (SELECT item_id FROM stored), 'updated', 'inserted') AS outcome FROM changed
UNION ALL SELECT *, 'unchanged' FROM stored ANTI JOIN changed USING (item_id)
"""
