"""Reference SQL (DuckDB dialect) for the till jobs, used to test them.

Each constant states in SQL what one job of :mod:`basketry.plans.till_receipts`
returns, over the views ``till_rows`` and ``product_catalog``.
"""

from __future__ import annotations

# One row per receipt line: the copy with the greatest load time; ties go to
# the greatest row, nulls lowest, as the job breaks them.
CLEAN_LINES = """
clean AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, count(*) OVER (PARTITION BY txn_id, line_no) AS loads,
           row_number() OVER (PARTITION BY txn_id, line_no ORDER BY loaded_at DESC, store_id DESC NULLS LAST,
             card_id DESC NULLS LAST, sku DESC NULLS LAST, label DESC NULLS LAST, qty DESC NULLS LAST,
             unit_price_cents DESC NULLS LAST, status DESC NULLS LAST, sold_at DESC NULLS LAST) AS rn
    FROM till_rows
  ) WHERE rn = 1
)"""

# One basket of distinct sale product codes per receipt.
RECEIPT_BASKETS_SQL = "WITH " + CLEAN_LINES + """
SELECT txn_id, min(store_id) AS store_id, CAST(timezone('UTC', min(sold_at)) AS DATE) AS sold_on,
       coalesce(list_sort(list_distinct(list(sku) FILTER (WHERE status = 'sale' AND sku IS NOT NULL))),
                []::VARCHAR[]) AS items,
       CAST(count(DISTINCT sku) FILTER (WHERE status = 'sale') AS INTEGER) AS n_items
FROM clean GROUP BY txn_id
"""

# How receipt labels deviate from the catalog label per product code.
LABEL_VARIANTS_SQL = "WITH " + CLEAN_LINES + """
SELECT c.sku, p.label AS catalog_label, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(c.label) AS BIGINT) AS labelled_lines, CAST(count(DISTINCT c.label) AS BIGINT) AS variants,
       CAST(count(*) FILTER (WHERE c.label IS NOT NULL AND (p.label IS NULL OR c.label <> p.label)) AS BIGINT)
         AS off_catalog_lines
FROM clean c LEFT JOIN product_catalog p USING (sku)
WHERE c.sku IS NOT NULL GROUP BY c.sku, p.label
"""

# Product codes missing from the catalog.
UNKNOWN_SKUS_SQL = "WITH " + CLEAN_LINES + """
SELECT sku, CAST(count(*) AS BIGINT) AS lines, CAST(count(*) FILTER (WHERE status = 'sale') AS BIGINT) AS sale_lines,
       CAST(count(DISTINCT txn_id) AS BIGINT) AS receipts, CAST(count(DISTINCT store_id) AS BIGINT) AS stores
FROM clean WHERE sku IS NOT NULL AND sku NOT IN (SELECT sku FROM product_catalog) GROUP BY sku
"""

# Frequent product pairs per sale month, each month against its own receipt count.
MONTHLY_PAIRS_SQL = "WITH " + CLEAN_LINES + """,
baskets AS (
  SELECT txn_id, date_trunc('month', CAST(timezone('UTC', min(sold_at)) AS DATE)) AS month,
         list_distinct(list(sku) FILTER (WHERE status = 'sale' AND sku IS NOT NULL)) AS items
  FROM clean GROUP BY txn_id
),
months AS (
  SELECT month, count(*) AS baskets, CAST(ceil(CAST(count(*) AS DOUBLE) * 0.002) AS BIGINT) AS threshold
  FROM baskets GROUP BY month
),
items AS (SELECT txn_id, month, unnest(items) AS sku FROM baskets),
pairs AS (
  SELECT a.month, [a.sku, b.sku] AS items, count(*) AS support
  FROM items a JOIN items b ON a.txn_id = b.txn_id AND a.sku < b.sku GROUP BY 1, 2
)
SELECT CAST(p.month AS DATE) AS month, p.items, CAST(p.support AS BIGINT) AS support, CAST(m.baskets AS BIGINT) AS baskets
FROM pairs p JOIN months m USING (month) WHERE p.support >= m.threshold
"""
