"""Reference SQL (DuckDB dialect) for the saved-run jobs, used to test them.

Each constant states in SQL what one job of :mod:`basketry.plans.saved_runs`
returns, over a view ``mining_runs(path, line_no, line)``.
"""

from __future__ import annotations

# Lines classified: run, level and kind from the path; ids and count when valid.
CLASSIFIED = r"""
cleaned AS (
  SELECT path, line_no, line,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text
  FROM mining_runs
),
split AS (
  SELECT *, contains(text, chr(9)) AS has_tab,
         split_part(text, chr(9), 1) AS ids_text,
         CASE WHEN contains(text, chr(9)) THEN substr(text, strpos(text, chr(9)) + 1) END AS count_text
  FROM cleaned
),
classified AS (
  SELECT path, line_no, line,
         regexp_extract(path, '(?:^|/)runs/([^/]+)/([0-9]+)/([^/]+)/[^/]+$', 1) AS run_id,
         TRY_CAST(regexp_extract(path, '(?:^|/)runs/([^/]+)/([0-9]+)/([^/]+)/[^/]+$', 2) AS INTEGER) AS k,
         regexp_extract(path, '(?:^|/)runs/([^/]+)/([0-9]+)/([^/]+)/[^/]+$', 3) AS kind,
         CASE WHEN text = '' THEN 'blank'
              WHEN has_tab AND NOT (regexp_full_match(count_text, '[0-9]+')
                                    AND TRY_CAST(count_text AS BIGINT) IS NOT NULL) THEN 'bad_count'
              WHEN NOT has_tab OR NOT regexp_full_match(ids_text, '[0-9]+(,[0-9]+)*')
                   OR NOT list_bool_and(list_transform(string_split(ids_text, ','),
                                        lambda x: coalesce(TRY_CAST(x AS INTEGER) > 0, false))) THEN 'bad_items'
         END AS reason,
         ids_text, count_text
  FROM split
),
levels AS (
  SELECT run_id, k, kind, path, line_no,
         list_transform(string_split(ids_text, ','), lambda x: CAST(x AS INTEGER)) AS items,
         CAST(count_text AS BIGINT) AS count
  FROM classified WHERE reason IS NULL
),
sets AS (
  SELECT run_id, k, list_sort(list_distinct(items)) AS items, max(count) AS support
  FROM levels WHERE kind = '2_frequent_itemsets' GROUP BY ALL
),
baskets AS (
  SELECT run_id, k, path, line_no, list_sort(list_distinct(items)) AS items, count AS weight
  FROM levels WHERE kind = '1_input'
),
leave_one_out AS (
  SELECT s.run_id, s.k, s.items, s.items[1:r.i - 1] || s.items[r.i + 1:] AS rest, s.items[r.i] AS left_out,
         s.support
  FROM sets s, range(1, len(s.items) + 1) r(i)
),
joined AS (
  SELECT DISTINCT a.run_id, a.k, list_sort(a.rest || [a.left_out, b.left_out]) AS items
  FROM leave_one_out a JOIN leave_one_out b
    ON a.run_id = b.run_id AND a.k = b.k AND a.rest = b.rest AND a.left_out < b.left_out
),
pruned AS (
  SELECT j.run_id, j.k, j.items FROM joined j, range(1, len(j.items) + 1) r(i)
  JOIN sets s ON s.run_id = j.run_id AND s.k = j.k AND s.items = j.items[1:r.i - 1] || j.items[r.i + 1:]
  GROUP BY j.run_id, j.k, j.items HAVING count(*) = len(j.items)
),
candidates AS (
  SELECT run_id, rest AS antecedent, left_out AS consequent, support FROM leave_one_out WHERE len(items) >= 2
),
scored AS (
  SELECT c.run_id, c.antecedent, c.consequent, c.support, s.support AS antecedent_support,
         CAST(c.support AS DOUBLE) / CAST(s.support AS DOUBLE) AS confidence
  FROM candidates c JOIN sets s ON s.run_id = c.run_id AND s.items = c.antecedent
)"""

# Readable lines as typed rows.
LOAD_SAVED_LEVELS_SQL = "WITH " + CLASSIFIED + "\nSELECT run_id, k, kind, path, line_no, items, count FROM levels"

# Unreadable lines with their reason.
QUARANTINE_SQL = "WITH " + CLASSIFIED + "\nSELECT path, line_no, line, reason FROM classified WHERE reason IS NOT NULL"

# Candidates from uniting two k-sets that share k - 1 ids.
CANDIDATE_JOIN_SQL = "WITH " + CLASSIFIED + "\nSELECT run_id, k, items FROM joined"

# Candidates whose every k-subset is saved.
CANDIDATE_PRUNE_SQL = "WITH " + CLASSIFIED + "\nSELECT run_id, k, items FROM pruned"

# Pruned candidates counted in the next level's weighted baskets.
COUNT_CANDIDATES_SQL = "WITH " + CLASSIFIED + """
SELECT p.run_id, CAST(p.k + 1 AS INTEGER) AS level, p.items, CAST(sum(b.weight) AS BIGINT) AS support
FROM pruned p JOIN baskets b ON b.run_id = p.run_id AND b.k = p.k + 1 AND list_has_all(b.items, p.items)
GROUP BY p.run_id, p.k, p.items"""

# Rule candidates of the saved itemsets.
RULE_CANDIDATES_SQL = "WITH " + CLASSIFIED + "\nSELECT run_id, antecedent, consequent, support FROM candidates"

# Every rule candidate with its confidence.
RULE_CONFIDENCE_ALL_SQL = (
    "WITH " + CLASSIFIED
    + "\nSELECT run_id, antecedent, consequent, support, antecedent_support, confidence FROM scored"
)

# Rules at confidence 0.5.
RULES_FROM_SAVED_ITEMSETS_SQL = RULE_CONFIDENCE_ALL_SQL + " WHERE confidence >= 0.5"

# Itemsets numbered per run and level in bytewise order of their id text.
KEY_ORDER_SQL = "WITH " + CLASSIFIED + """
SELECT run_id, k, array_to_string(items, ',') AS items_text, support,
       CAST(row_number() OVER (PARTITION BY run_id, k ORDER BY array_to_string(items, ',')) AS INTEGER) AS position
FROM sets"""
