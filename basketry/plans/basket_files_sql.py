"""Reference SQL (DuckDB dialect) for the basket-line jobs, used to test them.

Each constant states in SQL what one job of :mod:`basketry.plans.basket_files`
returns, over a view ``basket_exports(path, line_no, line)``.  Frequent sets
are enumerated level by level along frequent prefixes, which is exact because
every prefix of a frequent set is frequent.
"""

from __future__ import annotations

MAX_LEVELS = 15

# Lines split into tokens: trailing CR dropped, text from the first tab ignored,
# trailing commas dropped; blank -> [''], only commas -> [].
PARSED_LINES = """
parsed AS (
  SELECT path, line_no,
         CASE WHEN body = '' THEN ['']
              WHEN rtrim(body, ',') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(body, ','), ',') END AS items
  FROM (SELECT path, line_no,
               split_part(CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END,
                          chr(9), 1) AS body
        FROM basket_exports)
),
tokens AS (
  SELECT p.path, p.line_no, p.items[r.i] AS item, r.i AS pos
  FROM parsed p, range(1, len(p.items) + 1) r(i)
),
firsts AS (
  SELECT item, path, line_no, pos FROM (
    SELECT *, row_number() OVER (PARTITION BY item ORDER BY path, line_no, pos) AS rn FROM tokens
  ) WHERE rn = 1
),
dict AS (
  SELECT item, CAST(row_number() OVER (ORDER BY path, line_no, pos) AS INTEGER) AS item_id,
         path AS first_path, line_no AS first_line_no
  FROM firsts
),
basket_items AS (
  SELECT DISTINCT t.path, t.line_no, d.item_id AS id FROM tokens t JOIN dict d USING (item)
)"""


def _levels_sql(threshold: str, max_levels: int = MAX_LEVELS) -> str:
    """CTEs f1..fN of frequent id sets (items sorted, n = support) and their union ``all_sets``."""
    parts = [
        f"""f1 AS (SELECT [id] AS items, id AS last, count(*) AS n FROM basket_items GROUP BY id
          HAVING count(*) >= {threshold}),
s1 AS (SELECT b.path, b.line_no, f1.items, f1.last FROM basket_items b JOIN f1 ON b.id = f1.last),
fb AS (SELECT b.* FROM basket_items b SEMI JOIN f1 ON b.id = f1.last)"""
    ]
    for k in range(2, max_levels + 1):
        parts.append(
            f"""c{k} AS (SELECT s.path, s.line_no, list_append(s.items, b.id) AS items, b.id AS last
  FROM s{k - 1} s JOIN fb b ON s.path = b.path AND s.line_no = b.line_no AND b.id > s.last),
f{k} AS (SELECT items, max(last) AS last, count(*) AS n FROM c{k} GROUP BY items HAVING count(*) >= {threshold}),
s{k} AS (SELECT c.* FROM c{k} c SEMI JOIN f{k} USING (items))"""
        )
    union = " UNION ALL ".join(f"SELECT items, n FROM f{k}" for k in range(1, max_levels + 1))
    parts.append(f"all_sets AS ({union})")
    return ",\n".join(parts)


LABELLED_SETS = """
labelled AS (
  SELECT a.items AS ids, a.n, list(d.item ORDER BY r.i) AS labels
  FROM all_sets a, range(1, len(a.items) + 1) r(i), dict d
  WHERE d.item_id = a.items[r.i]
  GROUP BY a.items, a.n
)"""


def itemsets_sql(threshold: str = "10", max_levels: int = MAX_LEVELS, extra: str = "") -> str:
    """Frequent label sets (items in first-seen order, size, support)."""
    return (
        "WITH " + PARSED_LINES + ",\n" + _levels_sql(threshold, max_levels) + ",\n" + LABELLED_SETS
        + f"\nSELECT labels AS items, CAST(len(ids) AS INTEGER) AS size, CAST(n AS BIGINT) AS support{extra}"
        + " FROM labelled"
    )


def rules_sql(threshold: str = "10", min_confidence: float = 0.5) -> str:
    """Rules with one consequent, empty antecedents against all lines included."""
    return (
        "WITH " + PARSED_LINES + ",\n" + _levels_sql(threshold) + ",\n" + LABELLED_SETS + """,
n_lines AS (SELECT count(*) AS n FROM basket_exports),
splits AS (
  SELECT l.labels[1:r.i - 1] || l.labels[r.i + 1:] AS antecedent, l.labels[r.i] AS consequent, l.n AS support,
         l.ids[1:r.i - 1] || l.ids[r.i + 1:] AS antecedent_ids
  FROM labelled l, range(1, len(l.ids) + 1) r(i)
),
scored AS (
  SELECT s.antecedent, s.consequent, s.support, a.n AS antecedent_support
  FROM splits s JOIN all_sets a ON a.items = s.antecedent_ids
  WHERE len(s.antecedent_ids) > 0
  UNION ALL
  SELECT []::VARCHAR[], s.consequent, s.support, n_lines.n FROM splits s, n_lines WHERE len(s.antecedent_ids) = 0
)
SELECT antecedent, consequent, CAST(support AS BIGINT) AS support, CAST(antecedent_support AS BIGINT) AS antecedent_support,
       CAST(support AS DOUBLE) / CAST(antecedent_support AS DOUBLE) AS confidence
FROM scored
"""
        + f"WHERE CAST(support AS DOUBLE) / CAST(antecedent_support AS DOUBLE) >= {min_confidence}"
    )


# Frequent label sets at count 10 with at most 15 labels.
FREQUENT_LABEL_SETS_SQL = itemsets_sql("10")

# The same, capped at two labels per set.
FREQUENT_LABEL_SETS_UP_TO_TWO_SQL = itemsets_sql("10", max_levels=2)

# Frequent label sets at ceil(N * 0.002) of all lines, threshold as a column.
RELATIVE_THRESHOLD = "(SELECT CAST(ceil(CAST(count(*) AS DOUBLE) * 0.002) AS BIGINT) FROM basket_exports)"
FREQUENT_LABEL_SETS_RELATIVE_SQL = itemsets_sql(RELATIVE_THRESHOLD, extra=f", {RELATIVE_THRESHOLD} AS threshold")

# Rules at count 10 and confidence 0.5.
RULES_SQL = rules_sql("10", 0.5)

# Parsed lines.
PARSED_LINES_SQL = "WITH " + PARSED_LINES + "\nSELECT path, line_no, items, CAST(len(items) AS INTEGER) AS n_items FROM parsed"

# The first-seen dictionary.
ITEM_DICTIONARY_SQL = "WITH " + PARSED_LINES + "\nSELECT item, item_id, first_path, first_line_no FROM dict"

# Lines encoded as ids in line order.
ENCODED_LINES_SQL = (
    "WITH " + PARSED_LINES + """
SELECT p.path, p.line_no,
       coalesce((SELECT list(d.item_id ORDER BY t.pos) FROM tokens t JOIN dict d USING (item)
                 WHERE t.path = p.path AND t.line_no = p.line_no), []::INTEGER[]) AS item_ids
FROM parsed p"""
)

# Lines as their distinct ids, ascending.
CANONICAL_LINES_SQL = (
    "WITH " + PARSED_LINES + """,
canon AS (
  SELECT p.path, p.line_no,
         coalesce((SELECT list(DISTINCT b.id ORDER BY b.id) FROM basket_items b
                   WHERE b.path = p.path AND b.line_no = p.line_no), []::INTEGER[]) AS item_ids
  FROM parsed p
)
SELECT path, line_no, item_ids, CAST(len(item_ids) AS INTEGER) AS n_items FROM canon"""
)

# Equal canonical lines merged with their count.
COLLAPSED_LINES_SQL = (
    "WITH canonical AS (" + CANONICAL_LINES_SQL + ")\n"
    "SELECT item_ids, CAST(count(*) AS BIGINT) AS weight FROM canonical GROUP BY item_ids"
)

# Support of every label.
ITEM_SUPPORT_SQL = (
    "WITH " + PARSED_LINES + """
SELECT d.item, d.item_id, CAST(count(*) AS BIGINT) AS support
FROM basket_items b JOIN dict d ON d.item_id = b.id GROUP BY d.item, d.item_id"""
)

# Labels reaching ceil(N * 0.01) of all lines.
FREQUENT_ITEMS_RELATIVE_SQL = (
    "WITH support AS (" + ITEM_SUPPORT_SQL + """),
bound AS (SELECT CAST(ceil(CAST(count(*) AS DOUBLE) * 0.01) AS BIGINT) AS threshold FROM basket_exports)
SELECT item, item_id, support, threshold FROM support, bound WHERE support >= threshold"""
)

# Every pair of distinct ids of every line.
LINE_PAIRS_SQL = (
    "WITH " + PARSED_LINES + """
SELECT a.path, a.line_no, [a.id, b.id] AS pair
FROM basket_items a JOIN basket_items b ON a.path = b.path AND a.line_no = b.line_no AND a.id < b.id"""
)

# Label pairs on at least 10 lines, in first-seen order.
FREQUENT_PAIRS_SQL = (
    "WITH pairs AS (" + LINE_PAIRS_SQL + """),
counted AS (SELECT pair, count(*) AS n FROM pairs GROUP BY pair HAVING count(*) >= 10),
dict AS (""" + ITEM_DICTIONARY_SQL + """)
SELECT [d1.item, d2.item] AS items, CAST(c.n AS BIGINT) AS support
FROM counted c JOIN dict d1 ON d1.item_id = c.pair[1] JOIN dict d2 ON d2.item_id = c.pair[2]"""
)

# Items of frequent pairs with the number of such pairs.
SURVIVING_ITEMS_SQL = (
    "WITH pairs AS (" + LINE_PAIRS_SQL + """),
counted AS (SELECT pair FROM pairs GROUP BY pair HAVING count(*) >= 10),
members AS (SELECT pair[1] AS item_id FROM counted UNION ALL SELECT pair[2] FROM counted),
dict AS (""" + ITEM_DICTIONARY_SQL + """)
SELECT m.item_id, d.item, CAST(count(*) AS BIGINT) AS pairs
FROM members m JOIN dict d USING (item_id) GROUP BY m.item_id, d.item"""
)

# Pairs per hash bucket (a + b) mod 100.
PAIR_BUCKET_COUNTS_SQL = (
    "WITH pairs AS (" + LINE_PAIRS_SQL + """)
SELECT CAST((pair[1] + pair[2]) % 100 AS INTEGER) AS bucket, CAST(count(*) AS BIGINT) AS support
FROM pairs GROUP BY 1"""
)

# Frequent pairs inside frequent buckets.
FREQUENT_BUCKET_PAIRS_SQL = (
    "WITH pairs AS (" + LINE_PAIRS_SQL + """),
buckets AS (SELECT (pair[1] + pair[2]) % 100 AS bucket FROM pairs GROUP BY 1 HAVING count(*) >= 10)
SELECT pair, CAST((pair[1] + pair[2]) % 100 AS INTEGER) AS bucket, CAST(count(*) AS BIGINT) AS support
FROM pairs WHERE (pair[1] + pair[2]) % 100 IN (SELECT bucket FROM buckets)
GROUP BY pair HAVING count(*) >= 10"""
)

# Weighted baskets entering level 2.
LEVEL2_BASKETS_SQL = (
    "WITH " + PARSED_LINES + """,
freq AS (SELECT id FROM basket_items GROUP BY id HAVING count(*) >= 10),
kept AS (
  SELECT b.path, b.line_no, list(b.id ORDER BY b.id) AS item_ids
  FROM basket_items b SEMI JOIN freq USING (id)
  WHERE (b.path, b.line_no) IN (SELECT (path, line_no) FROM basket_items GROUP BY path, line_no HAVING count(*) >= 2)
  GROUP BY b.path, b.line_no
)
SELECT item_ids, CAST(count(*) AS BIGINT) AS weight FROM kept WHERE len(item_ids) >= 2 GROUP BY item_ids"""
)

# Rules with an empty antecedent for labels on at least 10 lines.
EMPTY_ANTECEDENT_RULES_SQL = (
    "WITH support AS (" + ITEM_SUPPORT_SQL + """),
n_lines AS (SELECT count(*) AS n FROM basket_exports)
SELECT []::VARCHAR[] AS antecedent, item AS consequent, support, CAST(n AS BIGINT) AS antecedent_support,
       CAST(support AS DOUBLE) / CAST(n AS DOUBLE) AS confidence
FROM support, n_lines WHERE support >= 10"""
)

# Rules rendered as text.
FORMATTED_RULES_SQL = (
    "WITH rules AS (" + RULES_SQL + """)
SELECT antecedent, consequent, '{' || array_to_string(antecedent, ',') || '} => ' || consequent AS rule, confidence
FROM rules"""
)

# Rules summarised by antecedent size.
RULE_SIZE_PROFILE_SQL = (
    "WITH rules AS (" + RULES_SQL + """)
SELECT CAST(len(antecedent) AS INTEGER) AS antecedent_size, CAST(count(*) AS BIGINT) AS rules,
       CAST(count(*) FILTER (WHERE confidence = 0.5) AS BIGINT) AS at_threshold,
       CAST(count(*) FILTER (WHERE confidence = 1.0) AS BIGINT) AS certain,
       min(confidence) AS min_confidence, max(confidence) AS max_confidence
FROM rules GROUP BY 1"""
)

# Per-file audit of raw line forms.
LINE_AUDIT_SQL = """
WITH cleaned AS (
  SELECT path, line_no, line,
         split_part(CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, chr(9), 1) AS body
  FROM basket_exports
), flags AS (
  SELECT *, body <> '' AND replace(body, ',', '') = '' AS sep_only, rtrim(body, ',') AS trimmed FROM cleaned
)
SELECT path, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE suffix(line, chr(13))) AS BIGINT) AS cr_lines,
       CAST(count(*) FILTER (WHERE contains(line, chr(9))) AS BIGINT) AS tab_lines,
       CAST(count(*) FILTER (WHERE body = '') AS BIGINT) AS blank_lines,
       CAST(count(*) FILTER (WHERE sep_only) AS BIGINT) AS separator_only_lines,
       CAST(count(*) FILTER (WHERE suffix(body, ',') AND NOT sep_only) AS BIGINT) AS trailing_comma_lines,
       CAST(count(*) FILTER (WHERE NOT sep_only AND body <> ''
                             AND (prefix(trimmed, ',') OR contains(trimmed, ',,'))) AS BIGINT) AS empty_token_lines,
       CAST(min(line_no) AS BIGINT) AS min_line_no, CAST(max(line_no) AS BIGINT) AS max_line_no
FROM flags GROUP BY path
"""

# Lines in the mining count of each basket line.
BASKET_COUNT_SQL = """
SELECT 'basket_exports' AS source, CAST(count(*) AS BIGINT) AS n FROM basket_exports
UNION ALL
SELECT 'till_rows', CAST(count(DISTINCT txn_id) AS BIGINT) FROM till_rows
"""
