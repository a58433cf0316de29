"""Plain-Python mining that jobs are compared with, and DuckDB over a folder of tables."""

import glob
import itertools
import os
from collections import Counter

import duckdb


def duck(tables_dir, query):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        con.sql(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(query).fetchall()


def apriori(baskets, threshold, max_length=15):
    """Levels of (frequent sets, weighted baskets counted) by trimming and merging, in Python."""
    current = Counter(tuple(sorted(set(b))) for b in baskets if b)
    counts = Counter(i for b, w in current.items() for i in b for _ in range(w))
    frequent = {(i,): c for i, c in counts.items() if c >= threshold}
    levels = [(1, frequent, current)]
    k = 1
    while frequent and k < max_length:
        keep = {i for s in frequent for i in s}
        trimmed = Counter()
        for b, w in current.items():
            t = tuple(i for i in b if i in keep)
            if len(t) >= k + 1:
                trimmed[t] += w
        current, k = trimmed, k + 1
        counts = Counter()
        for b, w in current.items():
            for combo in itertools.combinations(b, k):
                counts[combo] += w
        frequent = {s: c for s, c in counts.items() if c >= threshold}
        levels.append((k, frequent, current))
    return levels


def all_sets(levels):
    return {s: c for _, sets, _ in levels for s, c in sets.items()}


def rules(sets, n, min_confidence=0.5):
    found = {}
    for s, c in sets.items():
        if len(s) == 1 and n is not None and c / n >= min_confidence:
            found[((), s[0])] = (c, n)
        for i in range(len(s)) if len(s) > 1 else []:
            a = s[:i] + s[i + 1:]
            if c / sets[a] >= min_confidence:
                found[(a, s[i])] = (c, sets[a])
    return found
