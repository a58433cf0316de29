"""Basket-line jobs against their reference SQL, run by DuckDB over the same tables."""

import collections
import glob
import os

import duckdb
import pytest

from basketry.plans import basket_files as jobs
from basketry.plans import basket_files_sql as sql
from basketry.plans import order_baskets, saved_runs, saved_runs_sql, till_receipts, till_receipts_sql

CASES = [
    (jobs.parse_lines, sql.PARSED_LINES_SQL),
    (jobs.audit_lines, sql.LINE_AUDIT_SQL),
    (jobs.label_dictionary, sql.ITEM_DICTIONARY_SQL),
    (jobs.encoded_lines, sql.ENCODED_LINES_SQL),
    (jobs.canonical_lines, sql.CANONICAL_LINES_SQL),
    (jobs.collapsed_lines, sql.COLLAPSED_LINES_SQL),
    (jobs.item_support_of_lines, sql.ITEM_SUPPORT_SQL),
    (jobs.frequent_items_relative, sql.FREQUENT_ITEMS_RELATIVE_SQL),
    (jobs.frequent_label_pairs, sql.FREQUENT_PAIRS_SQL),
    (jobs.items_in_frequent_pairs, sql.SURVIVING_ITEMS_SQL),
    (jobs.level2_baskets, sql.LEVEL2_BASKETS_SQL),
    (jobs.bucket_counts, sql.PAIR_BUCKET_COUNTS_SQL),
    (jobs.bucket_filtered_pairs, sql.FREQUENT_BUCKET_PAIRS_SQL),
    (jobs.empty_antecedent_rules_of_lines, sql.EMPTY_ANTECEDENT_RULES_SQL),
    (jobs.itemsets_length_capped, sql.FREQUENT_LABEL_SETS_UP_TO_TWO_SQL),
    (jobs.itemsets_relative, sql.FREQUENT_LABEL_SETS_RELATIVE_SQL),
    (jobs.itemsets_candidate_mode, sql.FREQUENT_LABEL_SETS_SQL),
    (jobs.rules_of_lines, sql.RULES_SQL),
    (jobs.rule_profile, sql.RULE_SIZE_PROFILE_SQL),
    (saved_runs.load_levels, saved_runs_sql.LOAD_SAVED_LEVELS_SQL),
    (saved_runs.quarantine, saved_runs_sql.QUARANTINE_SQL),
    (saved_runs.joined_candidates, saved_runs_sql.CANDIDATE_JOIN_SQL),
    (saved_runs.pruned_candidates, saved_runs_sql.CANDIDATE_PRUNE_SQL),
    (saved_runs.counted_candidates, saved_runs_sql.COUNT_CANDIDATES_SQL),
    (saved_runs.saved_rule_candidates, saved_runs_sql.RULE_CANDIDATES_SQL),
    (saved_runs.scored_rule_candidates, saved_runs_sql.RULE_CONFIDENCE_ALL_SQL),
    (saved_runs.rules_from_itemsets, saved_runs_sql.RULES_FROM_SAVED_ITEMSETS_SQL),
    (saved_runs.key_order, saved_runs_sql.KEY_ORDER_SQL),
    (order_baskets.order_baskets, order_baskets.ORDER_BASKETS_SQL),
    (till_receipts.receipt_baskets, till_receipts_sql.RECEIPT_BASKETS_SQL),
    (till_receipts.label_variants, till_receipts_sql.LABEL_VARIANTS_SQL),
    (till_receipts.unknown_skus, till_receipts_sql.UNKNOWN_SKUS_SQL),
    (till_receipts.monthly_frequent_pairs, till_receipts_sql.MONTHLY_PAIRS_SQL),
]


def _norm(value):
    if isinstance(value, float):
        return round(value, 12)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _duck(tables_dir, query):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        con.sql(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(query)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, query", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, size, job, query):
    tables = os.path.join(data_root, size)
    got = job(spark, tables)
    expected = _duck(tables, query)
    assert got.columns == list(expected.columns)
    assert collections.Counter(_norm(tuple(r)) for r in got.collect()) == collections.Counter(
        _norm(tuple(r)) for r in expected.fetchall()
    )
