"""Streaming jobs on small made-up arrival files, restarts included."""

import datetime as dt
import os
from basketry.streaming.supports import (
    stream_basket_file_support,
    stream_daily_item_support,
    stream_item_support,
    stream_rules_refresh,
)

SCHEMA = ("txn_id long, line_no int, store_id int, card_id long, sku string, label string, qty int, "
          "unit_price_cents int, status string, sold_at timestamp, loaded_at timestamp")


def _line(txn, line_no, sku, status, sold, loaded):
    """A made-up till line."""
    return (txn, line_no, 1, None, sku, "x", 1, 100, status, sold, loaded)


def test_item_support_ignores_resends_and_resumes(spark, scratch):
    day = dt.datetime(2025, 5, 1, 12, 0)
    first = [_line(1, 1, "a", "sale", day, day), _line(1, 2, "b", "sale", day, day), _line(2, 1, "a", "void", day, day)]
    second = [_line(1, 1, "a", "sale", day, day + dt.timedelta(days=20)), _line(3, 1, "b", "sale", day, day)]
    source, out = f"{scratch}/in", f"{scratch}/out"
    spark.createDataFrame(first, SCHEMA).coalesce(1).write.parquet(f"{source}/batch=1")
    got = {r["sku"]: (r["support"], r["receipts_seen"]) for r in stream_item_support(spark, source, out, spark.createDataFrame(first, SCHEMA).schema).collect()}
    assert got == {"a": (1, 2), "b": (1, 2)}
    spark.createDataFrame(second, SCHEMA).coalesce(1).write.parquet(f"{source}/batch=2")
    got = {r["sku"]: (r["support"], r["receipts_seen"]) for r in stream_item_support(spark, source, out, spark.createDataFrame(first, SCHEMA).schema).collect()}
    assert got == {"a": (1, 3), "b": (2, 3)}


def test_daily_support_drops_late_lines(spark, scratch):
    day = dt.datetime(2025, 5, 1, 23, 50)
    rows = [
        _line(1, 1, "a", "sale", day, day),
        _line(2, 1, "a", "sale", day, day + dt.timedelta(days=8)),
        _line(3, 1, "a", "sale", day + dt.timedelta(minutes=20), day + dt.timedelta(days=1)),
    ]
    source, out = f"{scratch}/in", f"{scratch}/out"
    frame = spark.createDataFrame(rows, SCHEMA)
    frame.coalesce(1).write.parquet(f"{source}/batch=1")
    got = {(r["day"], r["sku"]): r["support"] for r in stream_daily_item_support(spark, source, out, frame.schema).collect()}
    assert got == {(dt.date(2025, 5, 1), "a"): 1, (dt.date(2025, 5, 2), "a"): 1}


def test_refreshed_rules_follow_all_lines_and_survive_a_restart(spark, scratch):
    day = dt.datetime(2025, 5, 1, 12, 0)
    first = [_line(t, n, sku, "sale", day, day) for t in (1, 2) for n, sku in enumerate("ab", 1)]
    second = [_line(t, 1, "a", "sale", day, day) for t in (3, 4, 5, 6)]
    source, out = f"{scratch}/in", f"{scratch}/out"

    def refreshed():
        rules = stream_rules_refresh(spark, source, out, frame.schema, fraction=0.3)
        return {(tuple(r["antecedent"]), r["consequent"]): (r["support"], r["confidence"]) for r in rules.collect()}

    frame = spark.createDataFrame(first, SCHEMA)
    frame.coalesce(1).write.parquet(f"{source}/batch=1")
    assert refreshed() == {((), "a"): (2, 1.0), ((), "b"): (2, 1.0), (("a",), "b"): (2, 1.0), (("b",), "a"): (2, 1.0)}
    spark.createDataFrame(second, SCHEMA).coalesce(1).write.parquet(f"{source}/batch=2")
    expected = {((), "a"): (6, 1.0), (("b",), "a"): (2, 1.0)}
    assert refreshed() == expected
    assert refreshed() == expected  # nothing new arrived


def test_refreshes_build_on_landed_lines_and_ignore_resends(spark, scratch):
    day = dt.datetime(2025, 5, 1, 12, 0)
    later = day + dt.timedelta(days=9)
    batches = [
        [_line(t, n, sku, "sale", day, day) for t in (1, 2, 3) for n, sku in enumerate("ab", 1)],
        [_line(4, 1, "a", "sale", day, day), _line(5, 1, None, "void", day, day), _line(1, 1, "a", "sale", day, later)],
        # Receipt 3 is sent again, now without its second product.
        [_line(3, 2, "b", "void", day, later), _line(4, 2, "c", "sale", day, later), _line(4, 1, "a", "sale", day, day)],
    ]
    source, out = f"{scratch}/in", f"{scratch}/out"
    for n, rows in enumerate(batches):
        frame = spark.createDataFrame(rows, SCHEMA)
        frame.coalesce(1).write.parquet(f"{source}/batch={n}")
    tables = spark.catalog.listTables()
    rules = stream_rules_refresh(spark, source, out, frame.schema, fraction=0.4, max_files=1)
    assert {(tuple(r["antecedent"]), r["consequent"], r["support"], r["antecedent_support"]) for r in rules.collect()} == {
        ((), "a", 4, 5), (("a",), "b", 2, 4), (("b",), "a", 2, 2)
    }
    assert spark.catalog.listTables() == tables


def test_many_small_basket_files_share_a_micro_batch(spark, scratch):
    source, out = f"{scratch}/in", f"{scratch}/out"
    os.makedirs(source)
    for n in range(25):
        with open(f"{source}/{n}.csv", "w") as file:
            file.write("tea,milk,tea\nmilk\n")
    got = {r["item"]: (r["support"], r["lines_seen"]) for r in stream_basket_file_support(spark, source, out).collect()}
    assert got == {"tea": (25, 50), "milk": (50, 50)}
    assert [f for f in os.listdir(f"{out}/increments") if f.startswith("batch_id=")] == ["batch_id=0"]


def test_stream_state_is_kept_on_disk(spark, scratch):
    day = dt.datetime(2025, 5, 1, 12, 0)
    frame = spark.createDataFrame([_line(1, 1, "a", "sale", day, day)], SCHEMA)
    frame.write.parquet(f"{scratch}/in/batch=1")
    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    assert stream_item_support(spark, f"{scratch}/in", f"{scratch}/out", frame.schema).count() == 1
    with open(f"{scratch}/out/checkpoint/offsets/0") as log:
        assert "RocksDBStateStoreProvider" in log.read()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == before
