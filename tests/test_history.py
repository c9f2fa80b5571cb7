"""History cells, upserts, lookups and scans on small made-up rows."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tidemark.operators import history

SNAP = ("day date, account_id bigint, uid string, channel_id string, register_time bigint, pay_amount double, "
        "today_pay_amount double, factor int, energy_factor int, gold bigint, pay_gold bigint, diamond bigint, "
        "lottery bigint, energy bigint, level int, vip int, red_packet double, bankruptcy_num int, room_id int, "
        "fire_times bigint, online_time double")


def _snap(spark, rows):
    return spark.createDataFrame(rows, SNAP)


def _row(day, account, channel="ch1", pay=0.0, gold=5):
    return (dt.date.fromisoformat(day), account, "u1", channel, 1700000000, pay, 0.0, 3, 4, gold, 6, 7, 8, 9, 10,
            2, 0.5, 0, None, 11, 12.5)


def test_cell_key_and_json(spark):
    rows = [_row("2026-03-01", 136305), _row("2026-03-01", 123456789012, None, 1234567.5),
            _row("2026-03-02", 7, "ch2", 12345678.0)]
    cells = {(c.row_key, c.qualifier): c.value for c in history.history_cells(_snap(spark, rows)).collect()}
    assert ("1700000000_ch1_00000136305", "2026-03-01") in cells
    assert ("1700000000_null_123456789012", "2026-03-01") in cells
    value = cells[("1700000000_null_123456789012", "2026-03-01")]
    assert " " not in value
    record = json.loads(value)
    assert list(record) == [n for n, _ in history.CELL_FIELDS]
    assert record["payAmount"] == "1234567.5" and record["channelId"] is None and record["roomId"] is None
    assert record["date"] == "2026-03-01" and record["fire_times"] == "11" and record["redPacket"] == "0.5"
    assert json.loads(cells[("1700000000_ch2_00000000007", "2026-03-02")])["payAmount"] == "12345678.0"


def test_upsert_latest_write_wins_and_other_days_stay(spark, scratch):
    store = f"{scratch}/store"
    old = spark.createDataFrame(
        [("k1", "active_info", "2026-03-01", "old", dt.datetime(2026, 3, 1, 1)),
         ("k1", "active_info", "2026-03-01", "older", dt.datetime(2026, 2, 1, 1)),
         ("k2", "active_info", "2026-02-01", "keep", dt.datetime(2026, 2, 1, 1))],
        "row_key string, family string, qualifier string, value string, written_at timestamp")
    history.write_store(old, store)
    new = spark.createDataFrame([("k1", "active_info", "2026-03-01", "new"), ("k3", "active_info", "2026-03-01", "n3")],
                                "row_key string, family string, qualifier string, value string")
    assert history.upsert(spark, store, new) == ["2026-03-01"]
    after = {(r.row_key, r.qualifier): r.value for r in history.latest_cells(history.read_store(spark, store)).collect()}
    assert after == {("k1", "2026-03-01"): "new", ("k3", "2026-03-01"): "n3", ("k2", "2026-02-01"): "keep"}
    history.upsert(spark, store, new)
    again = {(r.row_key, r.qualifier): r.value for r in history.latest_cells(history.read_store(spark, store)).collect()}
    assert again == after


def test_lookup_half_open_and_range_scan_bounds(spark):
    cells = spark.createDataFrame(
        [("1772_a", "active_info", "2026-03-01", '{"vip":"1"}', dt.datetime(2026, 3, 1)),
         ("1772_a", "active_info", "2026-03-01", '{"vip":"2"}', dt.datetime(2026, 3, 2)),
         ("1772_a", "active_info", "2026-03-03", '{"vip":"3"}', dt.datetime(2026, 3, 3)),
         ("1773", "active_info", "2026-03-01", '{"vip":"4"}', dt.datetime(2026, 3, 1))],
        "row_key string, family string, qualifier string, value string, written_at timestamp")
    got = {(r.row_key, r.qualifier): r.vip for r in history.lookup(cells, "2026-03-01", "2026-03-03").collect()}
    assert got == {("1772_a", "2026-03-01"): "2", ("1773", "2026-03-01"): "4"}
    assert history.lookup(cells, "2026-03-01", "2026-03-01").count() == 0
    assert history.range_scan(cells, "1772", "1773").count() == 3
    assert history.range_scan(cells, "1772", "1772").count() == 0
    assert history.range_scan(cells, "1772", "1774", "_a$").count() == 3
    wide = history.wide_view(cells).where(F.col("row_key") == "1772_a").first()
    assert wide.days == 2 and wide.cells["2026-03-01"] == '{"vip":"2"}'


def test_backfill_twice_gives_the_same_store(spark, scratch):
    store = f"{scratch}/store"
    history.write_store(spark.createDataFrame(
        [], "row_key string, family string, qualifier string, value string, written_at timestamp"), store)
    snap = _snap(spark, [_row("2026-03-01", 1), _row("2026-03-02", 1, gold=99), _row("2026-03-05", 2)])
    history.backfill(spark, store, snap, "2026-03-01", "2026-03-05")
    first = sorted((r.row_key, r.qualifier, r.value) for r in
                   history.latest_cells(history.read_store(spark, store)).collect())
    history.backfill(spark, store, snap, "2026-03-01", "2026-03-05")
    second = sorted((r.row_key, r.qualifier, r.value) for r in
                    history.latest_cells(history.read_store(spark, store)).collect())
    assert first == second and [q for _, q, _ in first] == ["2026-03-01", "2026-03-02"]


def _cells(spark, rows):
    return spark.createDataFrame(rows, "row_key string, family string, qualifier string, value string")


def test_upsert_over_other_cells_writes_only_its_days(spark, scratch):
    base = _cells(spark, [("k1", "f", "2026-03-01", "a"), ("k2", "f", "2026-03-02", "b")]).selectExpr("*", "timestamp'2026-03-01 00:00:00' as written_at")
    store = f"{scratch}/store"
    assert history.upsert(spark, store, _cells(spark, [("k3", "f", "2026-03-02", "c")]), base=base) == ["2026-03-02"]
    assert os.listdir(glob.glob(f"{store}/data/run=*")[0] + "/qualifier=2026-03-02") and len(glob.glob(f"{store}/data/*/qual*")) == 1
    assert {r.row_key for r in history.read_store(spark, store, base).collect()} == {"k1", "k2", "k3"}
    assert {r.row_key for r in history.read_store(spark, store, base, ["2026-03-01"]).collect()} == {"k1"}


def test_files_of_a_dead_writer_are_not_read(spark, scratch):
    store = f"{scratch}/store"
    history.upsert(spark, store, _cells(spark, [("k1", "f", "2026-03-01", "a")]))
    table = history.open_store(spark, store)
    version = table.version()
    table.write(_cells(spark, [("k1", "f", "2026-03-01", "lost")]).selectExpr("*", "current_timestamp() as written_at"))
    assert [r.value for r in history.read_store(spark, store).collect()] == ["a"]
    history.upsert(spark, store, _cells(spark, [("k1", "f", "2026-03-01", "b")]))
    assert [r.value for r in table.read(version).collect()] == ["a"]
    with pytest.raises(RuntimeError):
        table.commit(version)


def test_a_lookup_skips_files_without_its_keys(spark, scratch):
    store = f"{scratch}/store"
    cells = spark.range(40_000).selectExpr("format_string('%08d', id * 7 % 40000) row_key", "'f' family", "'2026-03-01' qualifier",
                                           "sha2(string(id), 512) value", "current_timestamp() written_at")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        history.write_store(cells, store)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    wanted = [f"{k:08d}" for k in range(20_000, 20_012)]
    groups = [pq.ParquetFile(f).metadata.row_group(0).column(0) for f in glob.glob(f"{store}/data/*/*/part-*")]
    assert len(groups) > 4 and sum(g.statistics.min <= wanted[-1] and g.statistics.max >= wanted[0] for g in groups) <= 2
    found = history.with_keys(history.read_store(spark, store), spark.createDataFrame([(k,) for k in [*wanted, "none", None]], "row_key string"))
    assert sorted(r.row_key for r in found.collect()) == wanted
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [Or(" in plan or "Or(In(row_key" in plan
    assert history.with_keys(found, spark.createDataFrame([], "row_key string")).count() == 0
