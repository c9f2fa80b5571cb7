"""Streams over small files equal the batch results, across a stop and restart on the same checkpoint."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import shutil
import tempfile
import time
from collections import Counter

from pyspark.sql import functions as F

from tidemark.operators import archive, ingest, traffic
from tidemark.operators.catalog import tenant_catalog
from tidemark.plans import streams
from tidemark.sinks import event_tables
from tidemark.sources.topics import POSITIONS_SCHEMA, TOPIC_TABLE_SCHEMA, WEB_HITS_SCHEMA, file_topics, starting_offsets
from tidemark.streaming import jobs
from tidemark.streaming.ingest import IngestTargets, run_to_end, start_ingest

CATALOG = ("table_schema string, table_name string, column_name string, ordinal_position int, data_type string, "
           "column_default string, table_created timestamp")


def _catalog(spark):
    made = dt.datetime(2026, 3, 2, 15, 59, 59)
    rows = [("t1", "coin_flow", c, i, t, None, made) for i, (c, t) in
            enumerate([("pid", "bigint"), ("event_time", "bigint"), ("account_id", "bigint"), ("note", "varchar")], 1)]
    rows += [("t1", "old_flow", "event_time", 1, "bigint", None, dt.datetime(2025, 1, 1))]
    return spark.createDataFrame(rows, CATALOG)


def _lines(spark):
    # Made-up topic rows over three local days, with a repeat delivery and some bad lines.
    base = dt.datetime(2026, 3, 1, 12)
    vals = ["coin_flow|1772370000|5|a", "coin_flow|1772370001|6|b%20c", "old_flow|1772370002", "bad line",
            "coin_flow|1772456400|7|x", "coin_flow|1772456400|7|x", "old_flow|1772542800|9", "coin_flow|", None,
            "coin_flow|1772542801|8|100%"]
    rows = [("t1", 0, i, base + dt.timedelta(hours=10 * i), str(i), dt.date(2026, 3, 1 + i // 4), "f.log", v)
            for i, v in enumerate(vals)]
    rows[5] = rows[4]
    return spark.createDataFrame(rows, TOPIC_TABLE_SCHEMA)


def _spool(df, folder, chunks):
    os.makedirs(folder, exist_ok=True)
    for i, part in enumerate(chunks):
        tmp = f"{folder}.tmp{i}"
        df.where(F.col("kafka_offset").isin(part)).coalesce(1).write.parquet(tmp)
        target = f"{folder}/chunk-{i}.parquet"
        shutil.move(glob.glob(f"{tmp}/part-*.parquet")[0], target)
        os.utime(target, (1_000_000 + i, 1_000_000 + i))


def test_ingest_restart_equals_batch(spark, scratch):
    lines, catalog = _lines(spark), tenant_catalog(_catalog(spark))
    spool, targets = f"{scratch}/spool", IngestTargets(f"{scratch}/out")
    _spool(lines, spool, [[0, 1, 2], [3, 4]])

    def run():
        src = file_topics(spark, spool, max_files_per_trigger=1, schema=TOPIC_TABLE_SCHEMA)
        run_to_end(start_ingest(spark, src, lambda: catalog, targets, f"{scratch}/ckpt", {"availableNow": True}))

    run()
    _spool(lines, f"{scratch}/spool2", [[5, 6, 7], [8, 9]])
    for f in sorted(glob.glob(f"{scratch}/spool2/*.parquet")):
        shutil.move(f, f"{spool}/late-{os.path.basename(f)}")
        os.utime(f"{spool}/late-{os.path.basename(f)}", None)
    run()
    cols = ["tenant", "table_name", "kafka_partition", "kafka_offset", "event_time", "fields"]

    def key(r):
        return (*r[:-1], tuple(sorted(r[-1].items())))

    got = Counter(key(r) for r in spark.read.parquet(targets.log).select(*cols).collect())
    want = Counter(key(r) for r in ingest.loaded_rows(lines, catalog).select(*cols).collect())
    assert got == want and sum(got.values()) == 7
    counts = spark.read.parquet(targets.metrics).groupBy("tenant").agg(F.sum("accepted")).first()
    assert counts[1] == 7
    assert spark.read.parquet(targets.metrics).select("batch_id").distinct().count() == 4
    typed = event_tables.read_event_table(spark, targets.log, "t1", "coin_flow",
                                          ["event_time", "account_id", "note"], ["bigint", "bigint", "varchar"])
    assert typed.where("note = 'b c'").count() == 1 and dict(typed.dtypes)["account_id"] == "bigint"
    assert typed.count() == 5 and typed.where("note = '100%'").count() == 1
    reasons = Counter(r.reason for r in spark.read.parquet(targets.audit).collect())
    assert reasons == Counter({"malformed": 2, "empty_payload": 1, "decode_error": 1})


def test_catalog_refresh_by_local_day(spark, scratch):
    lines, catalog = _lines(spark), tenant_catalog(_catalog(spark))
    spool, targets = f"{scratch}/spool", IngestTargets(f"{scratch}/out")
    _spool(lines, spool, [[0, 1, 2, 3], [4, 5, 6, 7, 8, 9]])
    src = file_topics(spark, spool, max_files_per_trigger=1, schema=TOPIC_TABLE_SCHEMA)
    run_to_end(start_ingest(spark, src, lambda: catalog, targets, f"{scratch}/ckpt", {"availableNow": True},
                            refresh_by_day=True))
    days = {(r.table_name, str(r.day)): (r.loaded, r.not_yet_known) for r in
            spark.read.parquet(targets.day_metrics).groupBy("table_name", "day")
            .agg(F.sum("loaded").alias("loaded"), F.sum("not_yet_known").alias("not_yet_known")).collect()}
    # coin_flow exists from the local midnight starting 2026-03-03; earlier rows are not yet known.
    assert days[("coin_flow", "2026-03-01")] == (0, 1)
    assert days[("coin_flow", "2026-03-02")] == (0, 1)
    assert days[("coin_flow", "2026-03-03")] == (2, 0)


def test_first_seen_stream_equals_batch_on_ordered_input(spark, scratch):
    rows = []
    for i in range(12):
        ms = 1_772_300_000_000 + i * 3_600_000
        uv, ss, ip = f"00{i % 3}", f"s{i % 4}", f"10.0.0.{i % 5}"
        rows.append((0, i, dt.datetime(2026, 3, 1) + dt.timedelta(hours=i), "|".join(
            ["/", "p", "t", "u", "s", "c", "l", "0", "1", "", "r", "", "ua", uv, f"{ss}_0_{ms}", ip])))
    rows.append(rows[3])
    hits = spark.createDataFrame(rows, WEB_HITS_SCHEMA)
    spool = f"{scratch}/spool"
    _spool(hits, spool, [list(range(0, 5)), list(range(5, 9))])
    state = f"{scratch}/state"

    def run():
        src = file_topics(spark, spool, max_files_per_trigger=1, schema=WEB_HITS_SCHEMA)
        run_to_end(jobs.first_seen_stream(src, state, f"{scratch}/ckpt", {"availableNow": True}))

    run()
    _spool(hits, f"{scratch}/more", [list(range(9, 12)) + [3]])
    shutil.move(glob.glob(f"{scratch}/more/*.parquet")[0], f"{spool}/z.parquet")
    run()
    cols = ["kafka_partition", "kafka_offset", "pv", "uv", "vv", "newip", "newcust"]
    got = sorted(tuple(r) for r in spark.read.parquet(state).select(*cols).collect())
    want = sorted(tuple(r) for r in traffic.first_seen_flags(hits.drop("kafka_ts")).select(*cols).collect())
    assert got == want


def test_archive_and_counts_streams(spark, scratch):
    lines, catalog = _lines(spark), tenant_catalog(_catalog(spark))
    spool = f"{scratch}/spool"
    _spool(lines, spool, [[0, 1, 2, 3, 4], [5, 6, 7, 8, 9]])
    src = file_topics(spark, spool, max_files_per_trigger=1, schema=TOPIC_TABLE_SCHEMA)
    run_to_end(jobs.archive_stream(src, f"{scratch}/lake", f"{scratch}/ck1", {"availableNow": True}))
    lake = spark.read.schema("value string, tenant string, table_name string, report_time string").text(f"{scratch}/lake")
    got = Counter((r.tenant, r.table_name, r.report_time, r.value) for r in lake.collect())
    want = Counter((r.tenant, r.table_name, str(r.report_day), r.payload) for r in archive.split_tag(lines).collect())
    assert got == want
    src = file_topics(spark, spool, max_files_per_trigger=1, schema=TOPIC_TABLE_SCHEMA)
    run_to_end(jobs.table_counts_stream(src, catalog, f"{scratch}/counts", f"{scratch}/ck2", {"availableNow": True}))
    counts = {(r.table_name, str(r.event_day)): r.rows for r in jobs.current_counts(spark, f"{scratch}/counts").collect()}
    assert counts == {("coin_flow", "2026-03-01"): 2, ("old_flow", "2026-03-01"): 1, ("coin_flow", "2026-03-02"): 2,
                      ("old_flow", "2026-03-03"): 1, ("coin_flow", "2026-03-03"): 1}


def test_topics_start_where_told(spark, scratch):
    lines = _lines(spark).unionByName(_lines(spark).where("kafka_offset < 3").withColumn("kafka_partition", F.lit(1)))
    lines.coalesce(1).write.parquet(f"{scratch}/topic")
    plan = lambda start: topics_from(spark, scratch, start)
    every = {(p, o) for p in (0, 1) for o in range(10 if p == 0 else 3)} - {(0, 5)}
    assert plan(None) == every
    saved = spark.createDataFrame([("t1", 0, 3), ("t1", 0, 6), ("t2", 1, 9)], POSITIONS_SCHEMA)
    assert plan(saved) == {(p, o) for p, o in every if p == 1 or o > 6}
    assert plan(saved.limit(0)) == every
    assert plan(dt.datetime(2026, 3, 2)) == {(p, o) for p, o in every if o >= 2}
    assert json.loads(starting_offsets(saved.where("kafka_offset > 3"), {"log-1": "t1", "log-2": "t2"}, 2)) == \
        {"log-1": {"0": 7, "1": -2}, "log-2": {"0": -2, "1": 10}}


def topics_from(spark, scratch, start):
    out = tempfile.mkdtemp(dir=scratch)
    run_to_end(jobs.capture_topics(file_topics(spark, f"{scratch}/topic", start=start), f"{out}/rows", f"{out}/ckpt", {"availableNow": True}))
    return {(r.kafka_partition, r.kafka_offset) for r in spark.read.parquet(f"{out}/rows").collect()}


def test_keys_of_past_days_leave_the_state(spark, scratch):
    at = dt.datetime(2026, 3, 1)
    line = "|".join(["/", "p", "t", "u", "s", "c", "l", "0", "1", "", "r", "", "ua", "001", "s1_0_1772300000000", "10.0.0.1"])
    spark.createDataFrame([(0, 1, at, line), (0, 2, at, line)], WEB_HITS_SCHEMA).write.parquet(f"{scratch}/hits")
    source = file_topics(spark, f"{scratch}/hits", schema=WEB_HITS_SCHEMA)
    query = jobs.first_seen_stream(source, f"{scratch}/flags", f"{scratch}/ckpt", {"processingTime": "0 seconds"}, keep_days=1e-6)
    try:
        deadline, kept = time.monotonic() + 90, []
        while time.monotonic() < deadline and kept[-1:] != [2]:
            kept += [p.stateOperators[0].numRowsTotal for p in query.recentProgress[-1:] if p.stateOperators]
            time.sleep(0.5)
    finally:
        query.stop()
    assert kept[-1] == 2  # the address and the visitor


def _tables_of_several_files(spark, root):
    _lines(spark).repartition(3).write.parquet(f"{root}/tslog_lines.parquet")
    _catalog(spark).write.parquet(f"{root}/schema_columns.parquet")
    return root


def test_take_over_reads_a_topic_table_of_several_files(spark, scratch):
    saved = spark.createDataFrame([("t1", 0, 3)], POSITIONS_SCHEMA)
    rows, reached = streams.take_over(spark, _tables_of_several_files(spark, scratch), saved)
    assert sorted(r.kafka_offset for r in rows.collect()) == [4, 4, 6, 9]
    assert [tuple(r) for r in reached.collect()] == [("t1", 0, 9)]


def test_throughput_counts_every_file_of_the_topic_table(spark, scratch):
    timings = streams.ingest_throughput(spark, _tables_of_several_files(spark, scratch))
    assert tuple(timings.agg(F.sum("lines"), F.sum("loaded")).first()) == (10, 7)


def test_archive_stream_takes_every_file_of_the_topic_table(spark, scratch):
    lake = streams.stream_archive(spark, _tables_of_several_files(spark, scratch))
    assert sorted(r.payload for r in lake.collect()) == sorted(r.payload for r in archive.split_tag(_lines(spark)).collect())


def test_ingest_loads_every_file_of_the_topic_table(spark, scratch):
    rows = streams.stream_ingest(spark, _tables_of_several_files(spark, scratch))
    assert sorted(r.kafka_offset for r in rows.collect()) == [0, 1, 2, 4, 4, 6, 9]


def test_running_counts_cover_every_file_of_the_topic_table(spark, scratch):
    counts = streams.stream_table_counts(spark, _tables_of_several_files(spark, scratch))
    assert {(r.table_name, r.rows) for r in counts.groupBy("table_name").agg(F.sum("rows").alias("rows")).collect()} == \
        {("coin_flow", 5), ("old_flow", 2)}


def test_topics_hold_every_file_of_the_topic_table(spark, scratch):
    rows = streams.topic_stream(spark, _tables_of_several_files(spark, scratch), tenants=["t1"])
    assert sorted(r.kafka_offset for r in rows.collect()) == [0, 1, 2, 3, 4, 4, 6, 7, 8, 9]


def test_first_seen_keys_live_in_an_aggregation(spark, scratch):
    line = "|".join(["/", "p", "t", "u", "s", "c", "l", "0", "1", "", "r", "", "ua", "001", "s1_0_1772300000000", "10.0.0.1"])
    # the second file holds a hit with an earlier clock, which is no first arrival any more
    hits = spark.createDataFrame([(0, 1, dt.datetime(2026, 3, 2), line), (0, 2, dt.datetime(2026, 3, 1), line)], WEB_HITS_SCHEMA)
    _spool(hits, f"{scratch}/hits", [[1], [2]])
    source = file_topics(spark, f"{scratch}/hits", schema=WEB_HITS_SCHEMA, max_files_per_trigger=1)
    query = jobs.first_seen_stream(source, f"{scratch}/flags", f"{scratch}/ckpt", {"availableNow": True})
    run_to_end(query)
    flags = spark.read.parquet(f"{scratch}/flags").select("kafka_offset", "pv", "uv", "vv", "newip", "newcust")
    assert sorted(tuple(r) for r in flags.collect()) == [(1, 1, 1, 1, 1, 1), (2, 1, 0, 0, 0, 0)]
    # Spark's own aggregation keeps the keys: no Python function is called for each of them
    assert {o.operatorName for p in query.recentProgress for o in p.stateOperators} == {"stateStoreSave"}
