"""What the jobs leave on disk: archive redo, one JSON file per folder, sorted CSV, adjacent statements."""

from __future__ import annotations

import datetime as dt
import glob
import os
import uuid

from pyspark.sql import functions as F

from tidemark.operators import archive, churn
from tidemark.operators.catalog import tenant_catalog
from tidemark.operators.ingest import insert_statements, spread_lines
from tidemark.plans.logs import replay_folders
from tidemark.sinks.exports import json_export_by, write_statements
from tidemark.sources.tables import load
from tidemark.sources.topics import TOPIC_TABLE_SCHEMA


def _lake_lines(spark, rows):
    # made-up raw lines: day of the month, source file, line
    return spark.createDataFrame([("t 1", 0, i, None, None, dt.date(2026, 3, day), file, value) for i, (day, file, value) in enumerate(rows)],
                                 TOPIC_TABLE_SCHEMA)


def _shown(spark, table):
    return {(r.report_time.day, r.table_name): r.value for r in spark.table(table).collect()}


def test_a_corrected_redo_replaces_its_day(spark, scratch):
    table = f"redo_{uuid.uuid4().hex}"
    both = [(1, "a", "coin_flow|1"), (1, "a", "old_flow|2"), (2, "a", "coin_flow|3"), (2, "a", "old_flow|4")]
    assert archive.archive_lines(_lake_lines(spark, both), scratch, table) == {"t 1": "ok"}
    files = glob.glob(f"{scratch}/**/part-*", recursive=True)
    corrected = _lake_lines(spark, [(1, "a", "coin_flow|9"), (1, "a", "bad line"), (2, "a", "coin_flow|8")])
    archive.archive_lines(corrected, scratch, table, days=["2026-03-01"])
    assert _shown(spark, table) == {(1, "coin_flow"): "9", (2, "coin_flow"): "3", (2, "old_flow"): "4"}
    archive.archive_lines(corrected.limit(0), scratch, table, days=["2026-03-01"])
    assert _shown(spark, table) == {(2, "coin_flow"): "3", (2, "old_flow"): "4"}
    assert all(os.path.exists(f) for f in files)


def test_a_redo_of_one_source_file_replaces_that_file(spark, scratch):
    table, odd = f"redo_{uuid.uuid4().hex}", "b 100%+it's.log"
    lines = _lake_lines(spark, [(1, "a.log", "coin_flow|1"), (1, odd, "coin_flow|2"), (2, odd, "old_flow|3")])
    archive.archive_lines(lines, scratch, table, by_source_file=True)
    assert {(r.source_file, r.table_name, r.value) for r in spark.table(table).collect()} == \
        {("a.log", "coin_flow", "1"), (odd, "coin_flow", "2"), (odd, "old_flow", "3")}
    archive.archive_lines(_lake_lines(spark, [(1, odd, "coin_flow|5"), (1, "a.log", "coin_flow|6")]), scratch, table,
                          source_files=[odd], by_source_file=True)
    assert {(r.source_file, r.value) for r in spark.table(table).collect()} == {("a.log", "1"), (odd, "5")}
    assert {(r.source_file, r.lines) for r in archive.lake_counts(spark, table).collect()} == {("a.log", 1), (odd, 1)}


def test_folders_of_a_small_lake_are_written_by_many_tasks(spark, scratch):
    lines = _lake_lines(spark, [(1 + i % 28, f"{i % 5}.log", f"coin_flow|{i}") for i in range(280)])
    archive.write_lake(archive.split_tag(lines), f"{scratch}/lake", by_source_file=True)
    files = glob.glob(f"{scratch}/lake/**/part-*", recursive=True)
    assert len({os.path.dirname(f) for f in files}) == 140
    assert len({os.path.basename(f).split("-")[1] for f in files}) >= min(28, spark.sparkContext.defaultParallelism)


def test_json_export_one_file_per_folder(spark, small, scratch):
    profile = load(spark, small, "player_profile")
    json_export_by(profile, f"{scratch}/json", "vip")
    json_export_by(profile, f"{scratch}/json", "vip")
    parts = glob.glob(f"{scratch}/json/vip=*/part-*")
    folders = {os.path.dirname(p) for p in parts}
    assert len(parts) == len(folders) == profile.select("vip").distinct().count()


def test_at_risk_csv_is_sorted(spark, medium, scratch):
    scored = churn.churn_scores(load(spark, medium, "active_player"), load(spark, medium, "login_flow"))
    churn.write_at_risk(scored, f"{scratch}/csv")
    rows = []
    for part in sorted(glob.glob(f"{scratch}/csv/part-*")):
        with open(part) as fh:
            rows += [tuple(int(x) for x in line.split(",")[:2][::-1]) for line in fh if line.strip()]
    assert rows and rows == sorted(rows)
    assert len(rows) == scored.where("prediction = 1").count()


def test_statements_of_a_table_are_adjacent(spark, small, scratch):
    statements = insert_statements(load(spark, small, "tslog_lines"),
                                   tenant_catalog(load(spark, small, "schema_columns")))
    write_statements(statements, f"{scratch}/sql")
    for folder in glob.glob(f"{scratch}/sql/tenant=*"):
        tables = []
        for part in sorted(glob.glob(f"{folder}/part-*")):
            with open(part) as fh:
                tables += [line.split("(", 1)[0][len("insert into "):] for line in fh]
        runs = [t for i, t in enumerate(tables) if i == 0 or tables[i - 1] != t]
        assert len(runs) == len(set(runs))


def test_a_large_table_spans_files_and_statements_escape_apostrophes(spark, scratch):
    # made-up log lines
    lines = spark.createDataFrame([("t1", 0, i, f"coin_flow|{i}|it%27s") for i in range(400)],
                                  "tenant string, kafka_partition int, kafka_offset bigint, value string")
    catalog = spark.createDataFrame([("t1", "coin_flow", ["event_time", "note"], ["bigint", "varchar"], 2, None)],
                                    "tenant string, table_name string, columns array<string>, data_types array<string>, "
                                    "n_columns int, table_created timestamp")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_statements(insert_statements(lines, catalog), f"{scratch}/sql")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    parts = sorted(glob.glob(f"{scratch}/sql/tenant=t1/part-*"))
    found = [line for part in parts for line in open(part).read().splitlines()]
    assert len(parts) > 1
    assert found == [f"insert into coin_flow(`event_time`,`note`) values ('{i}','it\\'s');" for i in range(400)]


def test_a_replay_keeps_no_large_file_in_one_piece(spark, scratch):
    # made-up log lines, all of them rejected
    day = dt.date(2026, 3, 2)
    lines = spark.createDataFrame([("t1", 0, i, dt.datetime(2026, 3, 2), day, f"bad line {i}") for i in range(4000)],
                                  "tenant string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, report_day date, value string")
    catalog = spark.createDataFrame([("t1", "coin_flow", ["event_time"], ["bigint"], 1, None)],
                                    "tenant string, table_name string, columns array<string>, data_types array<string>, "
                                    "n_columns int, table_created timestamp")
    pieces = spread_lines(lines.coalesce(1), most_rows=100).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in pieces) == 4000 and max(r["count"] for r in pieces) < 200

    targets = replay_folders(spark, lines.repartition(4), catalog, f"{scratch}/replay")
    assert len(glob.glob(f"{targets.audit}/tenant=t1/report_day={day}/part-*")) == 1
    assert spark.read.parquet(targets.audit).count() == 4000
