"""Compacted event tables hold the rows of the ingest, whatever the order of compactions and replays."""

from __future__ import annotations

import datetime as dt
import glob
from collections import Counter

from pyspark.sql import functions as F

from tidemark.operators.catalog import tenant_catalog
from tidemark.sinks import compaction
from tidemark.sources.topics import TOPIC_TABLE_SCHEMA
from tidemark.streaming.ingest import CatalogCache, IngestTargets, process_batch

COLUMNS = [("pid", "bigint"), ("event_time", "bigint"), ("gold", "int"), ("note", "varchar")]
DAY = 1_772_380_800  # 2026-03-02 00:00 local time


def _catalog(spark):
    rows = [("t1", table, c, i, t, None, dt.datetime(2026, 1, 1)) for table in ("coin_flow", "old_flow") for i, (c, t) in enumerate(COLUMNS, 1)]
    return tenant_catalog(spark.createDataFrame(rows, "table_schema string, table_name string, column_name string, ordinal_position int, "
                                                      "data_type string, column_default string, table_created timestamp"))


def _batch(spark, first, values):
    # made-up log lines
    at = dt.datetime(2026, 3, 2)
    return spark.createDataFrame([("t1", 0, first + i, at, None, at.date(), "f", v) for i, v in enumerate(values)], TOPIC_TABLE_SCHEMA)


def _rows(tables):
    return Counter((r.table_name, str(r.event_day), r.kafka_offset, r.event_time, r.filled) for r in
                   tables.read().withColumn("filled", compaction.filled_columns(tables)).collect())


BATCHES = [[f"coin_flow|{DAY}|5|a", f"old_flow|{DAY - 1}||b", "coin_flow|x|y|"], [f"coin_flow|{DAY + 5}|5|100%"] * 2,
           [f"coin_flow|{DAY - 1}|late", f"coin_flow|{2**62}|1|c"], ["bad line"], [f"old_flow|{DAY + 86400}|7"]]
WANT = Counter({("coin_flow", "2026-03-02", 0, DAY, 3): 1, ("old_flow", "2026-03-01", 1, DAY - 1, 2): 1, ("coin_flow", "None", 2, None, 0): 1,
                ("coin_flow", "2026-03-02", 10, DAY + 5, 3): 1, ("coin_flow", "2026-03-02", 11, DAY + 5, 3): 1,
                ("coin_flow", "2026-03-01", 20, DAY - 1, 1): 1, ("coin_flow", "None", 21, 2**62, 3): 1, ("old_flow", "2026-03-03", 40, DAY + 86400, 2): 1})


def test_compaction_keeps_every_row(spark, scratch):
    catalog = _catalog(spark)
    targets, cache = IngestTargets(f"{scratch}/out"), CatalogCache(lambda: catalog)
    step, once = (compaction.compacted_tables(spark, f"{scratch}/{name}", catalog) for name in ("step", "once"))
    for number, values in enumerate(BATCHES):
        process_batch(spark, _batch(spark, 10 * number, values), number, cache, targets)
        compaction.compact_events(targets.log, step, most_files=2)
    assert compaction.compact_events(targets.log, once) == 4 and _rows(once) == _rows(step) == WANT
    files = glob.glob(f"{scratch}/once/data/**/part-*", recursive=True)
    assert compaction.compact_events(targets.log, once) == 0 and glob.glob(f"{scratch}/once/data/**/part-*", recursive=True) == files

    process_batch(spark, _batch(spark, 10, [f"coin_flow|{DAY - 86400}|5|changed"]), 1, cache, targets)
    for tables in (once, step):
        assert compaction.compact_events(targets.log, tables) == 1
        replaced = Counter({k: n for k, n in WANT.items() if k[2] // 10 != 1}) + Counter({("coin_flow", "2026-03-01", 10, DAY - 86400, 3): 1})
        assert _rows(tables) == replaced
    assert once.read().where(F.col("note__string") == "changed").count() == 1
