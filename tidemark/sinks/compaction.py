"""Merging the small files of the ingest into event tables kept by tenant, table and event day.

The ingest leaves a folder for every tenant, table and micro-batch.  Compaction moves the rows of
new batches into one folder for each event day, sorted by tenant and table, so that a table of a
day is a few row groups of large files.  Late rows come as further files of their day; a day with
many such files is merged.  The version file also tells which batches were taken, and by which
files they are known: a batch that was replayed since has other files, and replaces its own rows.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timefmt import local_day, local_midnight
from tidemark.sinks.event_tables import wide_columns
from tidemark.sinks.snapshots import SnapshotStore, Version

ROW_SCHEMA = ("tenant string, table_name string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, "
              "event_time bigint, raw boolean, batch_id bigint")


def event_day(event_time: Column) -> Column:
    """The local date of an event, null without a time or outside the years 1 to 9999."""
    first, end = local_midnight("0001-01-01"), local_midnight("9999-12-31") + 86400
    return F.when((event_time >= first) & (event_time < end), local_day(event_time))


def compacted_tables(spark: SparkSession, path: str, catalog: DataFrame) -> SnapshotStore:
    """The compacted event tables below ``path``, with a typed column for each column of the catalog."""
    typed = "".join(f", `{c}__{t}` {t}" for c, t in wide_columns(catalog))
    return SnapshotStore(spark, path, f"{ROW_SCHEMA}{typed}, event_day date", ["event_day"])


def batch_files(events: DataFrame) -> dict[str, int]:
    """A checksum over the names of every batch's files; a batch written anew has new names."""
    names = defaultdict(list)
    for file in events.inputFiles():
        names[re.search(r"/batch_id=(-?\d+)/", unquote(file))[1]].append(file.rsplit("/", 1)[1])
    return {batch: zlib.crc32("\n".join(sorted(found)).encode()) for batch, found in names.items()}


def compact_events(events_path: str, tables: SnapshotStore, most_files: int = 8) -> int:
    """Take all batches that are new or were replayed since; how many there were.

    Only days that hold rows of replayed batches, or have rows from ``most_files`` compactions, are
    written anew.  Nothing changes when there is nothing to take.
    """
    spark, before = tables.spark, tables.version()
    stored = [f for f in tables.schema if f.name != "event_day"]
    events = spark.read.schema(",".join(f"`{f.name}` {f.dataType.simpleString()}" for f in stored)).parquet(events_path)
    files, known = batch_files(events), before.notes.get("batches", {})
    changed = [batch for batch, names in files.items() if known.get(batch) != names]
    if not changed:
        return 0
    fresh = events.where(F.col("batch_id").isin([int(b) for b in changed])) if known else events
    fresh = fresh.withColumn("event_day", event_day(F.col("event_time")))

    replayed = [int(b) for b in changed if b in known]
    merged = {partition for partition, folders in before.folders.items() if len(folders) >= most_files}
    if replayed:
        days = tables.read(before).where(F.col("batch_id").isin(replayed)).select("event_day").distinct().collect()
        merged |= {f"event_day={day or '__HIVE_DEFAULT_PARTITION__'}" for (day,) in days}
    old = tables.read(before, merged).where(~F.col("batch_id").isin(replayed)) if merged else None
    rows = fresh.select(*tables.schema.names).unionByName(old) if merged else fresh
    order = ["event_day", "tenant", "table_name"]
    written = tables.write(rows.repartitionByRange(*order, "event_time").sortWithinPartitions(*order, "event_time"))

    folders = {p: f for p, f in before.folders.items() if p not in merged}
    for partition, folder in written.items():
        folders[partition] = [*folders.get(partition, []), folder]
    tables.commit(Version(before.number, folders, {"batches": known | files}))
    return len(changed)


def filled_columns(tables: SnapshotStore) -> Column:
    """How many of a row's catalog columns hold a value."""
    typed = [F.col(f"`{name}`").isNotNull() for name in tables.schema.names if "__" in name]
    return F.size(F.filter(F.array(*typed), lambda filled: filled))
