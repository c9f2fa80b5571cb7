"""Streaming ingest of the tenants' log topics into their event tables.

Every micro-batch goes through ``foreachBatch``: it is judged once against
the broadcast catalog, persisted, and then written as the event dataset
(bound fields plus typed columns of every tenant table, one write), the
audit of rejected and flagged lines, and per-tenant counts.  All outputs are partitioned by ``batch_id`` and a batch overwrites
only its own partition, so a batch replayed after a failure replaces what
it wrote before: together with the checkpoint this gives each input row
exactly once in the file outputs.  (A JDBC target stays at-least-once
unless the database deduplicates.)

With ``refresh_by_day`` the catalog is reloaded when a batch brings a new
local date, without restarting the stream, and each row only sees tables
created before the local midnight that starts its day.
"""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass
from typing import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.timefmt import LOCAL_OFFSET_HOURS, local_day_of_ts
from tidemark.operators.ingest import audit_reason, judge_lines, spread_lines, with_fields
from tidemark.sinks import event_tables
from tidemark.sources.topics import POSITIONS_SCHEMA

log = logging.getLogger(__name__)

DEFAULT_TRIGGER = {"processingTime": "5 seconds"}


@dataclass
class IngestTargets:
    """Output folders of one ingest deployment."""
    root: str

    @property
    def log(self) -> str:
        return f"{self.root}/events"

    @property
    def audit(self) -> str:
        return f"{self.root}/audit"

    @property
    def metrics(self) -> str:
        return f"{self.root}/batch_counts"

    @property
    def positions(self) -> str:
        return f"{self.root}/positions"

    @property
    def timings(self) -> str:
        return f"{self.root}/batch_timings"

    @property
    def day_metrics(self) -> str:
        return f"{self.root}/catalog_day_counts"


class CatalogCache:
    """The catalog the stream uses, reloaded when the business date moves on."""

    def __init__(self, loader: Callable[[], DataFrame]):
        self.loader = loader
        self.day = None
        self.catalog = None

    def for_days(self, days) -> DataFrame:
        newest = max(days) if days else None
        if self.catalog is None or (newest is not None and (self.day is None or newest > self.day)):
            if self.catalog is not None:
                self.catalog.unpersist()
            self.catalog = self.loader().persist()
            self.day = newest
            log.info("catalog loaded for business date %s", newest)
        return self.catalog


def _as_of_midnight():
    day = local_day_of_ts(F.col("kafka_ts"))
    return F.unix_date(day).cast("bigint") * 86400 - LOCAL_OFFSET_HOURS * 3600


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, catalogs: CatalogCache,
                  targets: IngestTargets, refresh_by_day: bool = False, jdbc: dict | None = None, timed: bool = False) -> None:
    """Land one micro-batch; with ``jdbc`` (url, properties) the tenant tables also get the rows.

    With ``timed`` the batch's lines, loaded lines and seconds go to ``targets.timings``.
    """
    began = time.monotonic()
    days = []
    if refresh_by_day:
        days = [r[0] for r in batch.select(local_day_of_ts(F.col("kafka_ts")).alias("d")).distinct().collect()]
    catalog = catalogs.for_days(days)
    if "report_day" not in batch.columns:
        batch = batch.withColumn("report_day", local_day_of_ts(F.col("kafka_ts")))
    as_of = _as_of_midnight() if refresh_by_day else None
    judged = judge_lines(spread_lines(batch), catalog, as_of).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    judged = judged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        loaded = with_fields(judged)
        event_tables.write_events(loaded, targets.log, catalog, "batch_id")
        if jdbc:
            present = [(r.tenant, r.table_name) for r in loaded.select("tenant", "table_name").distinct().collect()]
            event_tables.write_event_tables_jdbc(spark, targets.log, catalog, present, jdbc["url"],
                                                 jdbc.get("properties", {}), "batch_id", batch_id)
        audit = (judged.withColumn("reason", audit_reason(judged)).where(F.col("reason").isNotNull())
                 .select("tenant", "kafka_partition", "kafka_offset", "reason", "value", "batch_id"))
        event_tables.write_audit(audit, targets.audit, "batch_id")
        counts = loaded.groupBy("tenant", "batch_id").agg(F.count("*").alias("accepted"))
        event_tables.write_metrics(counts, targets.metrics, "batch_id")
        reached = judged.groupBy("tenant", "kafka_partition", "batch_id").agg(F.max("kafka_offset").alias("kafka_offset"))
        event_tables.write_metrics(reached, targets.positions, "batch_id")
        if refresh_by_day:
            known_later = (judged.where(F.col("reason") == "unknown_table")
                           .select("tenant", "kafka_partition", "kafka_offset"))
            day_counts = (loaded.select("tenant", "table_name", local_day_of_ts(F.col("kafka_ts")).alias("day"),
                                        F.lit(1).alias("loaded"), F.lit(0).alias("not_yet_known"))
                          .unionByName(
                              with_fields(judge_lines(batch.join(known_later,
                                                                 ["tenant", "kafka_partition", "kafka_offset"],
                                                                 "left_semi"), catalog))
                              .select("tenant", "table_name", local_day_of_ts(F.col("kafka_ts")).alias("day"),
                                      F.lit(0).alias("loaded"), F.lit(1).alias("not_yet_known")))
                          .groupBy("tenant", "table_name", "day")
                          .agg(F.sum("loaded").cast("bigint").alias("loaded"),
                               F.sum("not_yet_known").cast("bigint").alias("not_yet_known"))
                          .withColumn("batch_id", F.lit(batch_id).cast("bigint")))
            event_tables.write_metrics(day_counts, targets.day_metrics, "batch_id")
        if timed:
            seconds = time.monotonic() - began
            lines = judged.groupBy("batch_id").agg(F.count("*").alias("lines"), F.count_if(F.col("reason").isNull()).alias("loaded"))
            event_tables.write_metrics(lines.withColumn("seconds", F.lit(seconds)), targets.timings, "batch_id")
    finally:
        judged.unpersist()


def saved_positions(spark: SparkSession, targets: IngestTargets, earlier: DataFrame | None = None) -> DataFrame:
    """The last offset read of every tenant and partition, by this ingest or the consumer ``earlier``."""
    own = spark.read.schema(f"{POSITIONS_SCHEMA}, batch_id bigint").parquet(targets.positions).drop("batch_id")
    return (own if earlier is None else own.unionByName(earlier)) \
        .groupBy("tenant", "kafka_partition").agg(F.max("kafka_offset").alias("kafka_offset"))


def start_ingest(spark: SparkSession, source: DataFrame, catalog_loader: Callable[[], DataFrame],
                 targets: IngestTargets, checkpoint: str, trigger: dict | None = None,
                 refresh_by_day: bool = False, jdbc: dict | None = None, timed: bool = False) -> StreamingQuery:
    """Start the ingest stream; ``trigger`` defaults to a 5-second processing-time trigger."""
    catalogs = CatalogCache(catalog_loader)

    def each(batch: DataFrame, batch_id: int) -> None:
        process_batch(spark, batch, batch_id, catalogs, targets, refresh_by_day, jdbc, timed)

    return (source.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or DEFAULT_TRIGGER)).start())


def run_to_end(query: StreamingQuery) -> None:
    """Block until an ``availableNow`` query has drained its input."""
    query.awaitTermination()
    if query.exception():
        raise RuntimeError(str(query.exception()))
