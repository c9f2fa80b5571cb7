"""Streaming jobs run over the topic table as a file stream, drained with an ``availableNow`` trigger.

The same job functions take a Kafka source on a cluster
(``tidemark.sources.topics.kafka_topics``) and a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.catalog import tenant_catalog
from tidemark.session import job_dir
from tidemark.sources.tables import load, table_path
from tidemark.sources.topics import TOPIC_COLUMNS, file_topics
from tidemark.streaming import jobs
from tidemark.streaming.ingest import IngestTargets, run_to_end, saved_positions, start_ingest

DRAIN = {"availableNow": True}
TENANTS = ["zqgf", "zqqd", "lmgf", "lmqd"]
INGEST_COLUMNS = ["tenant", "table_name", "kafka_partition", "kafka_offset", "event_time", "fields"]
INGEST_SCHEMA = ("tenant string, table_name string, kafka_partition int, kafka_offset bigint, event_time bigint, "
                 "fields map<string,string>, batch_id bigint")


def topic_source(spark: SparkSession, root: str, tenants=None, start=None) -> DataFrame:
    """The topic table as a stream, whether it is one file or a folder of them.

    Spark takes a plain path for a folder, but opens whatever a pattern matches.
    """
    return file_topics(spark, table_path(root, "tslog_lines").removesuffix("t") + "[t]", tenants=tenants, start=start)


def topic_stream(spark: SparkSession, root: str, tenants=TENANTS, start=None) -> DataFrame:
    """The tenants' topics from the earliest offset, a producer time or saved positions (``start``)."""
    base = job_dir(spark, "topic_stream")
    run_to_end(jobs.capture_topics(topic_source(spark, root, tenants, start), f"{base}/out", f"{base}/ckpt", DRAIN))
    return spark.read.parquet(f"{base}/out").select(*TOPIC_COLUMNS)


def run_ingest(spark: SparkSession, source: DataFrame, catalog_loader, base: str, trigger=None,
               refresh_by_day: bool = False, timed: bool = False) -> IngestTargets:
    targets = IngestTargets(f"{base}/out")
    run_to_end(start_ingest(spark, source, catalog_loader, targets, f"{base}/ckpt", trigger or DRAIN,
                            refresh_by_day=refresh_by_day, timed=timed))
    return targets


def read_ingested(spark: SparkSession, targets: IngestTargets) -> DataFrame:
    return spark.read.schema(INGEST_SCHEMA).parquet(targets.log).select(*INGEST_COLUMNS)


def stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    def catalog():
        return tenant_catalog(load(spark, root, "schema_columns"))
    targets = run_ingest(spark, topic_source(spark, root), catalog, job_dir(spark, "stream_ingest"))
    return read_ingested(spark, targets)


def take_over(spark: SparkSession, root: str, positions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ingest what comes after an earlier consumer's ``positions``: the loaded rows, and the positions reached."""
    targets = run_ingest(spark, topic_source(spark, root, start=positions), lambda: tenant_catalog(load(spark, root, "schema_columns")),
                         job_dir(spark, "takeover"))
    return read_ingested(spark, targets), saved_positions(spark, targets, positions)


def ingest_throughput(spark: SparkSession, root: str, interval: float = 5.0) -> DataFrame:
    """Lines per second of each micro-batch of the ingest, and whether it ends within the trigger's ``interval``."""
    targets = run_ingest(spark, topic_source(spark, root), lambda: tenant_catalog(load(spark, root, "schema_columns")),
                         job_dir(spark, "ingest_throughput"), timed=True)
    timings = spark.read.schema("batch_id bigint, lines bigint, loaded bigint, seconds double").parquet(targets.timings)
    return timings.select("batch_id", "lines", "loaded", "seconds", (F.col("lines") / F.col("seconds")).alias("lines_per_second"),
                          (F.col("seconds") <= interval).alias("on_time"))


def stream_archive(spark: SparkSession, root: str) -> DataFrame:
    base = job_dir(spark, "stream_archive")
    run_to_end(jobs.archive_stream(topic_source(spark, root), f"{base}/lake", f"{base}/ckpt", DRAIN))
    lake = spark.read.schema("value string, tenant string, table_name string, report_time string").text(f"{base}/lake")
    return lake.select("tenant", "table_name", F.col("report_time").cast("date").alias("report_day"),
                       F.col("value").alias("payload"))


def stream_table_counts(spark: SparkSession, root: str) -> DataFrame:
    base = job_dir(spark, "stream_table_counts")
    catalog = tenant_catalog(load(spark, root, "schema_columns"))
    run_to_end(jobs.table_counts_stream(topic_source(spark, root), catalog, f"{base}/out", f"{base}/ckpt", DRAIN))
    return jobs.current_counts(spark, f"{base}/out")
