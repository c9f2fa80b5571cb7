"""Jobs over the raw log topics and the column catalog.

Each function takes a session and the folder holding the tables and returns
the job's result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.lines import has_pipe, loose_line, strict_line
from tidemark.functions.timefmt import DEFAULT_RUN_DATE, yesterday
from tidemark.operators import catalog as cat
from tidemark.operators import ingest, telemetry
from tidemark.operators.archive import raw_folder
from tidemark.operators.archive import split_tag as split_lines
from tidemark.session import job_dir
from tidemark.sinks import event_tables
from tidemark.sinks.exports import write_statements
from tidemark.sources.tables import load
from tidemark.streaming.ingest import IngestTargets, process_batch, CatalogCache

ID = ["tenant", "kafka_partition", "kafka_offset"]


def _lines(spark, root):
    return load(spark, root, "tslog_lines")


def _catalog(spark, root):
    return cat.tenant_catalog(load(spark, root, "schema_columns"))


def valid_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each raw line judged by the strict, loose and has-pipe rules."""
    v = F.col("value")
    return _lines(spark, root).select(*ID, strict_line(v).alias("strict"), loose_line(v).alias("loose"),
                                      has_pipe(v).alias("has_pipe"))


def split_tag(spark: SparkSession, root: str) -> DataFrame:
    return split_lines(_lines(spark, root)).select(
        "tenant", "report_day", "kafka_partition", "kafka_offset", "table_name", "payload")


def column_catalog(spark: SparkSession, root: str) -> DataFrame:
    return (cat.column_catalog(load(spark, root, "schema_columns"))
            .select("table_schema", "table_name", "columns", F.col("n_columns").cast("int"), "has_pid"))


def keyed_catalog(spark: SparkSession, root: str) -> DataFrame:
    return cat.keyed_catalog(load(spark, root, "schema_columns"))


def player_day_from_logs(spark: SparkSession, root: str) -> DataFrame:
    """Daily activity figures per player, rebuilt from the log lines."""
    return telemetry.player_days(_lines(spark, root), _catalog(spark, root))


def bind_fields(spark: SparkSession, root: str) -> DataFrame:
    return ingest.bind_fields(_lines(spark, root), _catalog(spark, root)).withColumn(
        "ordinal", F.col("ordinal").cast("int"))


def ingest_audit(spark: SparkSession, root: str) -> DataFrame:
    return ingest.ingest_audit(_lines(spark, root), _catalog(spark, root))


def typed_value_quality(spark: SparkSession, root: str) -> DataFrame:
    return ingest.typed_value_quality(_lines(spark, root), _catalog(spark, root))


def field_count_drift(spark: SparkSession, root: str) -> DataFrame:
    return ingest.field_count_drift(_lines(spark, root), _catalog(spark, root))


def insert_script_export(spark: SparkSession, root: str) -> DataFrame:
    """Statements written as text, one file set per tenant, each table's statements adjacent."""
    statements = ingest.insert_statements(_lines(spark, root), _catalog(spark, root))
    write_statements(statements, job_dir(spark, "insert_script_export"))
    return statements


def ordered_preview(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    return _lines(spark, root).orderBy(*ID).limit(n)


def raw_log_scan(spark: SparkSession, root: str, tenant: str = "zqgf", day=None) -> DataFrame:
    """One tenant-day folder; the day defaults to yesterday of the run date."""
    day = day or yesterday(DEFAULT_RUN_DATE)
    return raw_folder(_lines(spark, root), tenant, day).select("source_file", "value")


def offset_gaps(spark: SparkSession, root: str) -> DataFrame:
    return telemetry.offset_gaps(_lines(spark, root))


def top_line_accounts(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    return telemetry.top_line_accounts(_lines(spark, root), n)


def _loaded(spark, root):
    judged = ingest.judge_lines(_lines(spark, root), _catalog(spark, root))
    return ingest.with_fields(judged)


def late_line_report(spark: SparkSession, root: str, late_after: int = 300) -> DataFrame:
    return telemetry.late_line_report(_loaded(spark, root), late_after)


def approx_ingest_delay(spark: SparkSession, root: str) -> DataFrame:
    return telemetry.approx_delay_quantiles(_loaded(spark, root))


def replay_folders(spark: SparkSession, lines: DataFrame, catalog: DataFrame, out: str,
                   folders: list[tuple[str, str]] | None = None) -> IngestTargets:
    """Reload raw lake folders (tenant, report_day) with the ingest rules.

    The event dataset is partitioned by tenant, table and ``report_day``, and
    the audit by tenant and ``report_day``; a replay overwrites exactly the
    partitions of the folders it reads, so each tenant-day folder is
    reloaded as a unit and replaying it again changes nothing.  All chosen
    folders go through one pass and one write.
    """
    if folders is not None:
        keys = spark.createDataFrame([(t, str(d)) for t, d in folders], "tenant string, day string") \
            .select("tenant", F.col("day").cast("date").alias("report_day"))
        lines = lines.join(cat.bounded_broadcast(keys), ["tenant", "report_day"], "left_semi")
    targets = IngestTargets(out)
    judged = ingest.judge_lines(ingest.spread_lines(lines), catalog).persist()
    try:
        event_tables.write_events(ingest.with_fields(judged), targets.log, catalog, "report_day")
        audit = (judged.withColumn("reason", ingest.audit_reason(judged)).where(F.col("reason").isNotNull())
                 .select("tenant", "kafka_partition", "kafka_offset", "reason", "value", "report_day")
                 .hint("rebalance", "tenant", "report_day"))
        (audit.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("tenant", "report_day").parquet(targets.audit))
    finally:
        judged.unpersist()
    return targets


def batch_replay_load(spark: SparkSession, root: str) -> DataFrame:
    targets = replay_folders(spark, _lines(spark, root), _catalog(spark, root), job_dir(spark, "batch_replay"))
    return (event_tables.read_events(spark, targets.log)
            .groupBy("tenant", "report_day", "table_name")
            .agg(F.count("*").alias("loaded"), F.count_if("raw").alias("raw_rows")))


def multi_table_sink(spark: SparkSession, root: str) -> DataFrame:
    """One mixed batch (the whole topic table) appended to every tenant table it touches, in one write.

    Returns, per tenant table written, its rows and typed column count, read
    back from the written event dataset.
    """
    catalog = _catalog(spark, root)
    targets = IngestTargets(job_dir(spark, "multi_table_sink"))
    process_batch(spark, _lines(spark, root), 0, CatalogCache(lambda: catalog), targets)
    return event_tables.table_row_counts(spark, targets.log, catalog)
