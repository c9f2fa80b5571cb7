"""The raw-log lake: payloads split by tenant, table and day, written as text.

The archive never consults the catalog of event tables: every strict line is kept, unknown
tables included.  Each run writes all tenants at once into a folder of its own, and the lake's
table then points at it for the days (or source files) that the run covers.  Partitions that the
run no longer has any line for leave the table, so a corrected rerun replaces its days as a whole
and touches nothing else.  Files of replaced runs stay until the storage's own rules remove them.
"""

from __future__ import annotations

import logging
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.lines import payload_of, strict_line, tag_of

log = logging.getLogger(__name__)

LAKE_PARTITIONS = ["tenant", "table_name", "report_time"]
LAKE_SCHEMA = "value string, tenant string, table_name string, report_time date"
FILE_LAKE_SCHEMA = LAKE_SCHEMA + ", source_file string"


def split_tag(lines: DataFrame) -> DataFrame:
    """Strict lines cut at the first pipe into ``table_name`` and the untouched ``payload``."""
    value = F.col("value")
    return (lines.where(strict_line(value))
            .withColumn("table_name", tag_of(value))
            .withColumn("payload", payload_of(value)))


def raw_folder(lines: DataFrame, tenant: str, day) -> DataFrame:
    """One tenant-day folder of the raw lake: its non-NULL lines, pruned at the scan."""
    return lines.where((F.col("tenant") == tenant) & (F.col("report_day") == F.lit(str(day)).cast("date"))
                       & F.col("value").isNotNull())


def write_lake(rows: DataFrame, folder: str, by_source_file: bool = False, most_rows: int = 200_000) -> None:
    """Write ``payload`` text under tenant/table_name/report_time[/source_file] of a new folder.

    A lake is many small folders, and creating one takes longer than writing its lines.  So the lines
    are dealt out by day to all cores, however few bytes they are; the hash of the payload lets a hot
    folder (one table can hold a third of the lines) go on in the next task.
    """
    parts = LAKE_PARTITIONS + (["source_file"] if by_source_file else [])
    pieces = max(4 * rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // most_rows))
    (rows.select(F.col("payload").alias("value"), "tenant", "table_name",
                 F.col("report_day").alias("report_time"), *(["source_file"] if by_source_file else []))
     .repartitionByRange(pieces, "report_time", *[p for p in parts if p != "report_time"], F.xxhash64("value"))
     .write.partitionBy(*parts).text(folder))


def written_folders(spark: SparkSession, run: str, keys: list[str]) -> list[dict[str, str]]:
    """The partitions below a written folder, by their files' names alone: the text of each key, and ``folder``."""
    files = spark.read.option("recursiveFileLookup", True).text(run).inputFiles()
    folders = sorted({unquote(file).rsplit("/", 1)[0] for file in files})
    return [{key: unquote(part.split("=", 1)[1]) for key, part in zip(keys, folder.split("/")[-len(keys):])} | {"folder": folder}
            for folder in folders]


def folder_counts(lake: DataFrame) -> DataFrame:
    """Per written folder: archived lines and payload characters."""
    keys = [c for c in lake.columns if c != "value"]
    return lake.groupBy(*keys).agg(F.count("*").alias("lines"), F.sum(F.length("value")).cast("bigint").alias("payload_chars"))


def archive_lines(lines: DataFrame, lake: str, table: str, days=None, source_files=None,
                  by_source_file: bool = False) -> dict[str, str]:
    """Archive raw folders and let ``table`` show them in place of what it had for them.

    The run covers the chosen report days and source files, all when None.  Returns each
    tenant's status, ``ok`` or the error text; on an error the table stays as it was.
    """
    spark = lines.sparkSession
    chosen = lines.where(F.col("value").isNotNull())
    if days is not None:
        chosen = chosen.where(F.col("report_day").isin([F.lit(str(d)).cast("date") for d in days]))
    if source_files is not None:
        chosen = chosen.where(F.col("source_file").isin(list(source_files)))
    tenants = sorted(r[0] for r in chosen.select("tenant").distinct().collect())
    run = f"{lake.rstrip('/')}/run-{uuid.uuid4().hex}"
    schema = FILE_LAKE_SCHEMA if by_source_file else LAKE_SCHEMA
    try:
        write_lake(split_tag(chosen), run, by_source_file)
        show_partitions(spark, table, lake, schema, written_folders(spark, run, _keys(schema)), days, source_files)
        outcome = "ok"
    except Exception as exc:
        log.exception("archive run %s failed", run)
        outcome = f"failed: {exc}"
    return dict.fromkeys(tenants, outcome)


def _keys(schema: str) -> list[str]:
    return [c.split()[0] for c in schema.split(", ")[1:]]


def _spec(row: dict, keys: list[str]) -> str:
    text = lambda value: str(value).replace("\\", "\\\\").replace("'", "\\'")
    return "PARTITION (" + ", ".join(f"{k}='{text(row[k])}'" for k in keys) + ")"


def show_partitions(spark: SparkSession, table: str, lake: str, schema: str, written: list, days=None, source_files=None) -> None:
    """Point the partitions of an external text table at newly written folders.

    Partitions of the covered days and source files that were not written again leave the table.
    The list of partitions is metadata (tenants x tables x days), so it is worked on here.
    """
    keys = _keys(schema)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({schema}) USING text PARTITIONED BY ({', '.join(keys)}) LOCATION '{lake}'")
    covered = spark.sql(f"SHOW PARTITIONS {table}").select(
        *[partition_value(k).alias(k) for k in keys]).where(
        (F.col("report_time").isin([str(d) for d in days]) if days is not None else F.lit(True))
        & (F.col("source_file").isin(list(source_files)) if source_files is not None else F.lit(True))).collect()
    for i in range(0, len(covered), 500):
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS " + ", ".join(_spec(r.asDict(), keys) for r in covered[i:i + 500]))
    for i in range(0, len(written), 500):
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS " + " ".join(
            f"{_spec(r, keys)} LOCATION '{r['folder']}'" for r in written[i:i + 500]))


def partition_value(key: str):
    """The value of one key in a line of ``SHOW PARTITIONS``, where special characters are escaped."""
    return F.url_decode(F.replace(F.regexp_extract("partition", f"(?:^|/){key}=([^/]*)", 1), F.lit("+"), F.lit("%2B")))


def lake_counts(spark: SparkSession, table: str) -> DataFrame:
    """Archived lines and payload characters of every partition that the lake's table shows."""
    return folder_counts(spark.table(table)).withColumnRenamed("report_time", "report_day")


def registered_partitions(spark: SparkSession, table: str) -> DataFrame:
    """The table's partitions, each with its path by name."""
    tenant, name, day = (partition_value(k) for k in LAKE_PARTITIONS)
    return (spark.sql(f"SHOW PARTITIONS {table}")
            .select(tenant.alias("tenant"), name.alias("table_name"), day.cast("date").alias("report_day"),
                    F.concat_ws("/", tenant, name, F.concat(F.lit("report_time="), day)).alias("location")))
