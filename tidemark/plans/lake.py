"""Jobs that build and maintain the raw-log lake."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import archive
from tidemark.session import job_dir
from tidemark.sources.tables import load


def _lines(spark, root):
    return load(spark, root, "tslog_lines")


def build_lake(spark: SparkSession, lines: DataFrame, by_source_file: bool = False) -> tuple[str, str]:
    """Archive all lines into a new lake; its folder and the table that shows it."""
    lake, table = job_dir(spark, "lake"), f"tslog_archive_{uuid.uuid4().hex[:10]}"
    redo(lines, lake, table, by_source_file=by_source_file)
    return lake, table


def redo(lines: DataFrame, lake: str, table: str, **chosen) -> None:
    """Archive the chosen days or files of ``lines``; a tenant that fails stops the job."""
    failed = {t: s for t, s in archive.archive_lines(lines, lake, table, **chosen).items() if s != "ok"}
    if failed:
        raise RuntimeError(f"archive failed: {failed}")


def daily_archive(spark: SparkSession, root: str, days=None) -> DataFrame:
    lines = _lines(spark, root)
    if days is not None:
        lines = lines.where(F.col("report_day").isin([F.lit(str(d)).cast("date") for d in days]))
    return archive.lake_counts(spark, build_lake(spark, lines)[1])


def archive_by_source_file(spark: SparkSession, root: str) -> DataFrame:
    """Archive split per source file, then redo one file alone: its folders are replaced, others untouched."""
    lines = _lines(spark, root)
    lake, table = build_lake(spark, lines, by_source_file=True)
    first = lines.agg(F.min("source_file")).first()[0]
    if first is not None:
        redo(lines, lake, table, source_files=[first], by_source_file=True)
    return archive.lake_counts(spark, table)


def register_archive_partitions(spark: SparkSession, root: str) -> DataFrame:
    return archive.registered_partitions(spark, build_lake(spark, _lines(spark, root))[1])


def overwrite_day_partition(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Archive every day, then one day again over the same lake; that day is replaced, not doubled."""
    lines = _lines(spark, root)
    lake, table = build_lake(spark, lines)
    day = day or lines.agg(F.max("report_day")).first()[0]
    redo(lines, lake, table, days=[day])
    return archive.lake_counts(spark, table)
