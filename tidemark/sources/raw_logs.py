"""The raw log lake as text folders: ``<root>/<tenant>_tslog/reportTime=<yyyy-MM-dd>/<file>``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timefmt import DEFAULT_RUN_DATE, yesterday


def read_raw_folder(spark: SparkSession, root: str, tenant: str, day=None) -> DataFrame:
    """Every line of one tenant-day folder (default: yesterday of the run date), with its file name.

    Only that folder is listed and read.  LF, CR and CRLF all end a line,
    so a carriage return never survives as part of a line.
    """
    day = day or yesterday(DEFAULT_RUN_DATE)
    folder = f"{root.rstrip('/')}/{tenant}_tslog/reportTime={day}"
    return (spark.read.text(folder)
            .select(F.lit(tenant).alias("tenant"), F.lit(str(day)).cast("date").alias("report_day"),
                    F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1).alias("source_file"),
                    F.col("value")))


def read_raw_lake(spark: SparkSession, root: str, tenant: str) -> DataFrame:
    """All days of one tenant's raw folders; ``report_day`` comes from the folder name."""
    folder = f"{root.rstrip('/')}/{tenant}_tslog"
    lines = spark.read.schema("value string, reportTime date").option("basePath", folder).text(folder)
    return lines.select(F.lit(tenant).alias("tenant"), F.col("reportTime").alias("report_day"),
                        F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1).alias("source_file"),
                        "value")
