"""The tenants' log topics as streaming DataFrames.

On a cluster the topics are Kafka topics, one per tenant.  The same rows can
also come from a folder of Parquet files shaped like the topic table
(``tslog_lines``); both give ``tenant, kafka_partition, kafka_offset,
kafka_ts, value`` with a declared schema.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.catalog import bounded_broadcast

TOPIC_TABLE_SCHEMA = ("tenant string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, "
                      "msg_key string, report_day date, source_file string, value string")
WEB_HITS_SCHEMA = "kafka_partition int, kafka_offset bigint, kafka_ts timestamp, value string"
POSITIONS_SCHEMA = "tenant string, kafka_partition int, kafka_offset bigint"
TOPIC_COLUMNS = ["tenant", "kafka_partition", "kafka_offset", "kafka_ts", "value"]


def starting_offsets(positions: DataFrame, topics: dict[str, str], partitions: int) -> str:
    """Kafka's ``startingOffsets`` for topics of ``partitions`` partitions each: after the saved positions, else the earliest (-2)."""
    saved = {(r.tenant, r.kafka_partition): r.kafka_offset + 1 for r in positions.collect()}
    return json.dumps({topic: {str(p): saved.get((tenant, p), -2) for p in range(partitions)} for topic, tenant in topics.items()})


def kafka_topics(spark: SparkSession, servers: str, topics: dict[str, str], starting: str = "earliest",
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to several tenant topics in one stream; ``topics`` maps topic name to tenant.

    ``starting`` is ``earliest``, ``latest`` or what `starting_offsets` makes of saved positions.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", ",".join(topics)).option("startingOffsets", starting))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    tenant = F.coalesce(*[F.when(F.col("topic") == t, F.lit(n)) for t, n in topics.items()])
    return reader.load().select(tenant.alias("tenant"), F.col("partition").alias("kafka_partition"),
                                F.col("offset").alias("kafka_offset"), F.col("timestamp").alias("kafka_ts"),
                                F.col("value").cast("string").alias("value"))


def file_topics(spark: SparkSession, folder: str, tenants=None,
                max_files_per_trigger: int | None = None, schema: str = TOPIC_TABLE_SCHEMA,
                start: DataFrame | dt.datetime | None = None) -> DataFrame:
    """Topic rows from Parquet files in ``folder``, oldest file first.

    ``start`` is the producer time to begin at, or a table of saved positions: then each partition
    goes on after the offset saved for it, and one without is read from its earliest.
    """
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.load(folder)
    if tenants is not None and "tenant" in df.columns:
        df = df.where(F.col("tenant").isin(list(tenants)))
    if isinstance(start, DataFrame):
        saved = start.groupBy("tenant", "kafka_partition").agg(F.max("kafka_offset").alias("saved_offset"))
        df = df.join(bounded_broadcast(saved), ["tenant", "kafka_partition"], "left") \
            .where(F.coalesce(F.col("kafka_offset") > F.col("saved_offset"), F.lit(True))).drop("saved_offset")
    elif start is not None:
        df = df.where(F.col("kafka_ts") >= F.lit(start))
    return df
