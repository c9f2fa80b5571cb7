"""Streaming jobs beside the ingest: topic capture, lake archive, running counts, offset ranges, first-seen.

All of them are checkpointed.  File sinks are exactly-once by Spark's sink
log; ``foreachBatch`` outputs overwrite their own ``batch_id`` partition, so
a replayed batch replaces what it wrote.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidemark.functions.timefmt import local_day
from tidemark.operators.archive import LAKE_PARTITIONS, split_tag
from tidemark.operators.ingest import judge_lines, with_fields
from tidemark.operators.traffic import FLAGS, HIT_ID, flag_keys, session_hits
from tidemark.sinks.event_tables import _overwrite
from tidemark.sources.topics import TOPIC_COLUMNS


def _trigger(trigger):
    return trigger or {"processingTime": "5 seconds"}


def capture_topics(source: DataFrame, path: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Append the topic rows (producer key dropped) to Parquet, exactly once."""
    return (source.select(*TOPIC_COLUMNS).writeStream.format("parquet").option("path", path)
            .option("checkpointLocation", checkpoint).trigger(**_trigger(trigger)).start())


def archive_stream(source: DataFrame, lake: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Append each strict line's payload under tenant/table_name/report_time of its raw folder day.

    The streaming text sink takes partition values as text, so the day is
    written as ``yyyy-MM-dd``; reading the lake with its schema gives a date again.
    """
    rows = split_tag(source).select(F.col("payload").alias("value"), "tenant", "table_name",
                                    F.date_format("report_day", "yyyy-MM-dd").alias("report_time"))
    return (rows.writeStream.format("text").partitionBy(*LAKE_PARTITIONS).option("path", lake)
            .option("checkpointLocation", checkpoint).trigger(**_trigger(trigger)).start())


def table_counts_stream(source: DataFrame, catalog: DataFrame, path: str, checkpoint: str,
                        trigger=None) -> StreamingQuery:
    """Running loaded-row counts per tenant, table and local event day; late rows update their own day.

    The counts live in the stream's state store; each batch writes the complete
    counts beside the earlier ones, and `current_counts` reads the newest, so
    readers never meet a gap.
    """
    loaded = with_fields(judge_lines(source, catalog))
    counts = (loaded.groupBy("tenant", "table_name", local_day(F.col("event_time")).alias("event_day"))
              .agg(F.count("*").alias("rows")))

    def each(batch: DataFrame, batch_id: int) -> None:
        _overwrite(batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")), path, ["batch_id"])

    return (counts.writeStream.outputMode("complete").foreachBatch(each)
            .option("checkpointLocation", checkpoint).trigger(**_trigger(trigger)).start())


def current_counts(spark: SparkSession, path: str) -> DataFrame:
    """The counts that the newest batch of `table_counts_stream` wrote."""
    counts = spark.read.schema("tenant string, table_name string, event_day date, rows bigint, batch_id bigint").parquet(path)
    newest = counts.agg(F.max("batch_id")).first()[0]
    return counts.where(F.col("batch_id") == newest).drop("batch_id")


def offset_ranges_stream(source: DataFrame, path: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Per micro-batch and topic partition: rows read and the offset range."""
    def each(batch: DataFrame, batch_id: int) -> None:
        ranges = (batch.groupBy("tenant", "kafka_partition")
                  .agg(F.count("*").alias("rows"), F.min("kafka_offset").alias("min_offset"),
                       F.max("kafka_offset").alias("max_offset"))
                  .withColumn("batch_id", F.lit(batch_id).cast("bigint")))
        _overwrite(ranges, path, ["batch_id"])

    return (source.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
            .trigger(**_trigger(trigger)).start())


ARRIVAL = ["kafka_ts", *HIT_ID]
HIT = ["uvid", "ssid", "sstime", "cip", "hit_day"]
KEY = ["flag", "day", "text"]


def earliest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The first arrival of every key in each batch of rows, so that a busy key sends few rows on."""
    for batch in batches:
        yield batch.sort_values(ARRIVAL).drop_duplicates(KEY)


def first_seen_stream(source: DataFrame, path: str, checkpoint: str, trigger=None, keep_days: float | None = None) -> StreamingQuery:
    """Flag each hit that is the first arrival of its visitor/session (per day), address or visitor (ever).

    An aggregation in Spark's state store knows the first arrival of every key.  Hits of one micro-batch count in order of
    ``kafka_ts``, partition and offset; a key seen in an earlier batch is never new, whatever the
    clock says.  A hit's own id is such a key too, so redelivered hits count once.  A replayed batch overwrites its own ``batch_id`` partition below ``path``.

    With ``keep_days``, hit ids and the keys of a day leave the state when so many days passed
    without them; addresses and visitors stay for ever.  Spark then goes on running batches to see
    what expired, so this is for streams that are never meant to end, not for ``availableNow``.
    """
    own = F.struct(F.lit("hit").alias("flag"), F.lit(None).cast("date").alias("day"), F.concat_ws(":", *HIT_ID).alias("text"))
    arrivals = session_hits(source, "kafka_ts").select(*ARRIVAL, "uvid", "ssid", "sstime", "cip", F.col("day").alias("hit_day"),
                           F.explode(F.concat(flag_keys(), F.array(own))).alias("key")).select(*ARRIVAL, *HIT, "key.*")
    rows = T.StructType([arrivals.schema[c] for c in [*KEY, *ARRIVAL, *HIT]])
    for_ever = {"newip", "newcust"}

    def judge(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        first = pd.concat(batches).sort_values(ARRIVAL).head(1)
        if not state.exists:
            state.update((True,))
            yield first[rows.names]
        if key[0] not in for_ever:
            state.setTimeoutDuration(int(keep_days * 86_400_000))

    if keep_days is None:
        # the current time is one and the same within a batch, so a key is new if its first batch is its last one
        hit_only = [F.when(F.col("flag") == "hit", F.col(c)).alias(c) for c in HIT]
        new = (arrivals.withColumn("batch_time", F.current_timestamp()).groupBy(*KEY)
               .agg(F.min(F.struct("batch_time", *ARRIVAL, *hit_only)).alias("first"), F.max("batch_time").alias("last"))
               .where(F.col("first.batch_time") == F.col("last")).select(*KEY, "first.*"))
    else:
        new = (arrivals.select(*rows.names).mapInPandas(earliest, rows).groupBy(*KEY)
               .applyInPandasWithState(judge, rows, "seen boolean", "update", GroupStateTimeout.ProcessingTimeTimeout))

    def each(batch: DataFrame, batch_id: int) -> None:
        hit = F.max(F.when(F.col("flag") == "hit", F.struct(*HIT))).alias("hit")
        flagged = batch.groupBy(*HIT_ID).agg(hit, *[F.max((F.col("flag") == f).cast("int")).alias(f) for f in FLAGS])
        _overwrite(flagged.select(*HIT_ID, "hit.*", F.lit(1).alias("pv"), *FLAGS, F.lit(batch_id).cast("bigint").alias("batch_id"))
                   .withColumnRenamed("hit_day", "day"), path, ["batch_id"])

    return (new.writeStream.outputMode("update").foreachBatch(each)
            .option("checkpointLocation", checkpoint).trigger(**_trigger(trigger)).start())
