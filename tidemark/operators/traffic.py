"""Web traffic: parsing tracking hits and flagging first-seen visitors, sessions and addresses.

First-seen flags avoid a window per key: one hot visitor or address can send
a large share of all hits, and a window would put all of them in one task.
Instead every hit is exploded into its four (flag, key) pairs and a
``min`` aggregation (partially aggregated before the shuffle) finds each
key's first hit id.  The flags then join back on the hit id, which is unique
and evenly spread.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timefmt import local_day

FLAGS = ["uv", "vv", "newip", "newcust"]
HIT_ID = ["kafka_partition", "kafka_offset"]


def web_hit_table(hits: DataFrame) -> DataFrame:
    """Page, visitor, session and address fields of every hit with a value; nothing is decoded."""
    f = F.split("value", r"\|", -1)
    s = F.split(F.get(f, 14), "_", -1)
    return (hits.where(F.col("value").isNotNull())
            .select(*HIT_ID, F.get(f, 0).alias("url"), F.get(f, 1).alias("urlname"),
                    F.get(f, 13).alias("uvid"), F.get(s, 0).alias("ssid"), F.get(s, 1).alias("sscount"),
                    F.get(s, 2).alias("sstime"), F.get(f, 15).alias("cip")))


def session_hits(hits: DataFrame, *extra: str) -> DataFrame:
    """Hits with all 16 fields and a well-formed ``ssid_sscount_sstime`` session field; ``extra`` columns are kept."""
    f = F.split("value", r"\|", -1)
    s = F.split(F.get(f, 14), "_", -1)
    sstime = F.get(s, 2)
    ok = (F.col("value").isNotNull() & (F.size(f) >= 16) & (F.size(s) == 3)
          & sstime.rlike(r"\A[+-]?[0-9]+\z") & sstime.try_cast("bigint").isNotNull())
    return (hits.where(ok)
            .select(*HIT_ID, *extra, F.get(f, 13).alias("uvid"), F.get(s, 0).alias("ssid"),
                    sstime.try_cast("bigint").alias("sstime"), F.get(f, 15).alias("cip"))
            .withColumn("day", local_day(F.floor(F.col("sstime") / 1000))))


def usable_hits(hits: DataFrame) -> DataFrame:
    """The distinct ``session_hits``: redelivered ones count once."""
    return session_hits(hits).dropDuplicates(HIT_ID)


def flag_keys():
    def key(flag, day, text):
        return F.struct(F.lit(flag).alias("flag"), day.alias("day"), text.alias("text"))
    none = F.lit(None).cast("date")
    return F.array(key("uv", F.col("day"), F.col("uvid")), key("vv", F.col("day"), F.col("ssid")),
                   key("newip", none, F.col("cip")), key("newcust", none, F.col("uvid")))


def first_hit_ids(hits: DataFrame, order=("sstime", "kafka_partition", "kafka_offset")) -> DataFrame:
    """For each flag, the ids of the hits that come first for their key, as 0/1 columns."""
    firsts = (hits.select(F.struct(*order).alias("_o"), F.explode(flag_keys()).alias("_k"))
              .groupBy("_k").agg(F.min("_o").alias("_first")))
    return (firsts.select(*[F.col(f"_first.{c}").alias(c) for c in HIT_ID], F.col("_k.flag").alias("flag"))
            .groupBy(*HIT_ID)
            .agg(*[F.max((F.col("flag") == f).cast("int")).alias(f) for f in FLAGS]))


def first_seen_flags(hits: DataFrame) -> DataFrame:
    """Per distinct usable hit: pv = 1 and the four first-seen flags, ordered by sstime then hit id."""
    usable = usable_hits(hits)
    return (usable.join(first_hit_ids(usable), HIT_ID, "left")
            .select(*HIT_ID, "uvid", "ssid", "sstime", "cip", "day", F.lit(1).alias("pv"),
                    *[F.coalesce(F.col(f), F.lit(0)).alias(f) for f in FLAGS]))


def hourly_stats(flags: DataFrame) -> DataFrame:
    """Sums of the flags per clock hour (hour boundaries agree between UTC and UTC+8)."""
    hour = (F.floor(F.col("sstime") / 3_600_000) * 3600).cast("bigint")
    return flags.groupBy(hour.alias("hour_start")).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ["pv", *FLAGS]])


def approx_daily_visitors(hits: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact hits and HyperLogLog++ distinct visitors and addresses per day (relative SD ``rsd``)."""
    return usable_hits(hits).groupBy("day").agg(
        F.count("*").alias("hits"),
        F.approx_count_distinct("uvid", rsd).alias("visitors"),
        F.approx_count_distinct("cip", rsd).alias("addresses"))


def web_sessions(hits: DataFrame) -> DataFrame:
    """Per visitor session of the distinct usable hits: hits, first and last ``sstime`` and duration in ms."""
    return (usable_hits(hits).groupBy("uvid", "ssid")
            .agg(F.count("*").alias("hits"), F.min("sstime").alias("first_sstime"),
                 F.max("sstime").alias("last_sstime"))
            .withColumn("duration_ms", F.col("last_sstime") - F.col("first_sstime")))
