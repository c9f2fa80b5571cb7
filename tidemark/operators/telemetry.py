"""Operational metrics over the log topics and the player tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.timefmt import as_date, local_day, local_midnight
from tidemark.operators.ingest import judge_lines, value_fits, with_fields


def offset_gaps(lines: DataFrame) -> DataFrame:
    """Per topic partition: rows, offset range, distinct messages, redeliveries and offsets never seen.

    Offsets are first reduced per (tenant, partition, offset), so a hot
    partition shuffles one row per distinct offset and map task, not every copy.
    """
    per_offset = lines.groupBy("tenant", "kafka_partition", "kafka_offset").agg(F.count("*").alias("copies"))
    return (per_offset.groupBy("tenant", "kafka_partition")
            .agg(F.sum("copies").alias("rows"), F.min("kafka_offset").alias("min_offset"),
                 F.max("kafka_offset").alias("max_offset"), F.count("*").alias("messages"))
            .withColumn("repeats", F.col("rows") - F.col("messages"))
            .withColumn("missing", F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")))


def with_delay(loaded: DataFrame) -> DataFrame:
    """Loaded rows with a known event time, and their arrival delay in whole seconds."""
    return (loaded.where(F.col("event_time").isNotNull())
            .withColumn("delay", F.unix_seconds("kafka_ts") - F.col("event_time")))


def late_line_report(loaded: DataFrame, late_after: int = 300) -> DataFrame:
    d = F.col("delay")
    return (with_delay(loaded).groupBy("tenant", "table_name", "report_day")
            .agg(F.count("*").alias("lines"), F.count_if(d > late_after).alias("late"),
                 F.count_if(d > 86400).alias("very_late"), F.count_if(d < 0).alias("negative"),
                 F.max(d).alias("max_delay")))


def approx_delay_quantiles(loaded: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact row count and approximate p50/p90/p99 delay per tenant (rank error about n / accuracy)."""
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy)
    return (with_delay(loaded).groupBy("tenant")
            .agg(F.count("*").alias("n"), q.alias("_q"))
            .select("tenant", "n", *[F.col("_q")[i].cast("bigint").alias(name)
                                     for i, name in enumerate(["p50", "p90", "p99"])]))


def daily_active_accounts(snapshots: DataFrame) -> DataFrame:
    """Per day and channel: distinct active accounts, distinct payers and revenue, exact repeats once."""
    rows = snapshots.distinct()
    paid = F.col("today_pay_amount") > 0
    return (rows.groupBy("day", "channel_id")
            .agg(F.count_distinct("account_id").alias("accounts"),
                 F.count_distinct(F.when(paid, F.col("account_id"))).alias("payers"),
                 F.coalesce(F.sum("today_pay_amount"), F.lit(0.0)).alias("revenue")))


def daily_retention(snapshots: DataFrame, logins: DataFrame, first_day="2026-03-01", last_day="2026-03-31",
                    offsets=(1, 3, 7, 14)) -> DataFrame:
    """Each registration-day cohort and how many of it log in again ``offsets`` days later.

    Logins are reduced to distinct (account, local day) before the join, so a
    bot logging in all day long contributes one row per day.
    """
    first, last = as_date(first_day), as_date(last_day)
    reg = (snapshots.groupBy("account_id").agg(F.min("register_time").alias("rt"))
           .withColumn("reg_day", local_day(F.col("rt")))
           .where(F.col("reg_day").between(F.lit(first), F.lit(last))).select("account_id", "reg_day"))
    top = max(offsets)
    lo = local_midnight(first + dt.timedelta(days=min(offsets)))
    hi = local_midnight(last + dt.timedelta(days=top + 1)) - 1
    days = (logins.where(F.col("event_time").between(lo, hi))
            .select("account_id", local_day(F.col("event_time")).alias("login_day")).distinct())
    back = (reg.join(days, "account_id")
            .withColumn("k", F.datediff("login_day", "reg_day"))
            .where(F.col("k").isin(list(offsets)))
            .groupBy("reg_day").agg(*[F.count_if(F.col("k") == k).alias(f"d{k}") for k in offsets]))
    cohorts = reg.groupBy("reg_day").agg(F.count("*").alias("cohort"))
    return (cohorts.join(back, "reg_day", "left")
            .select("reg_day", "cohort", *[F.coalesce(F.col(f"d{k}"), F.lit(0)).alias(f"d{k}") for k in offsets]))


def revenue_by_tier(snapshots: DataFrame) -> DataFrame:
    """Per day and VIP tier (NULL its own tier): distinct accounts, payers and revenue, exact repeats once."""
    paid = F.col("today_pay_amount") > 0
    return (snapshots.distinct().groupBy("day", "vip")
            .agg(F.count_distinct("account_id").alias("accounts"),
                 F.count_distinct(F.when(paid, F.col("account_id"))).alias("payers"),
                 F.coalesce(F.sum("today_pay_amount"), F.lit(0.0)).alias("revenue")))


def top_line_accounts(lines: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` accounts (producer keys) sending most lines per tenant, with their share of its keyed lines.

    Lines are counted per (tenant, account) with partial aggregation first, so
    a robot sending a large share of all lines is one row per map task.  The
    ranking window holds only ``row_number`` under a ``<= n`` filter, which
    Spark plans as a per-partition top-n before the shuffle; the tenant totals
    come from a separate aggregate with one row per tenant.
    """
    per_account = (lines.where(F.col("msg_key").isNotNull())
                   .groupBy("tenant", F.col("msg_key").alias("account")).agg(F.count("*").alias("lines")))
    rank = F.row_number().over(Window.partitionBy("tenant").orderBy(F.col("lines").desc(), F.col("account")))
    top = per_account.withColumn("rank", rank).where(F.col("rank") <= n)
    totals = per_account.groupBy("tenant").agg(F.sum("lines").alias("_total"))
    return (top.join(totals, "tenant")
            .select("tenant", "rank", "account", "lines", F.round(F.col("lines") / F.col("_total"), 6).alias("share")))


def cohort_revenue(snapshots: DataFrame, first_day="2026-03-01", last_day="2026-03-31") -> DataFrame:
    """What the players registered on each day have paid by each day of their life.

    Per registration day and age in days (up to ``last_day``): accounts of the cohort, those
    active on that day, those who have paid so far, and the revenue so far.  Exact repeats of
    snapshot rows count once; rows dated before the registration only make the account known.
    """
    first, last = as_date(first_day), as_date(last_day)
    rows = snapshots.distinct().select("account_id", "register_time", "day", "today_pay_amount")
    born = (rows.groupBy("account_id").agg(local_day(F.min("register_time")).alias("reg_day"))
            .where(F.col("reg_day").between(F.lit(first), F.lit(last))))
    lived = (rows.join(born, "account_id").where((F.col("day") >= F.col("reg_day")) & (F.col("day") <= F.lit(last)))
             .groupBy("account_id", "reg_day", F.datediff("day", "reg_day").alias("age"))
             .agg(F.coalesce(F.sum("today_pay_amount"), F.lit(0.0)).alias("paid"), F.max(F.col("today_pay_amount") > 0).alias("payer")))
    active = lived.groupBy("reg_day", "age").agg(F.count("*").alias("active"), F.sum("paid").alias("paid"))
    firsts = (lived.where("payer").groupBy("account_id", "reg_day").agg(F.min("age").alias("age"))
              .groupBy("reg_day", "age").agg(F.count("*").alias("new_payers")))
    ages = F.explode(F.sequence(F.lit(0), F.datediff(F.lit(last), "reg_day")))
    so_far = Window.partitionBy("reg_day").orderBy("age").rowsBetween(Window.unboundedPreceding, 0)
    return (born.groupBy("reg_day").agg(F.count("*").alias("cohort")).select("reg_day", "cohort", ages.alias("age"))
            .join(active, ["reg_day", "age"], "left").join(firsts, ["reg_day", "age"], "left").na.fill(0)
            .withColumn("payers", F.sum("new_payers").over(so_far)).withColumn("revenue", F.sum("paid").over(so_far))
            .select("reg_day", "age", "cohort", "active", "payers", "revenue", (F.col("revenue") / F.col("cohort")).alias("per_account")))


def player_days(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each player's events, shots, seconds online and payments per local day, from the lines that the ingest loads.

    Redelivered messages count once.  A field counts as its column's catalog type, so ill-typed
    values are missing ones; rows without an account or a day in years 1 to 9999 are left out.
    """
    loaded = with_fields(judge_lines(lines, catalog))
    types = F.map_from_arrays("columns", "data_types")

    def number(column: str, kind: str, table: str | None = None):
        value, data_type = F.try_element_at("fields", F.lit(column)), F.try_element_at(types, F.lit(column))
        ok = (value != "") & value_fits(value, data_type)
        return F.when(ok if table is None else ok & (F.col("table_name") == table), value.try_cast(kind))

    rows = loaded.where(F.col("event_time").between(local_midnight("0001-01-01"), local_midnight("9999-12-31") + 86_399)).select(
        "tenant", "kafka_partition", "kafka_offset", local_day(F.col("event_time")).alias("day"),
        number("account_id", "bigint").alias("account_id"), (F.col("table_name") == "bullet_fire_flow").alias("shot"),
        number("online_seconds", "double", "logout_flow").alias("online"), number("amount", "double", "recharge_flow").alias("paid"))
    return (rows.where(F.col("account_id").isNotNull()).dropDuplicates(["tenant", "kafka_partition", "kafka_offset"])
            .groupBy("tenant", "day", "account_id")
            .agg(F.count("*").alias("events"), F.count_if("shot").alias("fire_times"),
                 F.coalesce(F.sum("online"), F.lit(0.0)).alias("online_time"),
                 F.coalesce(F.sum("paid"), F.lit(0.0)).alias("today_pay_amount")))
