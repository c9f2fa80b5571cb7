"""Allow and block rules for URLs, found by a sorted sweep over reversed-host keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tidemark.llm.common import materialise

#: Sorts after every character that may follow a rule's prefix.
LAST = "\U0010ffff"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for a null or one without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def canonical(host: Column, path: Column) -> Column:
    """Labels of the host from the right, then the path: a rule's key is a prefix of what it fits."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(" "), path)


def breakpoints(rules: DataFrame) -> DataFrame:
    """(key, active): from each key on, the innermost rule that is active, or null.

    Rules' intervals nest.  A running depth over the sorted starts and ends stands for the
    stack: where a rule at depth d ends, the last one opened at depth d - 1 is on top again.
    Host and path belong to one interval only within one host, so the sweep runs per host.
    """
    rule = rules.dropDuplicates(["host", "path"]).select(
        "host", canonical(F.col("host"), F.col("path")).alias("key"),
        F.struct((F.length("host") + F.length("path")).alias("length"), F.length("host").alias("host_length"),
                 F.concat("host", "path").alias("rule"), "verdict").alias("own"))
    ends = rule.select("host", F.concat("key", F.lit(LAST)).alias("key"), F.lit(-1).alias("step"), F.lit(None).alias("own"))
    events = rule.select("host", "key", F.lit(1).alias("step"), "own").unionByName(ends)
    # longer keys end first: their end sorts before that of the rule around them
    sweep = Window.partitionBy("host").orderBy("key")
    depth = events.withColumn("depth", F.sum("step").over(sweep))
    at_depth = Window.partitionBy("host", "depth").orderBy("key")
    top = F.when(F.col("depth") > 0, F.last("own", ignorenulls=True).over(at_depth))
    return depth.select("key", top.alias("active"))


def judge_urls(pages: DataFrame, rules: DataFrame, url_column: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (null if none fits) and ``verdict``.

    ``rules`` has host, path and verdict (allow or block).  A rule fits its host and all
    subdomains if the path starts with the rule's; the longest rule wins, then the one with
    the longer host.  URLs that no rule fits, null ones included, get ``default``.

    Each distinct URL stands once in the sweep for its host and for every parent domain.  The
    keys are split by range, so a hot host spreads over tasks, and each slice takes over the
    rule that was active at the end of the slices before it.  Input columns with the names of
    the new ones are replaced.
    """
    new = ["host", "path", "rule", "verdict"]
    rest = [c for c in pages.columns if c not in new]
    host, path = url_parts(F.col("url"))
    pages = pages.select(F.struct(*rest).alias("row"), F.col(url_column).alias("url")) \
        .select("row", host.alias("host"), path.alias("path"))

    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    points = pages.select("host", "path").distinct().withColumn("parent", F.explode(parents)).select(
        canonical(F.col("parent"), F.col("path")).alias("key"), F.lit(1).alias("kind"), F.lit(None).alias("active"), "host", "path")
    marks = breakpoints(rules).select("key", F.lit(0).alias("kind"), "active", F.lit(None).alias("host"), F.lit(None).alias("path"))
    events = materialise(marks.unionByName(points).repartitionByRange("key", "kind", "host")
                         .withColumn("slice", F.spark_partition_id()), "url-sweep")

    mark = F.when(F.col("kind") == 0, F.struct("active"))
    carried = events.where("kind = 0").groupBy("slice").agg(F.max_by(F.struct("active"), "key").alias("last"))
    slices = events.select("slice").distinct().join(carried, "slice", "left")
    before = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select("slice", F.last("last", ignorenulls=True).over(before).alias("carried"))
    sweep = Window.partitionBy("slice").orderBy("key", "kind")
    swept = events.withColumn("mark", F.last(mark, ignorenulls=True).over(sweep)).where("kind = 1").join(slices, "slice")
    found = swept.groupBy("host", "path").agg(F.max(F.coalesce("mark", "carried")["active"]).alias("best"))
    return pages.join(found, ["host", "path"], "left").select(
        "row.*", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
