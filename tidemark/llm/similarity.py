"""Exact join of documents by the Jaccard similarity of their word shingles.

Documents are partitioned into groups of similar ones, and a group is stored as the union
of its members' shingles (the token-group matrix).  A document can only be similar to a
member if it overlaps enough with the union, so only groups that pass are opened.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from tidemark.llm.common import WordHasher, bucketed, connect, materialise, row_key, shingles

BUCKETS = 1 << 18
CHUNK = 1 << 12
SURE = 32
#: A token list with more groups than this is thinned out by its sets' unions before pairs are formed.
BUSY = 512
#: Members of a group that one task compares at a time.
BLOCK = 500


def bucket(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> np.uint64(46)).astype(np.int64)


def frequent_buckets(texts: DataFrame) -> np.ndarray:
    """Which hash buckets hold a shingle that is in very many documents, counted over all texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, words = np.zeros(BUCKETS, np.int64), WordHasher()
        for b in batches:
            for text in b["text"]:
                np.add.at(total, bucket(shingles(words(text))), 1)
        yield pd.DataFrame({"chunk": range(BUCKETS // CHUNK), "n": [x.tobytes() for x in total.reshape(-1, CHUNK)]})

    def add(part: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(x, np.int64) for x in part["n"])
        return pd.DataFrame({"chunk": part["chunk"].iloc[:1], "n": [total.tobytes()]})

    schema = "chunk int, n binary"
    rows = texts.mapInPandas(count, schema).groupBy("chunk").applyInPandas(add, schema).collect()
    if not rows:
        return np.zeros(BUCKETS, bool)
    n = np.concatenate([np.frombuffer(r["n"], np.int64) for r in sorted(rows)])
    return n > n.mean() + 6 * np.sqrt(n.mean()) + 30


def sure_matches(percent: int, rare_share: float) -> int:
    """How many of `SURE` lowest shingles two similar sets share but for a chance of 2**-32 (Chernoff's bound).

    All that differs between them may lie in the share of shingles that are not frequent.
    """
    p, least = 1 - (1 - percent / 100) / rare_share, 1
    for k in range(2, SURE):
        x = k / SURE
        if x >= p or SURE * (x * math.log(x / p) + (1 - x) * math.log((1 - x) / (1 - p))) < SURE * math.log(2):
            break
        least = k
    return least


def signature(tokens: np.ndarray, frequent: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """Shingles of which any similar document's signature has some, and how many at least.

    In any common order, two similar sets share one of their first n - ceil(n * percent) + 1
    shingles.  The order puts frequent ones last.  Where at least half of the others must be
    shared, the first `SURE` in hash order suffice: all of them miss with a chance below 2**-32.
    """
    first = len(tokens) - -(-len(tokens) * percent // 100) + 1
    late = frequent[bucket(tokens)]
    rare = tokens[~late]
    if first > SURE and len(rare) >= 2 * (first - 1):
        return rare[:SURE], sure_matches(percent, round(len(rare) / len(tokens), 2))
    return np.concatenate([rare, tokens[late]])[:first], 1


def similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``a, b`` whose sets have a Jaccard similarity of ``percent`` or more."""
    both = pairs.join(sets.select(F.col("set").alias("a"), F.col("tokens").alias("x")), "a") \
        .join(sets.select(F.col("set").alias("b"), F.col("tokens").alias("y")), "b")
    common = F.size(F.array_intersect("x", "y"))
    return both.withColumn("common", common).where(
        100 * F.col("common") >= percent * (F.size("x") + F.size("y") - F.col("common"))).select("a", "b")


def link_similar(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = 75,
                 shingle_words: int = 5) -> DataFrame:
    """``row`` (see `row_key`), the id, ``n_shingles``, ``component_id`` and ``component`` for every row of ``docs``.

    A document's set holds its distinct ``shingle_words``-word shingles, or its whole sequence
    of words if that is shorter.  Two documents link at a Jaccard similarity of ``percent`` or
    more; ``component_id`` is the smallest id that links reach.  ``component`` tells components
    apart even where ids are null or repeated.  Null, empty and blank texts have no shingles,
    link with nothing and have a null ``component``.

    Equal sets are one class from the start.  Shingles in the signatures list the classes that
    may link; each class is first compared with the most typical one of each list.  What links
    there forms the groups.  Further links can only run between groups: a class is compared with
    the members of another group only if the group's union allows the overlap.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), row_key(id_column, text_column).alias("row"))
    frequent = frequent_buckets(texts.select("text"))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, seen = WordHasher(), set()
        for b in batches:
            out = []
            for text in b["text"]:
                t = shingles(words(text), shingle_words)
                name = int((t * (t >> np.uint64(7) | np.uint64(1))).sum(dtype=np.uint64) >> np.uint64(1)) if len(t) else None
                new = name is not None and name not in seen  # a copy's signature adds nothing
                seen.add(name)
                sign, least = signature(t, frequent, percent) if new else (None, 0)
                out.append((len(t), name, least, sign.view(np.int64) if new else None))
            yield b[["id", "row"]].assign(n=[x[0] for x in out], set=pd.array([x[1] for x in out], "Int64"),
                                          matches=[x[2] for x in out], sign=[x[3] for x in out])

    id_type = texts.schema["id"].dataType.simpleString()
    found = materialise(texts.mapInPandas(describe, f"id {id_type}, row long, n long, set long, matches int, sign array<long>"), "shingle-sets")

    lists = found.select("set", "n", "matches", F.size("sign").alias("signed"),
                         F.posexplode("sign").alias("at", "token")).distinct()
    shared = lists.groupBy("token").agg(F.count("*").alias("sets")).where("sets > 1")
    lists = materialise(lists.join(shared, "token"), "token-lists")
    one_each = found.join(lists.select("set").distinct(), "set").groupBy("set").agg(F.min("row").alias("row"))

    @F.pandas_udf("array<long>")
    def tokens_of(texts: pd.Series) -> pd.Series:
        words = WordHasher()
        return pd.Series([shingles(words(t), shingle_words).view(np.int64) for t in texts])

    sets = texts.select("row", "text").join(one_each, "row").select("set", tokens_of("text").alias("tokens"))
    with bucketed(sets, "set", "shingle_sets") as stored:
        links = materialise(links_of(lists, stored, percent), "all-links")
    roots = connect(links)
    classes = found.join(roots.withColumnRenamed("node", "set"), "set", "left").select(
        "row", "id", "n", F.coalesce("root", "set").alias("root"))
    lowest = classes.where("root is not null").groupBy("root").agg(F.min("id").alias("lowest"))
    return classes.join(lowest, "root", "left").select(
        "row", F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.coalesce("lowest", "id").alias("component_id"),
        F.col("root").alias("component"))


def links_of(lists: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that connect all classes which similar pairs connect: within the lists' middles first, then between groups."""
    # the class that shares most of its signature, and with most others, stands in the middle of its list
    typical = lists.groupBy("set").agg((F.sum(F.log("sets")) / F.first("signed")).alias("typical"))
    lists = materialise(lists.join(typical, "set"), "token-lists")
    middle = lists.groupBy("token").agg(F.max(F.struct("typical", "set", "n", "matches")).alias("b"))
    fits = (100 * F.col("n") >= percent * F.col("b.n")) & (100 * F.col("b.n") >= percent * F.col("n"))
    pairs = lists.join(middle, "token").where(fits & (F.col("set") != F.col("b.set"))) \
        .groupBy(F.least("set", "b.set").alias("a"), F.greatest("set", "b.set").alias("b")) \
        .agg(F.count("*").alias("shared"), F.min(F.least("matches", "b.matches")).alias("matches"))
    pairs = pairs.where("shared >= matches").select("a", "b")  # what this leaves out is asked again between groups
    links = materialise(similar(pairs, sets, percent), "links")
    groups = materialise(connect(links), "groups")
    return links.unionByName(between_groups(lists, sets, groups, percent))


def one_of_each(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one row of each component of `link_similar`: that with the smallest id.

    Texts without a word all stay.  Of repeated rows one stays.
    """
    linked = link_similar(docs, id_column, text_column).where("component is not null")
    keep = linked.groupBy("component").agg(F.min(F.struct(id_column, "row"))["row"].alias("row")).select("row")
    blank = ~F.coalesce(F.col(text_column).rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    key = F.struct(row_key(id_column, text_column).alias("row"), F.struct(*docs.columns).alias("doc"))
    kept = docs.where(~blank).select(key.alias("k")).select("k.row", "k.doc").join(keep, "row").dropDuplicates(["row"])
    return kept.select("doc.*").unionByName(docs.where(blank))


def may_reach(percent: int) -> Column:
    """Whether a set of ``n`` shingles, ``common`` of them in a union, can be similar to a part of it of ``least`` or more."""
    smallest = F.greatest(F.col("least"), F.ceil(F.col("n") * percent / 100))
    return 100 * F.col("common") >= percent * (F.col("n") + F.greatest(smallest - F.col("common"), F.lit(0)))


def hopeless(grouped: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``token, set``: places in busy lists whose set is similar to no other set of such a list.

    A set can share only what the union of all others holds.  In a cloud of copies with many
    edits this settles most sets without comparing pairs.
    """
    busy = grouped.groupBy("token").agg(F.count_distinct("group").alias("groups"), F.min("n").alias("least")).where(F.col("groups") > BUSY)
    places = materialise(grouped.join(busy, "token").select("token", "set", "n", "least"), "busy-lists")
    tokens = places.groupBy("set", "n").agg(F.min("least").alias("least")).join(sets, "set") \
        .select("set", "n", "least", F.explode("tokens").alias("shingle"))
    tokens = materialise(tokens, "busy-shingles")
    union = tokens.groupBy("shingle").count().where("count > 1").select("shingle")
    common = tokens.join(union, "shingle").groupBy("set", "n", "least").agg(F.count("*").alias("common"))
    return places.join(common.where(may_reach(percent)).select("set"), "set", "left_anti").select("token", "set")


def between_groups(lists: DataFrame, sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Links between classes of different groups; a class without a link is a group of its own."""
    grouped = lists.join(groups.withColumnRenamed("node", "set"), "set", "left") \
        .withColumn("group", F.coalesce("root", "set")).withColumn("room", F.col("n") - F.col("at")) \
        .select("token", "set", "n", "matches", "room", "group")
    mixed = grouped.groupBy("token").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low != high").select("token")
    grouped = materialise(grouped.join(mixed, "token"), "mixed-lists")
    grouped = materialise(grouped.join(hopeless(grouped, sets, percent), ["token", "set"], "left_anti"), "open-lists")
    members = groups.groupBy("root").agg(F.count("*").alias("members")).select(F.col("root").alias("group"), "members")
    # of two groups the smaller one's classes ask, the larger one answers
    sides = grouped.join(members, "group", "left").withColumn("rank", F.struct(F.coalesce("members", F.lit(1)).alias("m"), F.col("group").alias("g")))
    answers = sides.groupBy("token", "group", "rank").agg(F.min("n").alias("least"), F.max("n").alias("most"),
                                                         F.min("matches").alias("matches"), F.max("room").alias("room"))
    # a similar pair's first common shingle stands early enough in both to leave room for the others
    needed = percent * (F.col("n") + F.col("least")) / (100 + percent)
    early = (F.col("own_room") >= needed) & (F.col("room") >= needed)
    asks = sides.select("token", "set", "n", F.col("matches").alias("own_matches"), F.col("room").alias("own_room"),
                        F.col("rank").alias("own")).join(
        answers.select("token", F.col("group").alias("other"), "rank", "least", "most", "matches", "room"), "token") \
        .where((F.col("own") < F.col("rank")) & (F.col("own.g") != F.col("other"))
               & (100 * F.col("n") >= percent * F.col("least")) & (100 * F.col("most") >= percent * F.col("n"))
               & (early | (F.least("own_matches", "matches") > 1))) \
        .groupBy("set", "n", "other", F.col("rank.m").alias("members")).agg(
            F.count("*").alias("shared"), F.min(F.least("matches", "own_matches")).alias("matches"), F.min("least").alias("least"))
    asks = materialise(asks.where("shared >= matches"), "group-questions")

    # the matrix: each group's union of shingles, for groups of more than one class
    of_group = groups.select(F.col("node").alias("set"), F.col("root").alias("other"))
    opened = asks.where("members > 1").select("other").distinct()
    union = sets.join(of_group.join(opened, "other"), "set").select("other", F.explode("tokens").alias("token")).distinct()
    wanted = asks.where("members > 1").join(sets, "set").select("set", "n", "other", "least", F.explode("tokens").alias("token"))
    overlap = wanted.join(union, ["other", "token"]).groupBy("set", "n", "other", "least").agg(F.count("*").alias("common"))
    fits = overlap.where(may_reach(percent)).select("set", "other").join(members.withColumnRenamed("group", "other"), "other")
    blocks = F.ceil(F.col("members") / BLOCK)
    asking = fits.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))).join(sets, "set") \
        .select("other", "block", "set", "tokens")
    inside = of_group.join(fits.select("other", "members").distinct(), "other").join(sets, "set") \
        .select("other", F.pmod(F.xxhash64("set"), blocks).alias("block"), F.col("set").alias("b"), "tokens")
    found = inside.groupBy("other", "block").cogroup(asking.groupBy("other", "block")).applyInPandas(open_group(percent), "a long, b long")
    alone = asks.where("members = 1").select(F.col("set").alias("a"), F.col("other").alias("b"))
    return similar(alone, sets, percent).unionByName(found)


def open_group(percent: int):
    """Compares each asking set with a block of a group's members; one link to the group is enough."""

    def compare(members: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(members) and len(asking):
            size = members["tokens"].str.len().to_numpy()
            begin, tokens = np.cumsum(size) - size, np.concatenate(members["tokens"].to_numpy())
            for a, own in zip(asking["set"], asking["tokens"]):
                common = np.add.reduceat(np.isin(tokens, own).astype(np.int64), begin)
                hit = np.flatnonzero(100 * common >= percent * (size + len(own) - common))
                if len(hit):
                    out.append((a, members["b"].iloc[hit[0]]))
        return pd.DataFrame(out, columns=["a", "b"]).astype("int64")

    return compare
