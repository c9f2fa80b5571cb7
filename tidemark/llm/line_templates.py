"""Recurring lines across documents, found through a fixed-depth tree of line templates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from tidemark.llm.common import materialise, row_key


def lines_of(docs: DataFrame, text_column: str, depth: int, *keep: str) -> DataFrame:
    """Every line with a word: ``content`` of its text, ``total`` length, ``pos``, ``text``, ``words`` and its ``leaf`` in the tree.

    Runs of digits count as one, and so does white space.  A leaf is the number of a line's words and
    its first ``depth`` words.
    """
    text = F.regexp_replace(text_column, "[0-9]+", "0")
    odd = reduce(Column.__or__, [F.contains("digitless", F.lit(blank)) for blank in ("  ", "\t", "\r", "\f")])
    plain = F.when(odd, F.regexp_replace("digitless", r"[ \t\r\f]+", " ")).otherwise(F.col("digitless"))
    whole = docs.select(*keep, text.alias("digitless")).select(*keep, plain.alias("plain")).select(
        *keep, F.xxhash64("plain").alias("content"), F.length("plain").alias("total"), F.split("plain", "\n").alias("lines"))
    lines = whole.select(*keep, "content", "total", F.posexplode_outer("lines").alias("pos", "line"))  # without _outer Spark works out the lines again to see if there are any
    text = F.trim("line")
    lines = lines.select(*keep, "content", "total", "pos", text.alias("text")).where("text != ''")
    lines = lines.withColumn("words", F.length("text") - F.length(F.replace("text", F.lit(" "))) + 1)
    return lines.withColumn("leaf", F.xxhash64("words", F.substring_index("text", " ", depth)))


def widespread(rows: DataFrame, key: str, by: str, least: int) -> DataFrame:
    """Keys that stand beside ``least`` different values of ``by`` or more."""
    return rows.groupBy(key, by).agg(F.lit(1).alias("one")).groupBy(key).count().where(F.col("count") >= least).select(key)


def templates(docs: DataFrame, leaves: DataFrame, text_column: str, depth: int, min_docs: int, similarity: float) -> DataFrame:
    """``line, template`` of the lines in ``leaves``.

    In a leaf a word is fixed where ``min_docs`` texts have it in the same place; the others are
    variable.  Lines that agree in their fixed words share a template, if those are ``similarity``
    of all; other lines are their own template.  So a leaf has as many templates as it needs.
    """
    seen = lines_of(docs, text_column, depth).join(leaves, "leaf").groupBy("leaf", "text", "content").agg(F.lit(1).alias("one")) \
        .groupBy("leaf", "text").count()
    words = materialise(seen, "leaf-lines").select("leaf", "count", F.xxhash64("text").alias("line"), F.posexplode(F.split("text", " ")).alias("at", "word"))
    fixed = words.groupBy("leaf", "at", "word").agg(F.sum("count").alias("texts"))
    marks = words.join(fixed.where(F.col("texts") >= min_docs), ["leaf", "at", "word"], "left") \
        .select("leaf", "line", F.when(F.col("texts").isNotNull(), F.xxhash64("at", "word")).alias("mark"))
    whole = marks.groupBy("leaf", "line").agg(F.bit_xor("mark").alias("marks"), F.count("mark").alias("fixed"), F.count("*").alias("words"))
    return whole.select("line", F.when(F.col("fixed") >= similarity * F.col("words"), F.xxhash64("leaf", "marks", "fixed"))
                        .otherwise(F.col("line")).alias("template"))


def witnesses(lines: DataFrame, member: DataFrame, min_docs: int, own_text: float) -> DataFrame:
    """``content, signature`` of the texts that say something of their own, equal signatures for copies.

    A line is a text's own if neither its template nor its beginning or end stands in
    ``min_docs`` different texts.  The lowest hash among them is the signature, so shared lines
    never stand for the rest of a text.  Texts with less than ``own_text`` of their characters in
    such lines are slightly changed copies, and bear no witness.
    """
    halves = lines.select("content", "line", F.explode(F.array("start", "end")).alias("part"))
    shared = halves.join(widespread(halves, "part", "content", min_docs), "part").select("line")
    known = lines.select("content", "line").join(member, "line")
    shared = shared.unionByName(member.join(widespread(known, "template", "content", min_docs), "template").select("line")).distinct()
    own = lines.join(materialise(shared, "shared-lines"), "line", "left_anti")
    return own.groupBy("content").agg(F.min("line").alias("signature"), F.sum("size").alias("own"), F.first("total").alias("total")) \
        .where(F.col("own") >= own_text * F.col("total")).select("content", "signature")


def drop_recurring_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_docs: int = 8,
                         depth: int = 3, similarity: float = 0.75, own_text: float = 0.02) -> DataFrame:
    """``docs`` without the lines whose template recurs across documents, and ``n_dropped`` lines of each.

    Lines with as many words and the same first ``depth`` words share a leaf of the tree, where
    variable words are told from fixed ones and lines that differ in the former only share a
    template.  A template recurs if it stands in ``min_docs`` documents that are no copies of
    each other and have ``own_text`` of their characters to themselves.  However many copies a
    document has, they count once, so they keep their lines and save no others.

    Lines end at a line feed.  Texts without a dropped line stay as they are, null and empty
    ones too; repeated rows are treated alike.  An input column ``n_dropped`` is replaced.
    """
    docs = docs.drop("n_dropped")
    texts = docs.select(row_key(id_column, text_column).alias("doc"), F.col(text_column).alias("text"))
    width = F.when(F.col("words") < 10, F.col("words")).otherwise(F.least(F.lit(8), F.floor(F.col("words") / 2).cast("int")))
    half = lambda count: F.xxhash64(F.call_function("substring_index", F.col("text"), F.lit(" "), count))
    lines = materialise(lines_of(texts, "text", depth, "doc").withColumn("width", width).select(
        "doc", "content", "total", "pos", F.xxhash64("text").alias("line"), "leaf", half(F.col("width")).alias("start"),
        half(-F.col("width")).alias("end"), F.length("text").alias("size")), "line-hashes")
    once = materialise(lines.drop("doc", "pos").dropDuplicates(["content", "line"]), "distinct-texts")

    leaves = materialise(widespread(once, "leaf", "content", min_docs), "leaves")
    member = materialise(templates(texts, leaves, "text", depth, min_docs, similarity), "templates")
    known = once.select("content", "line").join(member, "line")
    often = materialise(widespread(known, "template", "content", min_docs), "frequent-templates")
    known = materialise(known.join(often, "template"), "template-texts")
    concerned = once.join(known.select("content").distinct(), "content", "left_semi")
    recurring = widespread(known.join(witnesses(concerned, member, min_docs, own_text), "content"), "template", "signature", min_docs)
    drop = lines.join(member.join(recurring, "template").select("line"), "line").groupBy("doc") \
        .agg(F.sort_array(F.collect_set("pos")).alias("drop"))

    found = docs.select(F.struct(*docs.columns).alias("row"), F.col(text_column).alias("text"), row_key(id_column, text_column).alias("doc")) \
        .join(drop, "doc", "left").withColumn("lines", F.when(F.col("drop").isNotNull(), F.split("text", "\n")))
    ends = F.concat("drop", F.array(F.size("lines")))
    runs = F.zip_with(F.concat(F.array(F.lit(-1)), "drop"), ends, lambda before, end: F.slice("lines", before + 2, end - before - 1))
    found = found.withColumn("kept", F.when(F.col("drop").isNotNull(), F.flatten(runs)))
    new_text = F.when(F.col("drop").isNull(), F.col("text")).otherwise(F.array_join("kept", "\n"))
    count = F.when(F.col("drop").isNull(), 0).otherwise(F.size("drop"))
    return found.select(*[new_text.alias(c) if c == text_column else F.col("row")[c].alias(c) for c in docs.columns],
                        count.cast("int").alias("n_dropped"))
