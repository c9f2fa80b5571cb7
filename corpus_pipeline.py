"""From raw documents to packed training sequences, in stages that each write what they keep."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.llm import contamination, language, line_templates, packing, similarity
from tidemark.llm.common import materialise
from tidemark.sources.tables import load


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in a language that the labelled ones show; texts without letters or far from all go."""
    found = language.identify_language(docs, language.fit_languages(docs))
    return found.where("not rejected").select(*docs.columns)


def without_boilerplate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without lines that recur across the corpus."""
    found = line_templates.drop_recurring_lines(docs)
    length = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long")
    return found.withColumn("n_chars", length).select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies."""
    return similarity.one_of_each(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return contamination.find_leaks(docs, load(spark, root, "benchmark")).where("size(leaks) = 0").select(*docs.columns)


def sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Where each document piece stands in the training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", known_language),
    ("recurring lines", without_boilerplate),
    ("near copies", without_near_copies),
    ("benchmark passages", without_benchmarks),
    ("packing", sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below ``root``; the last one's result."""
    docs = load(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
