"""The corpus jobs: each reads its table below ``root`` and runs one operator over all of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.llm import (collocations, contamination, credentials, language, line_templates, main_text, neighbours, packing,
                          repeats, sharding, similarity, url_rules, whitening)
from tidemark.sources.tables import load

URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def equal_shards(spark: SparkSession, root: str) -> DataFrame:
    """24 shards of nearly equal bytes for parallel training readers."""
    text = F.coalesce("text", F.lit(""))
    return sharding.shard_by_bytes(load(spark, root, "documents")).select(
        "doc_id", "size", F.crc32(text).alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document piece in training sequences of 2048 tokens."""
    return packing.pack_documents(load(spark, root, "documents"))


def leaked_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in documents: counts of the known forms, and all spans that should be masked."""
    found = credentials.find_secrets(load(spark, root, "documents").select("doc_id", "text"))
    names = F.array(*[F.lit(k) for k in credentials.KINDS])
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(text("base"), 256).alias("base_sha256"), text("spans").alias("spans"))


def repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that occur more than once."""
    return repeats.remove_repeats(load(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a third of the documents is held out to measure accuracy."""
    docs = load(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = language.fit_languages(docs.where(~held_out))
    return language.identify_language(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding."""
    return neighbours.search(load(spark, root, "embeddings"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark passage in a document, whole or slightly changed."""
    found = contamination.find_leaks(load(spark, root, "documents").select("doc_id", "text"), load(spark, root, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are near copies of each other, through any chain of links."""
    return similarity.link_similar(load(spark, root, "documents")).drop("row", "component")


def recurring_lines(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the boilerplate lines that recur across the corpus."""
    return line_templates.drop_recurring_lines(load(spark, root, "documents")).select("doc_id", "n_dropped", "text")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each crawled page may be used, by rules on host and path."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(load(spark, root, "pages").select("page_id", "url"), rules) \
        .select("page_id", "host", "path", "rule", "verdict")


def frequent_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words most belong together."""
    return collocations.mine_collocations(load(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article of every crawled page, without what stands around it."""
    return main_text.extract_main_text(load(spark, root, "pages").select("page_id", "url", "html")) \
        .withColumn("n_chars", F.length("text").cast("long"))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding on the first four principal components, with variance one."""
    return whitening.whiten(load(spark, root, "embeddings"))
