"""Jobs over the player profile dump: features, segments, the tier model, and the JSON export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import classify, segments
from tidemark.session import job_dir
from tidemark.sinks.exports import json_export_by, read_json_export
from tidemark.sources.tables import load


def _points(spark, root):
    return segments.complete_profiles(segments.profile_features(load(spark, root, "player_profile")))


def profile_features(spark: SparkSession, root: str) -> DataFrame:
    return segments.profile_features(load(spark, root, "player_profile"))


def complete_profiles(spark: SparkSession, root: str) -> DataFrame:
    return _points(spark, root)


def kmeans_segments(spark: SparkSession, root: str, k: int = 35, seed: int = 1) -> DataFrame:
    return segments.kmeans_segments(_points(spark, root), k, seed)


def cluster_sizes(spark: SparkSession, root: str, k: int = 35, seed: int = 1) -> DataFrame:
    return segments.cluster_sizes(segments.kmeans_segments(_points(spark, root), k, seed))


def dbscan_segments(spark: SparkSession, root: str, eps: float = 0.0005, min_points: int = 30) -> DataFrame:
    return segments.dbscan_segments(_points(spark, root), eps, min_points)


def multinomial_elastic_net(spark: SparkSession, root: str, reg: float = 0.3) -> DataFrame:
    return classify.multinomial_summary(_points(spark, root), reg=reg)


def class_metrics(spark: SparkSession, root: str, reg: float = 0.3) -> DataFrame:
    return classify.class_metrics(classify.multinomial_predictions(_points(spark, root), reg=reg))


def json_export(spark: SparkSession, root: str) -> DataFrame:
    profile = load(spark, root, "player_profile")
    path = job_dir(spark, "json_export") + "/profiles"
    json_export_by(profile, path, "vip")
    return read_json_export(spark, path, profile.schema)
