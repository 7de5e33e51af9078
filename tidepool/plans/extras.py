"""Approximate figures, scorer-backed labelling, key enrichment and page extraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import approx as AP
from tidepool.operators import graphs as G
from tidepool.operators import labels as L
from tidepool.operators import pages as PG
from tidepool.operators import scoring as S
from tidepool.plans.common import audience, clean_posts
from tidepool.sources.storage import new_work_dir, write_parquet
from tidepool.sources.tables import read_table


def approx_daily_reach(spark: SparkSession, root: str) -> DataFrame:
    return AP.daily_reach(audience(spark, root))


def approx_engagement_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return AP.engagement_quantiles(clean_posts(spark, root))


def approx_top_hashtags(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return AP.top_hashtags_per_day(clean_posts(spark, root), k)


def batch_label_posts(spark: SparkSession, root: str, scorer=S.keyword_scorer, out: str | None = None) -> DataFrame:
    """Score every clean post with text in batches; the scores are written before they are returned."""
    posts = clean_posts(spark, root).where(F.col("content").isNotNull()).select("post_id", "source", "content")
    out = out or new_work_dir(spark, "post_scores")
    write_parquet(S.batch_label(posts, scorer), out)
    return spark.read.parquet(out)


def stored_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Stored labels per post: polarity of the strongest parsed emotion label."""
    labels = L.explode_labels(read_table(spark, root, "label_responses"))
    top = labels.groupBy("source", "post_id").agg(
        F.min_by("label", F.struct(-F.col("strength"), F.col("label"))).alias("label"))
    return top.select("source", "post_id", G.polarity("label").alias("sentiment"))


def incremental_labelling(spark: SparkSession, root: str, scorer=S.keyword_scorer) -> DataFrame:
    posts = clean_posts(spark, root).where(F.col("content").isNotNull()).select("post_id", "source", "content")
    return S.label_incrementally(posts, stored_sentiment(spark, root), scorer)


def enrich_distinct_keys(spark: SparkSession, root: str, resolver=S.profile_stub) -> DataFrame:
    posts = clean_posts(spark, root).select("post_id", "user_id", "handle")
    return S.enrich_distinct_keys(posts, "user_id", resolver)


def ranking_page_rows(spark: SparkSession, root: str, header_terms: list[str] = PG.DEFAULT_HEADER_TERMS) -> DataFrame:
    return PG.html_table_rows(read_table(spark, root, "pages"), header_terms)
