"""Engagement statistics jobs over clean posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import engagement as E
from tidepool.operators import tags as T
from tidepool.plans.common import clean_posts, features

DESCRIBE_COLUMNS = ["likes", "reposts", "replies", "quotes", "engagement", "media_count", "text_length"]
CORRELATION_COLUMNS = ["likes", "reposts", "replies", "quotes", "media_count", "text_length", "followers"]


def hourly_engagement_stats(spark: SparkSession, root: str) -> DataFrame:
    return E.hourly_stats(features(spark, root))


def engagement_describe(spark: SparkSession, root: str) -> DataFrame:
    return E.describe_numeric(features(spark, root), DESCRIBE_COLUMNS)


def engagement_correlation(spark: SparkSession, root: str) -> DataFrame:
    return E.correlation_matrix(features(spark, root), CORRELATION_COLUMNS)


def length_quartile_bins(spark: SparkSession, root: str, q: int = 4) -> DataFrame:
    return E.quantile_bin_stats(features(spark, root), "text_length", q)


def engagement_histogram(spark: SparkSession, root: str, bins: int = 20) -> DataFrame:
    return E.log_histogram(clean_posts(spark, root), "engagement", bins)


def engagement_box_by_source(spark: SparkSession, root: str) -> DataFrame:
    return E.box_stats(clean_posts(spark, root), "engagement", "source")


def media_flag_lift(spark: SparkSession, root: str) -> DataFrame:
    return E.flag_lift(features(spark, root), ["has_media", "has_url", "badge"])


def badge_media_crosstab(spark: SparkSession, root: str) -> DataFrame:
    return E.crosstab_margins(clean_posts(spark, root), "badge", "media_count", "engagement",
                              row_kind="badge", col_kind="media")


def hashtag_frequency(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    clean = clean_posts(spark, root)
    return T.tag_frequency(clean, "word", n).unionByName(T.tag_frequency(clean, "delimited", n))


def mention_frequency(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    return T.mention_frequency(clean_posts(spark, root), n)
