"""Segmentation and identity jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.operators import identity as I
from tidepool.operators import segments as S
from tidepool.plans.common import clean_posts
from tidepool.sources.tables import read_table


def user_profile(spark: SparkSession, root: str) -> DataFrame:
    return S.user_profile(clean_posts(spark, root))


def user_segments(spark: SparkSession, root: str) -> DataFrame:
    return S.user_segments(S.user_profile(clean_posts(spark, root)))


def segment_summary(spark: SparkSession, root: str) -> DataFrame:
    prof = S.user_profile(clean_posts(spark, root))
    return S.segment_summary(prof, S.user_segments(prof))


def compare_audiences(spark: SparkSession, root: str) -> DataFrame:
    return S.compare_audiences(clean_posts(spark, root), "source")


def audience_overlap(spark: SparkSession, root: str) -> DataFrame:
    return S.audience_overlap(clean_posts(spark, root), "source")


def identity_directory(spark: SparkSession, root: str) -> DataFrame:
    return I.identity_directory(read_table(spark, root, "post_snapshots"),
                                read_table(spark, root, "registered_users"))


def search_identity_directory(spark: SparkSession, root: str, term: str = "hikari") -> DataFrame:
    return I.search_columns(identity_directory(spark, root),
                            ["handle", "user_id", "user_name", "registered_id"], term)


def unlinked_active_users(spark: SparkSession, root: str) -> DataFrame:
    return I.unlinked_active_users(clean_posts(spark, root), read_table(spark, root, "registered_users"))
