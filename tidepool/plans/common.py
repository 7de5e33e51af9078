"""Shared inputs of the jobs: clean posts, audience posts, post features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.operators import posts as P
from tidepool.sources.tables import read_table


# Clean-post columns the activity counts need; jobs that need text or
# profile fields read the full clean table.
ACTIVITY_COLUMNS = ["created_at", "user_id", "handle", "likes", "reposts", "replies", "quotes", "engagement"]


def clean_posts(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    return P.clean_posts(read_table(spark, root, "post_snapshots"), columns)


def audience(spark: SparkSession, root: str, excluded: list[str] = (), columns: list[str] | None = None) -> DataFrame:
    return P.audience_posts(clean_posts(spark, root, columns), excluded)


def features(spark: SparkSession, root: str) -> DataFrame:
    return P.post_features(clean_posts(spark, root))


# Reference SQL (DuckDB dialect) for the clean and audience posts, the base of
# the audience queries' reference SQL below and in the other plan modules.
CLEAN_POSTS_SQL = r"""
WITH flat AS (
  SELECT post.id AS post_id, source, ingested_at, to_timestamp(post.created_epoch) AS created_at,
         s."user".id AS user_id, s."user".name AS user_name, s."user".badge AS badge,
         s."user".followers AS followers,
         nullif(regexp_extract(post.url, '^https://x\.example/([^/]+)/status', 1), '') AS handle,
         post.url AS url, post.content AS content, len(post.media) AS media_count,
         post.likes AS likes, post.reposts AS reposts, post.replies AS replies, post.quotes AS quotes,
         post.likes + post.reposts + post.replies + post.quotes AS engagement
  FROM post_snapshots s WHERE post.id IS NOT NULL),
clean AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY ingested_at DESC, source ASC) AS rn FROM flat)
  WHERE rn = 1),
aud AS (
  SELECT *, CAST(timezone('UTC', created_at) AS DATE) AS day,
         strftime(timezone('UTC', created_at), '%Y-%m') AS month
  FROM clean WHERE handle IS NOT NULL AND created_at IS NOT NULL)
"""
