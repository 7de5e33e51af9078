"""Hashtags and mentions in post text."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.text import MENTION_PATTERN, TAG_PATTERNS, extract_all


def tag_occurrences(posts: DataFrame, pattern: str, text: str = "content",
                    keep: list[str] = ("post_id",)) -> DataFrame:
    """One row per occurrence of ``pattern`` in the text (repeats in a post count)."""
    return posts.select(*keep, F.explode(extract_all(text, pattern)).alias("tag"))


def ranked_top(counts: DataFrame, order: list, n: int, by: list[str] = ()) -> DataFrame:
    """The n first rows per group in ``order``, numbered from 1."""
    w = Window.partitionBy(*by).orderBy(*order)
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)


def tag_frequency(posts: DataFrame, grammar: str = "word", n: int = 100) -> DataFrame:
    """Most used hashtags by occurrences under one tag grammar, case-sensitive."""
    occ = tag_occurrences(posts, TAG_PATTERNS[grammar])
    counts = occ.groupBy("tag").agg(F.count(F.lit(1)).cast("bigint").alias("occurrences"),
                                    F.count_distinct("post_id").cast("bigint").alias("posts"))
    top = counts.orderBy(F.col("occurrences").desc(), F.col("tag").asc()).limit(n)
    return ranked_top(top, [F.col("occurrences").desc(), F.col("tag").asc()], n) \
        .select(F.lit(grammar).alias("grammar"), "rank", "tag", "occurrences", "posts")


def mention_frequency(posts: DataFrame, n: int = 50) -> DataFrame:
    """Most mentioned accounts: occurrences, posts and distinct mentioning users."""
    occ = tag_occurrences(posts, MENTION_PATTERN, keep=["post_id", "user_id"]).withColumnRenamed("tag", "mention")
    counts = occ.groupBy("mention").agg(F.count(F.lit(1)).cast("bigint").alias("occurrences"),
                                        F.count_distinct("post_id").cast("bigint").alias("posts"),
                                        F.count_distinct("user_id").cast("bigint").alias("users"))
    top = counts.orderBy(F.col("occurrences").desc(), F.col("mention").asc()).limit(n)
    return ranked_top(top, [F.col("occurrences").desc(), F.col("mention").asc()], n) \
        .select("rank", "mention", "occurrences", "posts", "users")
