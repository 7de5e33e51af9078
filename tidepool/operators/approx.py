"""Approximate audience figures for very large inputs.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
the Greenwald-Khanna summary (``percentile_approx``); both merge partial
sketches map-side, so a hot group costs one sketch per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.text import TAG_PATTERNS, extract_all
from tidepool.functions.time import day_of

PERCENTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9, "p99": 0.99}


def daily_reach(audience: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per (day, source) and per day (source NULL): approximate distinct users and posts."""
    a = audience.withColumn("day", day_of("created_at"))
    aggs = [F.approx_count_distinct("user_id", rsd).cast("bigint").alias("dau_approx"),
            F.approx_count_distinct("post_id", rsd).cast("bigint").alias("posts_approx")]
    by_source = a.groupBy("day", "source").agg(*aggs)
    all_ = a.groupBy("day").agg(*aggs).withColumn("source", F.lit(None).cast("string"))
    return by_source.unionByName(all_.select(*by_source.columns))


def engagement_quantiles(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per source: exact post count and approximate engagement percentiles (rank error 1/accuracy)."""
    x = clean.where(F.col("engagement").isNotNull())
    q = F.percentile_approx("engagement", list(PERCENTILES.values()), accuracy)
    g = x.groupBy("source").agg(F.count(F.lit(1)).cast("bigint").alias("posts"), q.alias("_q"))
    return g.select("source", "posts", *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(PERCENTILES)])


def top_hashtags_per_day(clean: DataFrame, k: int = 20) -> DataFrame:
    """Up to k most frequent word-grammar hashtags per UTC day.

    Counts are aggregated per (day, tag) with map-side partial sums, so
    the estimate is exact; ties are broken by tag.
    """
    tags = clean.select(day_of("created_at").alias("day"),
                        F.explode(extract_all("content", TAG_PATTERNS["word"])).alias("tag"))
    g = tags.where(F.col("day").isNotNull()).groupBy("day", "tag").agg(
        F.count(F.lit(1)).cast("bigint").alias("occurrences_est"))
    w = Window.partitionBy("day").orderBy(F.col("occurrences_est").desc(), F.col("tag").asc())
    return g.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).drop("_r")
