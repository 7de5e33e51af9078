"""The network of accounts that mention each other in posts, and their influence in it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.functions.text import MENTION_PATTERN, extract_all
from tidepool.sources.storage import store


def mention_links(clean: DataFrame) -> DataFrame:
    """(src, dst, weight): how many posts of one handle mention another; mentions of oneself are left out."""
    named = clean.where("handle IS NOT NULL").select(
        F.col("handle").alias("src"), F.explode(F.array_distinct(extract_all("content", MENTION_PATTERN))).alias("dst"))
    return named.select("src", F.substr("dst", F.lit(2)).alias("dst")).where("src <> dst").groupBy("src", "dst").agg(
        F.count(F.lit(1)).alias("weight"))


def influence(links: DataFrame, damping: float = 0.85, tolerance: float = 1e-9) -> DataFrame:
    """(handle, influence): PageRank over weighted links (src, dst, weight); all influence sums to 1.

    A handle without outgoing links spreads its influence evenly over all.  That
    only scales everybody's influence alike, so it is left to a division at the
    end, and what remains is a sum over paths: each pass adds what arrives over
    paths of one more link.  Passes get smaller quickly, since few accounts lie
    on long paths, and end when one adds less than ``tolerance`` of the total.
    """
    out = links.groupBy("src").agg(F.sum("weight").alias("_all"))
    shares = store(links.join(out, "src").select("src", "dst", (damping * F.col("weight") / F.col("_all")).alias("share")),
                   "mention_shares")
    step = store(shares.select(F.explode(F.array("src", "dst")).alias("handle")).distinct().withColumn(
        "amount", F.lit(1.0)), "mention_influence")
    steps, total = step, step.count()
    while True:
        step = store(step.join(shares, F.col("handle") == F.col("src")).groupBy(F.col("dst").alias("handle")).agg(
            F.sum(F.col("amount") * F.col("share")).alias("amount")), "mention_influence")
        added = step.agg(F.sum("amount")).first()[0] or 0.0
        steps, total = steps.unionByName(step), total + added
        if added <= tolerance * total:
            return steps.groupBy("handle").agg((F.sum("amount") / total).alias("influence"))


def mention_network(links: DataFrame) -> DataFrame:
    """Per handle with a link: how many it mentions, how many mention it, in how many posts, and its influence."""
    links = store(links, "mention_links")
    out = links.groupBy(F.col("src").alias("handle")).agg(F.count(F.lit(1)).alias("mentions"))
    into = links.groupBy(F.col("dst").alias("handle")).agg(F.count(F.lit(1)).alias("mentioned_by"),
                                                           F.sum("weight").alias("posts_received"))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("mentions", "mentioned_by", "posts_received")]
    return influence(links).join(out, "handle", "left").join(into, "handle", "left").select(
        "handle", *counts, "influence")
