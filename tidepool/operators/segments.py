"""User profiles and rule-based segmentation (core users, influencers).

Every operator takes an optional ``by`` list so that each audience (for
example each source) is profiled on its own span and percentiles in one plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.stats import exact_quantiles
from tidepool.functions.time import day_of
from tidepool.operators.engagement import long_form

TYPES = ["likes", "reposts", "replies", "quotes"]


def user_profile(clean: DataFrame, by: list[str] = ()) -> DataFrame:
    """Per user: activity, engagement sums and means, followers, badge and rates."""
    by = list(by)
    posts = clean.withColumn("_day", day_of("created_at"))
    span = posts.groupBy(*by).agg(
        (F.datediff(F.max("_day"), F.min("_day")) + 1).alias("_span"))
    per = posts.where(F.col("user_id").isNotNull()).groupBy(*by, "user_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("posts"),
        *[F.sum(t).cast("bigint").alias(f"{t}_sum") for t in TYPES],
        *[F.avg(t).alias(f"{t}_mean") for t in TYPES],
        F.count_distinct("_day").cast("bigint").alias("active_days"),
        F.max("followers").cast("bigint").alias("followers"),
        F.coalesce(F.bool_or("badge"), F.lit(False)).alias("verified"))
    per = per.join(F.broadcast(span), by) if by else per.crossJoin(F.broadcast(span))
    weighted = F.col("likes_mean") + 2 * F.col("reposts_mean") + 3 * F.col("quotes_mean")
    rate = F.when(F.col("followers").isNull() | (F.col("followers") == 0), F.lit(0.0)) \
            .otherwise(weighted / F.col("followers"))
    diversity = sum(F.coalesce(F.col(f"{t}_sum") > 0, F.lit(False)).cast("int") for t in TYPES) / 4.0
    return per.select(
        *by, "user_id", "posts", *[f"{t}_sum" for t in TYPES], *[f"{t}_mean" for t in TYPES],
        "active_days", "followers", "verified",
        (F.col("posts") / F.col("_span")).alias("frequency"),
        (F.col("active_days") / F.col("_span")).alias("continuity"),
        weighted.alias("weighted"), rate.alias("engagement_rate"), diversity.alias("diversity"))


def _thresholds(profile: DataFrame, by: list[str]) -> DataFrame:
    """Per group: P90 of posts, likes and reposts means, P80 of diversity, P95 of reposts + quotes."""
    x = profile.withColumn("rq", F.col("reposts_sum") + F.col("quotes_sum"))
    long = long_form(x, ["posts", "likes_mean", "reposts_mean", "diversity", "rq"], ids=by, name="m", value="v")
    q = exact_quantiles(long, "v", {"p80": 0.8, "p90": 0.9, "p95": 0.95}, [*by, "m"])
    pick = lambda m, p: F.max(F.when(F.col("m") == m, F.col(p))).alias(f"t_{m}_{p}")
    return q.groupBy(*by).agg(pick("posts", "p90"), pick("likes_mean", "p90"), pick("reposts_mean", "p90"),
                              pick("diversity", "p80"), pick("rq", "p95"))


def user_segments(profile: DataFrame, by: list[str] = ()) -> DataFrame:
    """Core and influencer flags by threshold rules, and one segment per user."""
    by = list(by)
    t = _thresholds(profile, by)
    p = profile.join(F.broadcast(t), by, "left") if by else profile.crossJoin(F.broadcast(t))
    ok = lambda c: F.coalesce(c, F.lit(False))
    c1 = ok(F.col("posts") >= F.col("t_posts_p90"))
    c2 = ok(F.col("likes_mean") >= F.col("t_likes_mean_p90")) | ok(F.col("reposts_mean") >= F.col("t_reposts_mean_p90"))
    c3 = ok(F.col("continuity") >= 0.8)
    c4 = ok(F.col("diversity") >= F.col("t_diversity_p80"))
    i1 = ok(F.col("followers") >= 1000) | ok(F.col("followers") / F.col("posts") >= 100)
    i2 = ok(F.col("engagement_rate") >= 0.05)
    i3 = ok(F.col("verified"))
    i4 = ok(F.col("reposts_sum") + F.col("quotes_sum") >= F.col("t_rq_p95"))
    core_score = sum(c.cast("int") for c in (c1, c2, c3, c4))
    inf_score = sum(c.cast("int") for c in (i1, i2, i3, i4))
    reasons = F.concat_ws("+", F.when(c1, "posts"), F.when(c2, "engagement"),
                          F.when(c3, "continuity"), F.when(c4, "diversity"))
    out = p.select(*by, "user_id", core_score.cast("int").alias("core_score"), reasons.alias("core_reasons"),
                   inf_score.cast("int").alias("influencer_score"), "frequency")
    core, inf = F.col("core_score") >= 2, F.col("influencer_score") >= 2
    seg = (F.when(core & inf, "core_influencer").when(inf, "influencer").when(core, "core")
           .when(F.col("frequency") >= 1.0 / 7, "active").otherwise("casual"))
    return out.select(*by, "user_id", core.alias("core"), "core_score", "core_reasons",
                      inf.alias("influencer"), "influencer_score", seg.alias("segment"))


def segment_summary(profile: DataFrame, segments: DataFrame) -> DataFrame:
    """Per segment: users, post statistics, engagement means, median followers, shares."""
    j = profile.join(segments.select("user_id", "segment"), "user_id")
    g = j.groupBy("segment").agg(
        F.count(F.lit(1)).cast("bigint").alias("users"), F.avg("posts").alias("posts_mean"),
        F.sum("posts").cast("bigint").alias("posts_sum"), F.avg("likes_mean").alias("likes_mean"),
        F.avg("reposts_mean").alias("reposts_mean"), F.avg("continuity").alias("continuity_mean"))
    q = exact_quantiles(j.select("segment", "posts", "followers").unpivot(["segment"], ["posts", "followers"], "m", "v"),
                        "v", {"med": 0.5}, ["segment", "m"])
    q = q.groupBy("segment").agg(F.max(F.when(F.col("m") == "posts", F.col("med"))).alias("posts_median"),
                                 F.max(F.when(F.col("m") == "followers", F.col("med"))).alias("followers_median"))
    all_ = Window.partitionBy()
    return g.join(q, "segment", "left").select(
        "segment", "users", "posts_mean", "posts_median", "posts_sum", "likes_mean", "reposts_mean",
        "continuity_mean", "followers_median",
        (100.0 * F.col("users") / F.sum("users").over(all_)).alias("user_share_pct"),
        (100.0 * F.col("posts_sum") / F.sum("posts_sum").over(all_)).alias("post_share_pct"))


def compare_audiences(clean: DataFrame, by: str = "source") -> DataFrame:
    """Segment each group's audience on its own thresholds and span, then compare."""
    prof = user_profile(clean, [by])
    seg = user_segments(prof, [by])
    j = prof.join(seg.select(by, "user_id", "segment"), [by, "user_id"])
    g = j.groupBy(by, "segment").agg(F.count(F.lit(1)).cast("bigint").alias("users"),
                                     F.avg("posts").alias("posts_mean"),
                                     F.avg("engagement_rate").alias("engagement_rate_mean"))
    total = F.sum("users").over(Window.partitionBy(by))
    return g.select(by, "segment", "users", (100.0 * F.col("users") / total).alias("pct"),
                    "posts_mean", "engagement_rate_mean", total.cast("bigint").alias("source_users"))


def audience_overlap(clean: DataFrame, by: str = "source") -> DataFrame:
    """For every pair of groups: user-set sizes, intersection, only-A and Jaccard."""
    members = clean.where(F.col("user_id").isNotNull()).select(by, "user_id").distinct()
    sizes = members.groupBy(by).agg(F.count(F.lit(1)).alias("n"))
    groups = members.groupBy("user_id").agg(F.collect_list(by).alias("_all")).where(F.size("_all") > 1)
    both = (groups.select("_all", F.explode("_all").alias("source_a"))
            .select("source_a", F.explode(F.filter("_all", lambda b: b > F.col("source_a"))).alias("source_b"))
            .groupBy("source_a", "source_b").agg(F.count(F.lit(1)).alias("both")))
    sa = sizes.select(F.col(by).alias("source_a"), F.col("n").alias("users_a"))
    sb = sizes.select(F.col(by).alias("source_b"), F.col("n").alias("users_b"))
    pairs = sa.crossJoin(F.broadcast(sb)).where(F.col("source_a") < F.col("source_b"))
    out = pairs.join(both, ["source_a", "source_b"], "left").withColumn("both", F.coalesce("both", F.lit(0)))
    return out.select("source_a", "source_b", F.col("users_a").cast("bigint"), F.col("users_b").cast("bigint"),
                      F.col("both").cast("bigint"), (F.col("users_a") - F.col("both")).cast("bigint").alias("only_a"),
                      (F.col("both") / (F.col("users_a") + F.col("users_b") - F.col("both"))).alias("jaccard"))
