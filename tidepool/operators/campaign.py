"""Campaign impact: arms, the per-user before/after panel, summaries and tests.

The comparison is observational: users choose to join the campaign.  Every
per-user measure is a grouped aggregate; tests run on a handful of
aggregated rows (moments per arm) and only the p-value itself is Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.stats import chi2_p_value, exact_quantiles, ordered_rank, t_p_value
from tidepool.functions.text import TAG_PATTERNS, extract_all
from tidepool.functions.time import day_of, utc_timestamp, whole_days
from tidepool.operators.sampling import hash_order

TREATMENT, CONTROL = "treatment", "control"
ARMS = [TREATMENT, CONTROL]
ENGAGEMENT_MEASURES = ["likes", "reposts", "replies"]


def assign_arms(audience: DataFrame, campaign_tag: str = "#ひかりチャレンジ",
                control_baseline: str = "2025-10-31T00:00:00Z") -> DataFrame:
    """Treatment: users with a post carrying the tag (whole-tag match), baseline
    at their first such post.  Control: every other posting user, fixed baseline."""
    tagged = F.array_contains(extract_all("content", TAG_PATTERNS["delimited"]), F.lit(campaign_tag))
    per = audience.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.min(F.when(tagged, F.col("created_at"))).alias("_first"))
    return per.select("user_id", F.when(F.col("_first").isNotNull(), TREATMENT).otherwise(CONTROL).alias("arm"),
                      F.coalesce("_first", utc_timestamp(control_baseline)).alias("baseline"))


def window_posts(audience: DataFrame, arms: DataFrame, start: str, end: str) -> DataFrame:
    """Audience posts inside [start, end] of users with an arm, with side before/after."""
    s, e = utc_timestamp(start), utc_timestamp(end)
    p = audience.where((F.col("created_at") >= s) & (F.col("created_at") <= e))
    j = p.join(arms, "user_id")
    return j.withColumn("side", F.when(F.col("created_at") < F.col("baseline"), "before").otherwise("after"))


def pre_post_panel(audience: DataFrame, arms: DataFrame, start: str = "2025-10-01T00:00:00Z",
                   end: str = "2025-11-30T23:59:59Z") -> DataFrame:
    """Per user: posts before and after the baseline, daily rates, change, ratio, modal source."""
    return window_panel(window_posts(audience, arms, start, end), start, end)


def window_panel(wp: DataFrame, start: str, end: str) -> DataFrame:
    """The panel of ``pre_post_panel`` from posts already placed before or after their user's baseline."""
    per_source = wp.groupBy("user_id", "source").agg(F.count(F.lit(1)).alias("_c"))
    modal = per_source.groupBy("user_id").agg(
        F.min_by("source", F.struct(-F.col("_c"), F.col("source"))).alias("modal_source"))
    counts = wp.groupBy("user_id", "arm", "baseline").agg(
        F.count_if(F.col("side") == "before").cast("bigint").alias("before"),
        F.count_if(F.col("side") == "after").cast("bigint").alias("after"))
    s, e = utc_timestamp(start), utc_timestamp(end)
    x = counts.join(modal, "user_id").select(
        "user_id", "arm", "before", "after",
        F.greatest(whole_days(s, F.col("baseline")), F.lit(1)).cast("bigint").alias("days_before"),
        F.greatest(whole_days(F.col("baseline"), e), F.lit(1)).cast("bigint").alias("days_after"),
        "modal_source")
    x = x.withColumn("rate_before", F.col("before") / F.col("days_before")) \
         .withColumn("rate_after", F.col("after") / F.col("days_after"))
    return x.select("user_id", "arm", "before", "after", "days_before", "days_after", "rate_before", "rate_after",
                    (F.col("rate_after") - F.col("rate_before")).alias("rate_change"),
                    F.when(F.col("before") > 0, F.col("rate_after") / F.col("rate_before")).alias("ratio"),
                    "modal_source", ((F.col("before") > 0) & (F.col("after") > 0)).alias("both_sides"))


def arm_summary(panel: DataFrame) -> DataFrame:
    p = panel.where("both_sides")
    g = p.groupBy("arm").agg(
        F.count(F.lit(1)).cast("bigint").alias("users"), F.avg("days_before").alias("days_before_mean"),
        F.avg("days_after").alias("days_after_mean"),
        *[F.avg(c).alias(f"{c}_mean") for c in ("before", "after", "rate_before", "rate_after", "ratio")],
        F.stddev_samp("ratio").alias("ratio_std"), F.min("ratio").alias("ratio_min"), F.max("ratio").alias("ratio_max"))
    cols = ["before", "after", "rate_before", "rate_after", "ratio"]
    long = p.select("arm", *[F.col(c).cast("double") for c in cols]).unpivot(["arm"], cols, "m", "v")
    q = exact_quantiles(long, "v", {"med": 0.5}, ["arm", "m"]).groupBy("arm").agg(
        *[F.max(F.when(F.col("m") == c, F.col("med"))).alias(f"{c}_median") for c in cols])
    return g.join(q, "arm", "left").select(
        "arm", "users", "days_before_mean", "days_after_mean", "before_mean", "before_median", "after_mean",
        "after_median", "rate_before_mean", "rate_before_median", "rate_after_mean", "rate_after_median",
        "ratio_mean", "ratio_median", "ratio_std", "ratio_min", "ratio_max")


def _arm_pivot(df: DataFrame, by: list[str], value: str) -> DataFrame:
    return df.groupBy(*by).agg(
        F.count_if(F.col("arm") == TREATMENT).cast("bigint").alias("treatment_users"),
        F.count_if(F.col("arm") == CONTROL).cast("bigint").alias("control_users"),
        F.avg(F.when(F.col("arm") == TREATMENT, F.col(value))).alias("treatment_ratio_mean"),
        F.avg(F.when(F.col("arm") == CONTROL, F.col(value))).alias("control_ratio_mean"))


def stratified_effect(panel: DataFrame) -> DataFrame:
    p = panel.where("both_sides")
    by_source = p.select(F.lit("modal_source").alias("strata_kind"), F.col("modal_source").alias("stratum"), "arm", "ratio")
    by_prior = p.select(F.lit("prior_activity").alias("strata_kind"),
                        F.when(F.col("before") <= 5, "up_to_5").otherwise("over_5").alias("stratum"), "arm", "ratio")
    g = _arm_pivot(by_source.unionByName(by_prior), ["strata_kind", "stratum"], "ratio")
    effect = F.when((F.col("treatment_users") > 0) & (F.col("control_users") > 0),
                    F.col("treatment_ratio_mean") - F.col("control_ratio_mean"))
    return g.withColumn("effect", effect)


def loyalty_tier_effect(panel: DataFrame) -> DataFrame:
    p = panel.where("both_sides")
    q = exact_quantiles(p, "before", {"q1": 0.25, "q3": 0.75})
    t = p.crossJoin(F.broadcast(q)).withColumn(
        "tier", F.when(F.col("before") <= F.col("q1"), "low").when(F.col("before") >= F.col("q3"), "high")
        .otherwise("middle"))
    g = t.groupBy("tier", "arm").agg(F.count(F.lit(1)).cast("bigint").alias("users"),
                                     F.avg("before").alias("before_mean"), F.avg("after").alias("after_mean"))
    g = g.withColumn("change", F.col("after_mean") - F.col("before_mean"))
    w = Window.partitionBy("tier")
    treat = F.max(F.when(F.col("arm") == TREATMENT, F.col("change"))).over(w)
    ctrl = F.max(F.when(F.col("arm") == CONTROL, F.col("change"))).over(w)
    return g.withColumn("did", treat - ctrl)


def user_side_means(wp: DataFrame, users: DataFrame, measures: list[str] = ENGAGEMENT_MEASURES) -> DataFrame:
    """Per user and side: mean of each measure per post."""
    return wp.join(users, "user_id", "left_semi").groupBy("user_id", "arm", "side").agg(
        *[F.avg(m).alias(m) for m in measures])


def pre_post_engagement(wp: DataFrame, panel: DataFrame, measures: list[str] = ENGAGEMENT_MEASURES) -> DataFrame:
    """Per arm and measure: mean over users of their per-post means, before and after."""
    users = panel.where("both_sides").select("user_id")
    um = user_side_means(wp, users, measures)
    long = um.unpivot(["user_id", "arm", "side"], measures, "measure", "v")
    g = long.groupBy("arm", "measure").agg(
        F.count_distinct("user_id").cast("bigint").alias("users"),
        F.avg(F.when(F.col("side") == "before", F.col("v"))).alias("before"),
        F.avg(F.when(F.col("side") == "after", F.col("v"))).alias("after"))
    g = g.withColumn("change", F.col("after") - F.col("before"))
    return g.withColumn("change_pct", F.when(F.col("before") != 0, 100.0 * F.col("change") / F.col("before"))
                        .otherwise(F.lit(0.0)))


def posting_continuity(audience: DataFrame, arms: DataFrame, days: int = 7) -> DataFrame:
    """Distinct active UTC dates in the ``days`` before and after each baseline, per arm."""
    span = F.expr(f"INTERVAL {days} DAYS")
    p = audience.join(arms, "user_id").where(
        (F.col("created_at") >= F.col("baseline") - span) & (F.col("created_at") < F.col("baseline") + span))
    d = day_of("created_at")
    per = p.groupBy("user_id", "arm").agg(
        F.count_distinct(F.when(F.col("created_at") < F.col("baseline"), d)).alias("b"),
        F.count_distinct(F.when(F.col("created_at") >= F.col("baseline"), d)).alias("a"))
    per = per.where((F.col("b") > 0) & (F.col("a") > 0))
    pct = lambda c: 100.0 * F.avg(c.cast("int"))
    return per.groupBy("arm").agg(
        F.count(F.lit(1)).cast("bigint").alias("users"), F.avg("b").alias("dates_before_mean"),
        F.avg("a").alias("dates_after_mean"), pct(F.col("b") == days).alias("pct_exact7_before"),
        pct(F.col("a") == days).alias("pct_exact7_after"), pct(F.col("b") >= days).alias("pct_atleast7_before"),
        pct(F.col("a") >= days).alias("pct_atleast7_after"))


def p_band(p: F.Column) -> F.Column:
    return F.when(p < 0.01, "<0.01").when(p < 0.05, "<0.05").when(p < 0.10, "<0.10").otherwise("ns")


def d_band(d: F.Column) -> F.Column:
    a = F.abs(d)
    return F.when(a < 0.2, "negligible").when(a < 0.5, "small").when(a < 0.8, "medium").otherwise("large")


def welch_test(df: DataFrame, value_cols: list[str], arm: str = "arm", name: str = "measure") -> DataFrame:
    """Welch's t-test and Cohen's d of treatment against control, one row per value column."""
    long = df.select(arm, *[F.col(c).cast("double") for c in value_cols]).unpivot([arm], value_cols, name, "v") \
             .where(F.col("v").isNotNull())
    m = long.groupBy(name).agg(
        *[F.count_if(F.col(arm) == a).cast("bigint").alias(f"n_{a}") for a in ARMS],
        *[F.avg(F.when(F.col(arm) == a, F.col("v"))).alias(f"m_{a}") for a in ARMS],
        *[F.var_samp(F.when(F.col(arm) == a, F.col("v"))).alias(f"s_{a}") for a in ARMS])
    nx, ny, mx, my = F.col("n_treatment"), F.col("n_control"), F.col("m_treatment"), F.col("m_control")
    vx, vy = F.col("s_treatment"), F.col("s_control")
    ok = (nx >= 2) & (ny >= 2) & ((vx > 0) | (vy > 0))
    se2 = vx / nx + vy / ny
    t = F.when(ok, (mx - my) / F.sqrt(se2))
    dof = F.when(ok, se2 * se2 / (F.pow(vx / nx, 2) / (nx - 1) + F.pow(vy / ny, 2) / (ny - 1)))
    pooled = F.sqrt((vx + vy) / 2)
    d = F.when(pooled > 0, (mx - my) / pooled).otherwise(F.lit(0.0))
    out = m.select(name, F.col("n_treatment"), F.col("n_control"), mx.alias("mean_treatment"),
                   my.alias("mean_control"), t.alias("t"), dof.alias("df"), d.alias("d"))
    out = out.withColumn("p", t_p_value(F.col("t"), F.col("df")))
    return out.select(name, "n_treatment", "n_control", "mean_treatment", "mean_control", "t", "df", "p", "d",
                      F.when(F.col("p").isNotNull(), p_band(F.col("p"))).alias("p_band"), d_band(F.col("d")).alias("d_band"))


def chi_square_2x2(df: DataFrame, arm: str = "arm", outcome: str = "positive") -> DataFrame:
    """2 x 2 test of arm against a boolean outcome with Yates' correction."""
    c = df.agg(*[F.count_if((F.col(arm) == a) & (F.col(outcome) == v)).cast("bigint").alias(n)
                 for a, v, n in ((TREATMENT, True, "treat_pos"), (TREATMENT, False, "treat_neg"),
                                 (CONTROL, True, "ctrl_pos"), (CONTROL, False, "ctrl_neg"))])
    a, b, cc, d = (F.col(n).cast("double") for n in ("treat_pos", "treat_neg", "ctrl_pos", "ctrl_neg"))
    n = a + b + cc + d
    r1, r2, k1, k2 = a + b, cc + d, a + cc, b + d
    term = lambda o, r, k: F.pow(F.greatest(F.abs(o - r * k / n) - 0.5, F.lit(0.0)), 2) / (r * k / n)
    ok = (r1 > 0) & (r2 > 0) & (k1 > 0) & (k2 > 0)
    stat = F.when(ok, term(a, r1, k1) + term(b, r1, k2) + term(cc, r2, k1) + term(d, r2, k2)).otherwise(F.lit(0.0))
    out = c.withColumn("statistic", stat)
    return out.withColumn("p", F.when(ok, chi2_p_value(F.col("statistic"))).otherwise(F.lit(1.0)))


def labelled_window_posts(wp: DataFrame, polarity: DataFrame) -> DataFrame:
    return wp.join(polarity, "post_id")


def label_rate_shift(labelled: DataFrame) -> DataFrame:
    both = labelled.groupBy("user_id").agg(F.countDistinct("side").alias("_s")).where("_s = 2").select("user_id")
    x = labelled.join(both, "user_id", "left_semi")
    g = x.groupBy("arm").agg(
        F.count_distinct("user_id").cast("bigint").alias("users"),
        F.count_if(F.col("side") == "before").cast("bigint").alias("posts_before"),
        F.count_if(F.col("side") == "after").cast("bigint").alias("posts_after"),
        (100.0 * F.avg(F.when(F.col("side") == "before", F.col("positive").cast("int")))).alias("pos_pct_before"),
        (100.0 * F.avg(F.when(F.col("side") == "after", F.col("positive").cast("int")))).alias("pos_pct_after"))
    g = g.withColumn("change_pts", F.col("pos_pct_after") - F.col("pos_pct_before"))
    w = Window.partitionBy()
    treat = F.max(F.when(F.col("arm") == TREATMENT, F.col("change_pts"))).over(w)
    ctrl = F.max(F.when(F.col("arm") == CONTROL, F.col("change_pts"))).over(w)
    return g.withColumn("gap_pts", treat - ctrl)


def impact_scorecard(panel: DataFrame, engagement: DataFrame, shift: DataFrame, rate_test: DataFrame,
                     likes_test: DataFrame, chi: DataFrame) -> DataFrame:
    """One row per metric: before, after and change per arm, the gap and a p-value."""
    p = panel.where("both_sides")
    base = p.groupBy("arm").agg(F.avg("before").alias("count_b"), F.avg("after").alias("count_a"),
                                F.avg("rate_before").alias("rate_b"), F.avg("rate_after").alias("rate_a"))
    likes = engagement.where(F.col("measure") == "likes").select("arm", F.col("before").alias("likes_b"),
                                                                 F.col("after").alias("likes_a"))
    share = shift.select("arm", F.col("pos_pct_before").alias("positive_share_b"),
                         F.col("pos_pct_after").alias("positive_share_a"))
    arms = p.sparkSession.createDataFrame([(a,) for a in ARMS], "arm string")
    wide = arms.join(base, "arm", "left").join(likes, "arm", "left").join(share, "arm", "left")
    metrics = ["count", "rate", "likes", "positive_share"]
    long = wide.select("arm", *[F.struct(F.lit(m).alias("metric"), F.col(f"{m}_b").alias("b"),
                                         F.col(f"{m}_a").alias("a")).alias(m) for m in metrics])
    long = long.select("arm", F.explode(F.array(*metrics)).alias("r")).select("arm", "r.*")
    change = F.when(F.col("metric") == "positive_share", F.col("a") - F.col("b")).otherwise(
        F.when(F.col("b") != 0, 100.0 * (F.col("a") - F.col("b")) / F.col("b")).otherwise(F.lit(0.0)))
    long = long.withColumn("c", change)
    piv = long.groupBy("metric").agg(
        *[F.max(F.when(F.col("arm") == a, F.col(k))).alias(f"{a}_{n}")
          for a in ARMS for k, n in (("b", "before"), ("a", "after"), ("c", "change"))])
    rate_p = rate_test.where(F.col("measure") == "rate_change").select(F.col("p").alias("_rp"))
    likes_p = likes_test.where(F.col("measure") == "likes_change").select(F.col("p").alias("_lp"))
    chi_p = chi.select(F.col("p").alias("_cp"))
    ps = rate_p.crossJoin(likes_p).crossJoin(chi_p)  # one row each
    out = piv.crossJoin(F.broadcast(ps))
    pval = (F.when(F.col("metric").isin("count", "rate"), F.col("_rp")).when(F.col("metric") == "likes", F.col("_lp"))
            .otherwise(F.col("_cp")))
    order = F.array_position(F.array(*[F.lit(m) for m in metrics]), F.col("metric"))
    return out.orderBy(order).select(
        "metric", "treatment_before", "treatment_after", "treatment_change", "control_before", "control_after",
        "control_change", (F.col("treatment_change") - F.col("control_change")).alias("gap"), pval.alias("p"))


def balanced_control_sample(wp: DataFrame, cap: int = 10, seed: int | str = 0) -> DataFrame:
    """Per treated user and side up to ``cap`` random window posts; control users
    in seeded random order add up to ``cap`` before rows then ``cap`` after rows
    until the control rows equal the treatment rows (the last user may be cut short)."""
    w = Window.partitionBy("user_id", "side").orderBy(hash_order(seed, "post_id"), F.col("post_id"))
    ranked = wp.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= cap)
    treat = ranked.where(F.col("arm") == TREATMENT)
    total = treat.agg(F.count(F.lit(1)).alias("_total"))
    ctrl = ranked.where(F.col("arm") == CONTROL).withColumn("_u", hash_order(seed, "user_id")) \
                 .withColumn("_side", F.when(F.col("side") == "before", 0).otherwise(1))
    order = [F.col("_u"), F.col("user_id"), F.col("_side"), F.col("_r")]
    pos = ordered_rank(ctrl, order, rank_col="_g", size_col=None)
    kept = pos.crossJoin(F.broadcast(total)).where(F.col("_g") < F.col("_total"))
    cols = ["post_id", "user_id", "arm", "side"]
    return treat.select(*cols).unionByName(kept.select(*cols))


def daily_effect(posts: DataFrame, panel: DataFrame, arms: DataFrame, start: str = "2025-10-01T00:00:00Z",
                 end: str = "2025-12-01T00:00:00Z") -> DataFrame:
    """Posting rate per arm on each day after the user's baseline, treatment minus control.

    Day d is the 24 hours that begin d days after a user's baseline.  A user
    counts on a day if all of it lies from ``start`` to ``end``, with or without
    posts.  How many do is found from the first and last such day of all users.
    """
    day = 86_400_000_000
    since = lambda t: F.unix_micros(t) - F.unix_micros("baseline")
    users = panel.where("both_sides").select("user_id", "rate_before").join(arms, "user_id").withColumns({
        "first": F.greatest(F.ceil(since(utc_timestamp(start)) / day), F.lit(0)).cast("int"),
        "last": (F.floor(since(utc_timestamp(end)) / day) - 1).cast("int")})
    level = users.agg((F.avg(F.when(F.col("arm") == TREATMENT, F.col("rate_before")))
                       - F.avg(F.when(F.col("arm") == CONTROL, F.col("rate_before")))).alias("effect_before"))
    # Users with the same days become one row, so days are only listed for a few rows.
    observed = users.where("first <= last").groupBy("arm", "first", "last").agg(F.count(F.lit(1)).alias("_users")).select(
        "arm", "_users", F.explode(F.sequence("first", "last")).alias("day")).groupBy("arm", "day").agg(
        F.sum("_users").alias("users"), F.lit(0).cast("long").alias("posts"))
    posted = posts.select("user_id", "created_at").join(users, "user_id").withColumn(
        "day", F.floor(since(F.col("created_at")) / day).cast("int")).where("day BETWEEN first AND last").groupBy(
        "arm", "day").agg(F.lit(0).cast("long").alias("users"), F.count(F.lit(1)).alias("posts"))
    per_arm = lambda column, arm: F.coalesce(F.sum(F.when(F.col("arm") == arm, F.col(column))), F.lit(0))
    days = observed.unionByName(posted).groupBy("day").agg(
        *[per_arm(c, arm).alias(f"{arm}_{c}") for arm in ARMS for c in ("users", "posts")])
    rates = days.select("day", *[f"{arm}_users" for arm in ARMS],
                        *[F.try_divide(f"{arm}_posts", f"{arm}_users").alias(f"{arm}_rate") for arm in ARMS])
    return rates.withColumn("effect", F.col("treatment_rate") - F.col("control_rate")).crossJoin(F.broadcast(level))


def arm_label_distribution(window: DataFrame, labels: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Per arm and side of the baseline: posts with each label, their share of all labelled posts, mean strength.

    ``labels`` holds post_id, label and strength, several rows per post at times.
    """
    per_post = labels.groupBy("post_id", "label").agg(F.count("strength").alias("_n"), F.sum("strength").alias("_sum"))
    found = window.select("post_id", "arm", "side").join(per_post, "post_id")
    posts = found.select("arm", "side", "post_id").distinct().groupBy("arm", "side").agg(
        F.count(F.lit(1)).alias("labelled_posts"))
    rows = found.groupBy("arm", "side", "label").agg(F.count(F.lit(1)).alias("posts"), F.sum("_n").alias("_n"),
                                                     F.sum("_sum").alias("_sum"))
    every = window.sparkSession.createDataFrame(
        [(arm, side, label) for arm in ARMS for side in ("before", "after") for label in vocabulary],
        "arm string, side string, label string")
    filled = every.join(posts, ["arm", "side"], "left").join(rows, ["arm", "side", "label"], "left").fillna(
        0, ["posts", "labelled_posts"])
    return filled.select("arm", "side", "label", "posts", "labelled_posts",
                         F.try_divide(100.0 * F.col("posts"), F.col("labelled_posts")).alias("pct"),
                         F.try_divide("_sum", "_n").alias("strength_mean"))
