"""Purchase-intent score history: level counts, categories, clients, transitions.

The corporate number is an integer in the score table and text elsewhere;
joins compare its decimal text exactly, so padded or prefixed keys never match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.text import contains_any

COMPONENTS = ["views_2w", "views_2m", "spike", "frequency"]


def corp_text(col: str = "corporate_no") -> F.Column:
    return F.col(col).cast("string")


def recent(df: DataFrame, col: str, as_of: str, days: int, upper: bool = False) -> DataFrame:
    """Rows with ``col`` on or after as_of - (days - 1); optionally not after as_of."""
    end = F.to_date(F.lit(as_of))
    cond = F.col(col) >= F.date_sub(end, days - 1)
    if upper:
        cond = cond & (F.col(col) <= end)
    return df.where(cond)


def level_counts(scores: DataFrame, as_of: str = "2025-11-30", days: int = 7) -> DataFrame:
    r = recent(scores, "change_date", as_of, days).where(F.col("level").isin(2, 3))
    g = r.groupBy("level").agg(F.count_distinct("corporate_no").alias("companies"), F.count(F.lit(1)).alias("rows"))
    spine = scores.sparkSession.createDataFrame([(2,), (3,)], "level int")
    return spine.join(g, "level", "left").select(
        "level", F.coalesce("companies", F.lit(0)).cast("bigint").alias("companies"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


def category_intent(views: DataFrame, scores: DataFrame, as_of: str = "2025-11-30", days: int = 7,
                    n: int = 20) -> DataFrame:
    """Per category viewed in the window: joined rows with recent middle/high
    scores (fan-out counted) and distinct companies at each level.

    Both sides are reduced to one row per company before the join, so the
    fan-out count is a product of two counts, never materialised rows.
    """
    v = (recent(views, "view_date", as_of, days, upper=True)
         .groupBy("corporate_no", "category_id", "category").agg(F.count(F.lit(1)).alias("_v")))
    s = (recent(scores, "change_date", as_of, days, upper=True).where(F.col("level").isin(2, 3))
         .groupBy(corp_text().alias("corporate_no")).agg(
             F.count(F.lit(1)).alias("_r"), F.max((F.col("level") == 2).cast("int")).alias("_mid"),
             F.max((F.col("level") == 3).cast("int")).alias("_high")))
    j = v.join(s, "corporate_no")
    g = j.groupBy("category_id", "category").agg(
        F.sum(F.col("_v") * F.col("_r")).cast("bigint").alias("joined_rows"),
        F.count_distinct(F.when(F.col("_mid") == 1, F.col("corporate_no"))).cast("bigint").alias("companies_mid"),
        F.count_distinct(F.when(F.col("_high") == 1, F.col("corporate_no"))).cast("bigint").alias("companies_high"))
    return g.orderBy(F.col("joined_rows").desc(), F.col("category_id").asc()).limit(n)


def client_ranking(scores: DataFrame, as_of: str = "2025-11-30", days: int = 7, n: int = 20) -> DataFrame:
    r = recent(scores, "change_date", as_of, days)
    g = r.groupBy("client_id").agg(
        F.count_distinct(F.when(F.col("level") == 2, F.col("corporate_no"))).cast("bigint").alias("mid"),
        F.count_distinct(F.when(F.col("level") == 3, F.col("corporate_no"))).cast("bigint").alias("high"))
    g = g.withColumn("total", F.col("mid") + F.col("high"))
    order = [F.col("total").desc(), F.col("client_id").asc()]
    top = g.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")) \
              .select("rank", "client_id", "mid", "high", "total")


def score_composition(scores: DataFrame) -> DataFrame:
    return scores.groupBy("level").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count("total").cast("bigint").alias("rows_with_components"),
        *[F.avg(c).alias(f"{c}_mean") for c in COMPONENTS],
        F.avg("total").alias("total_mean"), F.min("total").alias("total_min"), F.max("total").alias("total_max"))


def level_transitions(scores: DataFrame) -> DataFrame:
    g = scores.where(F.col("previous_level").isNotNull() & F.col("level").isNotNull()) \
              .groupBy("previous_level", "level").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    return g.withColumn("pct", 100.0 * F.col("rows") / F.sum("rows").over(Window.partitionBy("previous_level")))


def high_intent_rate(scores: DataFrame, by: str = "issue") -> DataFrame:
    g = scores.where(F.col(by).isNotNull()).groupBy(by).agg(
        *[F.count_if(F.col("level") == i).cast("bigint").alias(f"level{i}") for i in (1, 2, 3)],
        F.count(F.lit(1)).cast("bigint").alias("rows"))
    return g.withColumn("high_pct", 100.0 * F.col("level3") / F.col("rows"))


def account_intent_features(scores: DataFrame, views: DataFrame, as_of: str = "2025-11-30",
                            category: str = "k09", days: int = 30) -> DataFrame:
    """Per client account: level shares, companies, latest change, recency flags
    and the number of recent middle/high companies that viewed a competitor category."""
    end = F.to_date(F.lit(as_of))
    per = scores.groupBy("client_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        (100.0 * F.count_if(F.col("level") == 3) / F.count(F.lit(1))).alias("high_pct"),
        (100.0 * F.count_if(F.col("level") == 2) / F.count(F.lit(1))).alias("mid_pct"),
        F.count_distinct("corporate_no").cast("bigint").alias("companies"),
        F.max("change_date").alias("latest_change"),
        F.max((F.col("level") == 3).cast("int")).alias("any_high"))
    viewers = (recent(views, "view_date", as_of, days, upper=True).where(F.col("category_id") == category)
               .select("corporate_no").distinct())
    comp = (recent(scores, "change_date", as_of, days).where(F.col("level").isin(2, 3))
            .select("client_id", corp_text().alias("corporate_no")).distinct()
            .join(viewers, "corporate_no").groupBy("client_id").agg(F.count(F.lit(1)).alias("competitor")))
    j = per.join(comp, "client_id", "left")
    changed = F.coalesce(F.col("latest_change") >= F.date_sub(end, days - 1), F.lit(False))
    competitor = F.coalesce("competitor", F.lit(0)).cast("bigint")
    any_high = F.coalesce("any_high", F.lit(0)) == 1
    return j.select(
        "client_id", "rows", "high_pct", "mid_pct", "companies", "latest_change",
        any_high.cast("int").alias("any_high"), changed.cast("int").alias("changed_30d"),
        competitor.alias("competitor"), (competitor > 0).cast("int").alias("has_competitor"),
        (any_high | (F.col("mid_pct") > 0) | (competitor > 0)).cast("int").alias("interest"),
        (changed & any_high).cast("int").alias("recent_activation"))


def recent_named_companies(scores: DataFrame, companies: DataFrame, level: int = 3, n: int = 100) -> DataFrame:
    s = scores.where(F.col("level") == level).withColumn("_key", corp_text())
    c = companies.where(F.col("corporate_no").isNotNull()).select(
        F.col("corporate_no").alias("_key"), "company_id", "name")
    j = s.join(c, "_key")
    return j.orderBy(F.col("change_date").desc(), "client_id", "corporate_no", "company_id").limit(n) \
            .select("client_id", "corporate_no", "company_id", "name", "change_date", "previous_level")


def daily_trend(scores: DataFrame) -> DataFrame:
    return scores.groupBy("change_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_distinct("corporate_no").cast("bigint").alias("companies"),
        F.count_distinct("client_id").cast("bigint").alias("clients"),
        F.count_if(F.col("level") == 3).cast("bigint").alias("high_rows"))


def category_company_intent(views: DataFrame, scores: DataFrame, terms: list[str], as_of: str = "2025-11-30",
                            days: int = 7) -> DataFrame:
    """Per category whose name holds a term: recent viewers, and how many of them now stand at middle and high intent."""
    viewers = recent(views.where(contains_any("category", terms, ignore_case=True)), "view_date", as_of, days,
                     upper=True).select("category_id", "category", "corporate_no").distinct()
    current = scores.where(F.col("change_date") <= F.to_date(F.lit(as_of))).groupBy("client_id", "corporate_no").agg(
        F.max(F.struct("change_date", "level"))["level"].alias("level"))
    levels = current.groupBy(corp_text().alias("corporate_no")).agg(
        F.max((F.col("level") == 2).cast("int")).alias("_mid"), F.max((F.col("level") == 3).cast("int")).alias("_high"))
    return viewers.join(levels, "corporate_no", "left").groupBy("category_id", "category").agg(
        F.count("corporate_no").alias("viewers"), F.coalesce(F.sum("_mid"), F.lit(0)).alias("companies_mid"),
        F.coalesce(F.sum("_high"), F.lit(0)).alias("companies_high"))
