"""One wide row per company: intent, category interest, lists, downloads and sales notes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.time import day_of
from tidepool.operators.intent import corp_text
from tidepool.operators.notes import edge_trim


def company_mart(companies: DataFrame, scores: DataFrame, views: DataFrame, saved: DataFrame, notes: DataFrame,
                 as_of: str = "2025-11-30", days: int = 30) -> DataFrame:
    """Every company with its activity up to ``as_of``; the ``_30d`` counts cover the last ``days`` days.

    Each source is reduced to one row per company key before it is joined, so a
    much viewed or much saved company costs no more than others.
    """
    end = F.to_date(F.lit(as_of))

    def recent(date: Column) -> Column:
        return date > F.date_sub(end, days)

    latest = F.max(F.struct("change_date", "level"))["level"]
    intent = scores.where(F.col("change_date") <= end).groupBy(corp_text().alias("corporate_no")).agg(
        latest.alias("score_latest"), F.max("level").alias("score_max"))
    interest = views.where(F.col("view_date") <= end).groupBy("corporate_no", "category_id").agg(
        F.count_if(recent(F.col("view_date"))).alias("_recent")).groupBy("corporate_no").agg(
        F.sum("_recent").alias("views_30d"), F.count("category_id").alias("categories"))
    day = day_of("created_at")
    containers = saved.where(recent(day) & (day <= end)).select(
        F.col("item_id").alias("company_id"), "container_kind", "container_id").distinct().groupBy("company_id").agg(
        F.count_if(F.col("container_kind") == "list").alias("lists_30d"),
        F.count_if(F.col("container_kind") == "download").alias("downloads_30d"))
    written = notes.where(day <= end).groupBy("company_id").agg(
        F.count(F.lit(1)).alias("notes"),
        F.max_by(edge_trim(F.upper("priority")), F.struct("created_at", "id")).alias("latest_priority"))
    rows = companies.select("company_id", "corporate_no")
    for part, key in ((intent, "corporate_no"), (interest, "corporate_no"), (containers, "company_id"), (written, "company_id")):
        rows = rows.join(part, key, "left")
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return rows.select(
        "company_id", "corporate_no", "score_latest", "score_max",
        F.coalesce((F.col("score_latest") == 3).cast("int"), F.lit(0)).alias("score_is_high"),
        *[count(c) for c in ("views_30d", "categories", "lists_30d", "downloads_30d", "notes")], "latest_priority")
