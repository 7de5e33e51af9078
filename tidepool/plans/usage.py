"""Web-usage jobs: flat events, usage metrics, page groups, reach and funnels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import accounts as AC
from tidepool.operators import usage as U
from tidepool.operators.contracts import split_status_sheet
from tidepool.sources.storage import new_work_dir, write_parquet
from tidepool.sources.tables import read_table

FLAT_COLUMNS = ["event_date", "event_ts", "event_name", "visitor_id", "session_id", "page_location",
                "page_title", "engagement_msec", "org_id"]


def flat_events(spark: SparkSession, root: str, start: str = "2025-06-01", end: str = "2025-11-30") -> DataFrame:
    return U.flat_events(read_table(spark, root, "web_events"), start, end)


def ingest_web_events(spark: SparkSession, root: str, start: str = "2025-06-01", end: str = "2025-11-30",
                      out: str | None = None) -> DataFrame:
    """Flat events of the date range, written partitioned by event date."""
    out = out or new_work_dir(spark, "web_events_flat")
    write_parquet(flat_events(spark, root, start, end), out, ["event_date"])
    return spark.read.parquet(out).select(*FLAT_COLUMNS)


def usage_metrics(spark: SparkSession, root: str) -> DataFrame:
    return U.usage_metrics(flat_events(spark, root))


def top_pages(spark: SparkSession, root: str, account: str | None = None, n: int = 100) -> DataFrame:
    return U.top_pages(flat_events(spark, root), account, n)


def top_pages_per_account(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return U.top_pages_per_account(flat_events(spark, root), k)


def page_group_usage(spark: SparkSession, root: str) -> DataFrame:
    return U.page_group_usage(flat_events(spark, root))


def unclassified_pages(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    return U.unclassified_pages(flat_events(spark, root), n)


def feature_adoption(spark: SparkSession, root: str) -> DataFrame:
    return U.feature_adoption(U.page_group_usage(flat_events(spark, root)))


def clean_status(spark: SparkSession, root: str) -> DataFrame:
    return split_status_sheet(read_table(spark, root, "contract_status"))[0]


def monthly_feature_reach(spark: SparkSession, root: str) -> DataFrame:
    st = U.account_status(read_table(spark, root, "companies"), clean_status(spark, root))
    return U.monthly_feature_reach(flat_events(spark, root), st)


def funnel_flags(spark: SparkSession, root: str, as_of: str = "2025-11-30") -> DataFrame:
    flags = AC.activity_flags(*[read_table(spark, root, t) for t in
                                ("companies", "memberships", "saved_items", "account_notes")])
    return U.funnel_flags(flat_events(spark, root, *U.days_until(as_of)), flags, as_of)


def value_funnel(spark: SparkSession, root: str, as_of: str = "2025-11-30") -> DataFrame:
    return U.value_funnel(funnel_flags(spark, root, as_of))


def account_segments(spark: SparkSession, root: str) -> DataFrame:
    """Per account: company bands of its first company, seats band and contract status."""
    companies = read_table(spark, root, "companies")
    bands = AC.company_profile_bands(companies)
    first = (companies.where(F.col("account_id").isNotNull())
             .groupBy("account_id").agg(F.min("company_id").alias("company_id")))
    comp = first.join(companies.select("company_id", "corporate_no"), "company_id").join(bands, "company_id", "left")
    st = clean_status(spark, root).groupBy("corporate_no").agg(
        F.min("status").alias("status"), F.min_by("seats", "status").alias("seats"))
    j = comp.join(st, "corporate_no", "left")
    return j.select("account_id", "staff_band", "industry", "region_group",
                    AC.seats_band("seats").alias("seats_band"),
                    F.coalesce("status", F.lit("unknown")).alias("status"))


def funnel_by_segment(spark: SparkSession, root: str, min_size: int = 3) -> DataFrame:
    kinds = ["staff_band", "industry", "region_group", "seats_band", "status"]
    return U.funnel_by_segment(funnel_flags(spark, root), account_segments(spark, root), kinds, min_size,
                               {"status": 1})


def top_page_features(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return U.top_page_features(flat_events(spark, root), k)


def heavy_user_accounts(spark: SparkSession, root: str, p: float = 0.8) -> DataFrame:
    usage = U.page_group_usage(flat_events(spark, root)).select("account_id", "total")
    return U.flag_top_percentile(usage, "total", p).select("account_id", "total", "threshold", "heavy")


def org_id_match_rate(spark: SparkSession, root: str) -> DataFrame:
    return U.org_id_match_rate(flat_events(spark, root), read_table(spark, root, "companies"))


def account_monthly_trends(spark: SparkSession, root: str, as_of: str = "2025-11-30") -> DataFrame:
    companies = read_table(spark, root, "companies")
    return U.account_monthly_trends(AC.accounts_of(companies), flat_events(spark, root, *U.month_range(as_of)),
                                    read_table(spark, root, "memberships"), read_table(spark, root, "saved_items"),
                                    read_table(spark, root, "account_notes"), as_of)


def web_session_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One row per visit, written as a table to ``out``: the base for journey analysis."""
    out = out or new_work_dir(spark, "web_sessions")
    write_parquet(U.session_table(flat_events(spark, root)), out)
    return spark.read.parquet(out)


def user_value_funnel(spark: SparkSession, root: str, as_of: str = "2025-11-30") -> DataFrame:
    """Share of single users who reach each value step in the 90 days before ``as_of``."""
    return U.user_value_funnel(flat_events(spark, root, *U.days_until(as_of)))


def unclassified_account_pages(spark: SparkSession, root: str) -> DataFrame:
    """Who uses pages that no feature rule covers yet."""
    return U.unclassified_account_pages(flat_events(spark, root))


# Reference SQL (DuckDB dialect) for the flat events and the usage metrics.
FLAT_EVENTS_SQL = """
WITH flat AS (
  SELECT strptime(event_date, '%Y%m%d')::DATE AS event_date, event_ts, event_name, visitor_id,
         list_filter(event_params, lambda x: x.key = 'ga_session_id')[1].value.int_value AS session_id,
         list_filter(event_params, lambda x: x.key = 'page_location')[1].value.string_value AS page_location,
         list_filter(event_params, lambda x: x.key = 'page_title')[1].value.string_value AS page_title,
         list_filter(user_properties, lambda x: x.key = 'org_id')[1].value.string_value AS org_id
  FROM web_events
  WHERE NOT intraday AND regexp_full_match(event_date, '[0-9]{8}') AND event_date BETWEEN '20250601' AND '20251130')
"""

USAGE_METRICS_SQL = FLAT_EVENTS_SQL + """
SELECT org_id AS account_id, strftime(event_date, '%Y-%m') AS month, count(DISTINCT visitor_id) AS users,
       count(DISTINCT (visitor_id, session_id)) FILTER (WHERE session_id IS NOT NULL) AS sessions,
       count(*) FILTER (WHERE event_name = 'page_view') AS page_views,
       count(*) FILTER (WHERE event_name = 'first_visit') AS first_visits, count(*) AS events,
       min(event_date) AS first_date, max(event_date) AS last_date
FROM flat GROUP BY 1, 2
UNION ALL
SELECT 'ALL', strftime(event_date, '%Y-%m'), count(DISTINCT visitor_id),
       count(DISTINCT (visitor_id, session_id)) FILTER (WHERE session_id IS NOT NULL),
       count(*) FILTER (WHERE event_name = 'page_view'), count(*) FILTER (WHERE event_name = 'first_visit'), count(*),
       min(event_date), max(event_date)
FROM flat GROUP BY 2
"""

ORG_ID_MATCH_RATE_SQL = FLAT_EVENTS_SQL + """
, acc AS (SELECT DISTINCT account_id FROM companies WHERE account_id IS NOT NULL)
SELECT count(*) AS events, count(org_id) AS with_org,
       count(*) FILTER (WHERE org_id IN (SELECT account_id FROM acc)) AS matched,
       100.0 * count(*) FILTER (WHERE org_id IN (SELECT account_id FROM acc)) / count(*) AS match_pct,
       count(DISTINCT org_id) FILTER (WHERE org_id NOT IN (SELECT account_id FROM acc)) AS unmatched_orgs
FROM flat
"""
