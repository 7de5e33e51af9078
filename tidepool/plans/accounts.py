"""Account, list and download jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.operators import accounts as A
from tidepool.operators.companies import company_mart
from tidepool.sources.storage import new_work_dir, write_parquet
from tidepool.sources.tables import read_table


def _t(spark, root, *names):
    return [read_table(spark, root, n) for n in names]


def most_saved_companies(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    saved, companies = _t(spark, root, "saved_items", "companies")
    return A.most_saved(saved, companies, n)


def list_membership_stats(spark: SparkSession, root: str) -> DataFrame:
    return A.membership_stats(read_table(spark, root, "saved_items"))


def top_list_creators(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    saved, mem = _t(spark, root, "saved_items", "memberships")
    return A.top_list_creators(saved, mem, n)


def account_drilldown(spark: SparkSession, root: str, account: str = "A0000000001") -> DataFrame:
    companies, mem, saved = _t(spark, root, "companies", "memberships", "saved_items")
    return A.account_drilldown(companies, mem, saved, account)


def account_activity_flags(spark: SparkSession, root: str) -> DataFrame:
    return A.activity_flags(*_t(spark, root, "companies", "memberships", "saved_items", "account_notes"))


def account_child_counts(spark: SparkSession, root: str) -> DataFrame:
    return A.child_counts(*_t(spark, root, "companies", "memberships", "saved_items", "account_notes"))


def member_list_download_overlap(spark: SparkSession, root: str, n: int = 200) -> DataFrame:
    return A.list_download_overlap(read_table(spark, root, "saved_items"), n)


def monthly_saved_trend(spark: SparkSession, root: str) -> DataFrame:
    return A.monthly_saved_trend(read_table(spark, root, "saved_items"))


def company_profile_bands(spark: SparkSession, root: str) -> DataFrame:
    return A.company_profile_bands(read_table(spark, root, "companies"))


def download_activity_profile(spark: SparkSession, root: str) -> DataFrame:
    """Downloads per day, to see trends, and per hour of day, to see peak times."""
    return A.download_activity(read_table(spark, root, "saved_items"))


def company_feature_mart(spark: SparkSession, root: str, as_of: str = "2025-11-30", out: str | None = None) -> DataFrame:
    """Companies with their intent, interest, lists, downloads and notes, written as a table for targeting and models."""
    out = out or new_work_dir(spark, "company_mart")
    write_parquet(company_mart(*_t(spark, root, "companies", "intent_scores", "category_views", "saved_items",
                                   "account_notes"), as_of), out)
    return spark.read.parquet(out)


# Reference SQL (DuckDB dialect) stating what the jobs above return.
COMPANY_FEATURE_MART_SQL = r"""
WITH s AS (
  SELECT CAST(corporate_no AS VARCHAR) AS k, max(level) AS top,
         max(level) FILTER (WHERE change_date = last) AS latest
  FROM (SELECT *, max(change_date) OVER (PARTITION BY corporate_no) AS last
        FROM intent_scores WHERE change_date <= DATE '2025-11-30')
  GROUP BY 1),
v AS (
  SELECT corporate_no AS k, count(*) FILTER (WHERE view_date >= DATE '2025-11-01') AS recent,
         count(DISTINCT category_id) AS categories
  FROM category_views WHERE view_date <= DATE '2025-11-30' GROUP BY 1),
i AS (
  SELECT item_id AS k, count(DISTINCT container_id) FILTER (WHERE container_kind = 'list') AS lists,
         count(DISTINCT container_id) FILTER (WHERE container_kind = 'download') AS downloads
  FROM saved_items
  WHERE CAST(timezone('UTC', created_at) AS DATE) BETWEEN DATE '2025-11-01' AND DATE '2025-11-30' GROUP BY 1),
n AS (
  SELECT company_id AS k, count(*) OVER (PARTITION BY company_id) AS notes,
         regexp_replace(upper(priority), '^[\s\x{3000}]+|[\s\x{3000}]+$', '', 'g') AS priority
  FROM account_notes WHERE CAST(timezone('UTC', created_at) AS DATE) <= DATE '2025-11-30'
  QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY created_at DESC, id DESC) = 1)
SELECT c.company_id, c.corporate_no, s.latest, s.top, CASE WHEN s.latest = 3 THEN 1 ELSE 0 END,
       coalesce(v.recent, 0), coalesce(v.categories, 0), coalesce(i.lists, 0), coalesce(i.downloads, 0),
       coalesce(n.notes, 0), n.priority
FROM companies c LEFT JOIN s ON c.corporate_no = s.k LEFT JOIN v ON c.corporate_no = v.k
LEFT JOIN i ON c.company_id = i.k LEFT JOIN n ON c.company_id = n.k
"""

MOST_SAVED_COMPANIES_SQL = """
WITH per AS (
  SELECT container_kind, item_id, count(DISTINCT container_id) AS containers, count(*) AS links,
         count(DISTINCT membership_id) AS members
  FROM saved_items WHERE item_id IS NOT NULL GROUP BY container_kind, item_id),
j AS (SELECT p.*, c.name FROM per p JOIN companies c ON c.company_id = p.item_id),
r AS (SELECT *, row_number() OVER (PARTITION BY container_kind ORDER BY containers DESC, links DESC, item_id) AS rank
      FROM j)
SELECT container_kind, CAST(rank AS INT) AS rank, item_id AS company_id, name, containers, links, members
FROM r WHERE rank <= 20
"""

MONTHLY_SAVED_TREND_SQL = """
SELECT strftime(timezone('UTC', created_at), '%Y-%m') AS month, container_kind, count(*) AS rows,
       count(DISTINCT container_id) AS containers, count(DISTINCT membership_id) AS members,
       count(DISTINCT item_id) AS companies
FROM saved_items GROUP BY 1, 2
"""

ACCOUNT_CHILD_COUNTS_SQL = """
WITH acc AS (SELECT DISTINCT account_id FROM companies WHERE account_id IS NOT NULL),
mem AS (SELECT membership_id, account_id FROM memberships WHERE account_id IS NOT NULL),
s AS (SELECT m.account_id, si.* FROM saved_items si JOIN mem m ON m.membership_id = si.membership_id)
SELECT a.account_id,
       (SELECT count(DISTINCT membership_id) FROM mem WHERE mem.account_id = a.account_id) AS members,
       (SELECT count(DISTINCT container_id) FROM s WHERE s.account_id = a.account_id AND container_kind = 'list') AS lists,
       (SELECT count(DISTINCT container_id) FROM s WHERE s.account_id = a.account_id AND container_kind = 'download')
         AS downloads,
       (SELECT count(DISTINCT item_id) FROM s WHERE s.account_id = a.account_id) AS saved_companies,
       (SELECT count(DISTINCT n.id) FROM account_notes n JOIN mem ON mem.membership_id = n.membership_id
        WHERE mem.account_id = a.account_id) AS notes
FROM acc a
"""

DOWNLOAD_ACTIVITY_PROFILE_SQL = """
WITH d AS (SELECT container_id, timezone('UTC', min(created_at)) AS t FROM saved_items
           WHERE container_kind = 'download' AND container_id IS NOT NULL GROUP BY 1)
SELECT 'day' AS unit, CAST(t AS DATE) AS day, CAST(NULL AS INT) AS hour, count(*) AS downloads
FROM d WHERE t IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'hour', NULL, CAST(h AS INT), count(d.container_id) FROM range(24) r(h) LEFT JOIN d ON hour(d.t) = h GROUP BY 3
"""
