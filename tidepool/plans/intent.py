"""Purchase-intent jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.operators import intent as I
from tidepool.sources.tables import read_table

# Terms in the names of product categories that sales software belongs to.
SALES_TERMS = ["営業", "CRM", "SFA", "セールス", "リード", "顧客管理", "商談", "MA", "マーケティング"]


def _scores(spark, root):
    return read_table(spark, root, "intent_scores")


def intent_level_counts(spark: SparkSession, root: str, as_of: str = "2025-11-30", days: int = 7) -> DataFrame:
    return I.level_counts(_scores(spark, root), as_of, days)


def category_intent(spark: SparkSession, root: str, as_of: str = "2025-11-30") -> DataFrame:
    return I.category_intent(read_table(spark, root, "category_views"), _scores(spark, root), as_of)


def client_intent_ranking(spark: SparkSession, root: str, as_of: str = "2025-11-30", n: int = 20) -> DataFrame:
    return I.client_ranking(_scores(spark, root), as_of, 7, n)


def score_composition(spark: SparkSession, root: str) -> DataFrame:
    return I.score_composition(_scores(spark, root))


def level_transitions(spark: SparkSession, root: str) -> DataFrame:
    return I.level_transitions(_scores(spark, root))


def high_intent_rate_by_issue(spark: SparkSession, root: str) -> DataFrame:
    return I.high_intent_rate(_scores(spark, root), "issue")


def account_intent_features(spark: SparkSession, root: str, as_of: str = "2025-11-30") -> DataFrame:
    return I.account_intent_features(_scores(spark, root), read_table(spark, root, "category_views"), as_of)


def category_company_intent(spark: SparkSession, root: str, terms: list[str] = SALES_TERMS,
                            as_of: str = "2025-11-30") -> DataFrame:
    """For categories of interest, how many of the companies viewing them now stand at middle or high intent."""
    return I.category_company_intent(read_table(spark, root, "category_views"), _scores(spark, root), terms, as_of)


def recent_high_intent_companies(spark: SparkSession, root: str, level: int = 3, n: int = 100) -> DataFrame:
    return I.recent_named_companies(_scores(spark, root), read_table(spark, root, "companies"), level, n)


def daily_intent_trend(spark: SparkSession, root: str) -> DataFrame:
    return I.daily_trend(_scores(spark, root))


# Reference SQL (DuckDB dialect) stating what the jobs above return.
SCORE_COMPOSITION_SQL = """
SELECT level, count(*) AS rows, count(total) AS rows_with_components, avg(views_2w) AS views_2w_mean,
       avg(views_2m) AS views_2m_mean, avg(spike) AS spike_mean, avg(frequency) AS frequency_mean,
       avg(total) AS total_mean, min(total) AS total_min, max(total) AS total_max
FROM intent_scores GROUP BY level
"""

LEVEL_TRANSITIONS_SQL = """
SELECT previous_level, level, count(*) AS rows,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY previous_level) AS pct
FROM intent_scores WHERE previous_level IS NOT NULL AND level IS NOT NULL GROUP BY 1, 2
"""

HIGH_INTENT_RATE_BY_ISSUE_SQL = """
SELECT issue, count(*) FILTER (WHERE level = 1) AS level1, count(*) FILTER (WHERE level = 2) AS level2,
       count(*) FILTER (WHERE level = 3) AS level3, count(*) AS rows,
       100.0 * count(*) FILTER (WHERE level = 3) / count(*) AS high_pct
FROM intent_scores WHERE issue IS NOT NULL GROUP BY issue
"""

DAILY_INTENT_TREND_SQL = """
SELECT change_date, count(*) AS rows, count(DISTINCT corporate_no) AS companies, count(DISTINCT client_id) AS clients,
       count(*) FILTER (WHERE level = 3) AS high_rows
FROM intent_scores GROUP BY change_date
"""

INTENT_LEVEL_COUNTS_SQL = """
WITH lv AS (SELECT * FROM (VALUES (2), (3)) t(level)),
r AS (SELECT * FROM intent_scores WHERE change_date >= DATE '2025-11-30' - INTERVAL 6 DAY)
SELECT lv.level, count(DISTINCT r.corporate_no) AS companies, count(r.level) AS rows
FROM lv LEFT JOIN r ON r.level = lv.level GROUP BY lv.level
"""

CLIENT_INTENT_RANKING_SQL = """
WITH g AS (
  SELECT client_id, count(DISTINCT corporate_no) FILTER (WHERE level = 2) AS mid,
         count(DISTINCT corporate_no) FILTER (WHERE level = 3) AS high
  FROM intent_scores WHERE change_date >= DATE '2025-11-30' - INTERVAL 6 DAY GROUP BY client_id)
SELECT CAST(row_number() OVER (ORDER BY mid + high DESC, client_id) AS INT) AS rank, client_id, mid, high,
       mid + high AS total
FROM g ORDER BY mid + high DESC, client_id LIMIT 20
"""

RECENT_HIGH_INTENT_COMPANIES_SQL = """
SELECT s.client_id, s.corporate_no, c.company_id, c.name, s.change_date, s.previous_level
FROM intent_scores s JOIN companies c ON c.corporate_no = CAST(s.corporate_no AS VARCHAR)
WHERE s.level = 3
ORDER BY s.change_date DESC, s.client_id, s.corporate_no, c.company_id LIMIT 100
"""
