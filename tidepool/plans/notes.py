"""Sales-note jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.operators import notes as N
from tidepool.operators.scoring import keyword_scorer
from tidepool.sources.storage import new_work_dir, write_parquet
from tidepool.sources.tables import read_table


def _notes(spark, root):
    return read_table(spark, root, "account_notes")


def note_term_frequency(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    return N.term_frequency(_notes(spark, root), k)


def note_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    return N.quality_profile(_notes(spark, root))


def note_keyword_categories(spark: SparkSession, root: str) -> DataFrame:
    return N.keyword_categories(_notes(spark, root))


def note_parseability_tiers(spark: SparkSession, root: str) -> DataFrame:
    return N.parseability_tiers(_notes(spark, root))


def note_weekday_profile(spark: SparkSession, root: str, tz: str = "Asia/Tokyo") -> DataFrame:
    return N.calendar_profile(_notes(spark, root), tz)


def note_account_sentiment(spark: SparkSession, root: str, scorer=keyword_scorer, failed_out: str | None = None) -> DataFrame:
    """How positive the sales notes of each account and month are; notes that could not be rated are listed in ``failed_out``."""
    notes = _notes(spark, root)
    ratings = N.rated_contents(notes, scorer)
    write_parquet(N.unrated_notes(notes, ratings), failed_out or new_work_dir(spark, "unrated_notes"))
    return N.account_sentiment(notes, read_table(spark, root, "memberships"), read_table(spark, root, "companies"), ratings)


# Reference SQL (DuckDB dialect) stating what the jobs above return.
NOTE_QUALITY_PROFILE_SQL = """
WITH n AS (SELECT coalesce(length(content), 0) AS n FROM account_notes)
SELECT count(*) AS total, count(*) FILTER (WHERE n = 0) AS empty, count(*) FILTER (WHERE n < 10) AS short,
       count(*) FILTER (WHERE n >= 10) AS valid, count(*) FILTER (WHERE n <= 9) AS band_0_9,
       count(*) FILTER (WHERE n BETWEEN 10 AND 49) AS band_10_49, count(*) FILTER (WHERE n BETWEEN 50 AND 99) AS band_50_99,
       count(*) FILTER (WHERE n BETWEEN 100 AND 499) AS band_100_499, count(*) FILTER (WHERE n >= 500) AS band_500_plus
FROM n
"""

NOTE_PARSEABILITY_TIERS_SQL = """
WITH n AS (
  SELECT id, coalesce(length(content), 0) AS length,
         coalesce(regexp_matches(lower(content),
           '予算|budget|見積|pricing|競合|competitor|解約|懸念|left|追加|導入|renewal|更新|訪問|打ち合わせ|demo'), false) AS kw
  FROM account_notes)
SELECT id, CAST(length AS INT) AS length,
       CASE WHEN length >= 50 AND kw THEN 'high' WHEN length >= 50 THEN 'medium' ELSE 'low' END AS tier
FROM n
"""

NOTE_KEYWORD_CATEGORIES_SQL = """
SELECT * FROM (VALUES ('budget'), ('competition'), ('churn_risk'), ('expansion'), ('meeting')) c(category)
JOIN (
  SELECT 'budget' AS category, count(*) FILTER (WHERE regexp_matches(lower(content), '予算|budget|見積|pricing')) AS notes,
         100.0 * count(*) FILTER (WHERE regexp_matches(lower(content), '予算|budget|見積|pricing')) / count(*) AS pct
  FROM account_notes
  UNION ALL SELECT 'competition', count(*) FILTER (WHERE regexp_matches(lower(content), '競合|competitor')),
         100.0 * count(*) FILTER (WHERE regexp_matches(lower(content), '競合|competitor')) / count(*) FROM account_notes
  UNION ALL SELECT 'churn_risk', count(*) FILTER (WHERE regexp_matches(lower(content), '解約|懸念|left')),
         100.0 * count(*) FILTER (WHERE regexp_matches(lower(content), '解約|懸念|left')) / count(*) FROM account_notes
  UNION ALL SELECT 'expansion', count(*) FILTER (WHERE regexp_matches(lower(content), '追加|導入|renewal|更新')),
         100.0 * count(*) FILTER (WHERE regexp_matches(lower(content), '追加|導入|renewal|更新')) / count(*) FROM account_notes
  UNION ALL SELECT 'meeting', count(*) FILTER (WHERE regexp_matches(lower(content), '訪問|打ち合わせ|demo')),
         100.0 * count(*) FILTER (WHERE regexp_matches(lower(content), '訪問|打ち合わせ|demo')) / count(*) FROM account_notes
) USING (category)
"""
