"""Audience report jobs over the post snapshots of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import audience as A
from tidepool.operators.mentions import mention_links, mention_network
from tidepool.plans.common import ACTIVITY_COLUMNS, CLEAN_POSTS_SQL, audience, clean_posts
from tidepool.sources.tables import read_table


def daily_audience_activity(spark: SparkSession, root: str, excluded: list[str] = ()) -> DataFrame:
    return A.daily_activity(audience(spark, root, excluded, ACTIVITY_COLUMNS))


def monthly_active_users(spark: SparkSession, root: str, excluded: list[str] = ()) -> DataFrame:
    return A.monthly_active_users(audience(spark, root, excluded, ACTIVITY_COLUMNS))


def audience_kpis(spark: SparkSession, root: str, excluded: list[str] = ()) -> DataFrame:
    aud = audience(spark, root, excluded, ACTIVITY_COLUMNS)
    return A.activity_kpis(A.daily_activity(aud), A.monthly_active_users(aud))


def user_lifetime(spark: SparkSession, root: str, excluded: list[str] = ()) -> DataFrame:
    return A.user_lifetime(audience(spark, root, excluded))


def cumulative_users(spark: SparkSession, root: str, excluded: list[str] = ()) -> DataFrame:
    return A.cumulative_users(audience(spark, root, excluded, ACTIVITY_COLUMNS))


def daily_posts_moving_average(spark: SparkSession, root: str, n: int = 7) -> DataFrame:
    return A.moving_average(A.daily_activity(audience(spark, root, columns=ACTIVITY_COLUMNS)), n)


def share_of_voice(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return A.share_of_voice(A.daily_activity(audience(spark, root, columns=ACTIVITY_COLUMNS)), k)


def concentration_curve(spark: SparkSession, root: str, top: float = 0.2) -> DataFrame:
    return A.concentration_curve(A.user_lifetime(audience(spark, root, columns=ACTIVITY_COLUMNS + ['user_name', 'badge'])), top)


def source_leaderboard(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    return A.source_leaderboard(A.daily_activity(audience(spark, root, columns=ACTIVITY_COLUMNS)), n)


def user_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Whether an audience stays: how many of each week's new users post again in later weeks."""
    return A.retention_cohorts(audience(spark, root, columns=["created_at", "user_id", "handle"]))


def user_mention_network(spark: SparkSession, root: str) -> DataFrame:
    """Influence of accounts in the network of who mentions whom."""
    return mention_network(mention_links(clean_posts(spark, root, ["handle", "content"])))


def weekday_hour_matrix(spark: SparkSession, root: str) -> DataFrame:
    return A.weekday_hour_matrix(audience(spark, root, columns=ACTIVITY_COLUMNS))


def dataset_summary(spark: SparkSession, root: str) -> DataFrame:
    return A.dataset_summary(clean_posts(spark, root))


def keyword_top_values(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    return A.keyword_top_values(read_table(spark, root, "post_snapshots"), n)


def export_audience_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Leaderboard rows with the KPI row attached, written as JSON and CSV.

    ``out`` defaults to a fresh folder under the shared checkpoint folder.
    The rows returned are read back from the JSON output.
    """
    from tidepool.sources.storage import new_work_dir, write_delimited, write_json

    aud = audience(spark, root)
    daily = A.daily_activity(aud)
    board = A.source_leaderboard(daily)
    kpis = A.activity_kpis(daily, A.monthly_active_users(aud)).select("mau_max", "top_source")
    rows = board.crossJoin(F.broadcast(kpis))
    out = out or new_work_dir(spark, "audience_report")
    write_json(rows.coalesce(1), f"{out}/json")
    write_delimited(rows.coalesce(1), f"{out}/csv")
    schema = "rank int, source string, engagement bigint, posts bigint, dau_mean double, " \
             "per_post double, mau_max bigint, top_source string"
    return spark.read.schema(schema).json(f"{out}/json")


# Reference SQL (DuckDB dialect) stating what the jobs above return.
DAILY_AUDIENCE_ACTIVITY_SQL = CLEAN_POSTS_SQL + """
SELECT day, source, count(DISTINCT post_id) AS posts, count(DISTINCT user_id) AS dau,
       coalesce(sum(likes), 0) AS likes, coalesce(sum(reposts), 0) AS reposts, coalesce(sum(replies), 0) AS replies,
       coalesce(sum(quotes), 0) AS quotes, coalesce(sum(engagement), 0) AS engagement
FROM aud GROUP BY day, source
UNION ALL
SELECT day, NULL, count(DISTINCT post_id), count(DISTINCT user_id), coalesce(sum(likes), 0), coalesce(sum(reposts), 0),
       coalesce(sum(replies), 0), coalesce(sum(quotes), 0), coalesce(sum(engagement), 0)
FROM aud GROUP BY day
"""

MONTHLY_ACTIVE_USERS_SQL = CLEAN_POSTS_SQL + """
SELECT month, count(DISTINCT user_id) AS mau, count(DISTINCT post_id) AS posts FROM aud GROUP BY month
"""

CUMULATIVE_USERS_SQL = CLEAN_POSTS_SQL + """
, firsts AS (SELECT user_id, min(day) AS day FROM aud WHERE user_id IS NOT NULL GROUP BY user_id),
days AS (SELECT DISTINCT day FROM aud)
SELECT d.day, (SELECT count(*) FROM firsts f WHERE f.day = d.day) AS new_users,
       (SELECT count(*) FROM firsts f WHERE f.day <= d.day) AS cumulative_users
FROM days d
"""

DATASET_SUMMARY_SQL = CLEAN_POSTS_SQL + """
SELECT count(*) AS rows, count(DISTINCT user_id) AS users, count(DISTINCT post_id) AS posts,
       min(created_at) AS first_at, max(created_at) AS last_at,
       CAST(floor(date_diff('second', min(created_at), max(created_at)) / 86400) AS BIGINT) AS span_days,
       sum(likes) AS likes, sum(reposts) AS reposts, sum(replies) AS replies, sum(quotes) AS quotes
FROM clean
"""

KEYWORD_TOP_VALUES_SQL = """
SELECT coalesce(keyword, '(none)') AS keyword, count(*) AS rows, count(DISTINCT post.id) AS posts,
       count(DISTINCT s."user".id) AS users
FROM post_snapshots s GROUP BY 1 ORDER BY rows DESC, keyword LIMIT 20
"""

USER_LIFETIME_SQL = CLEAN_POSTS_SQL + """
SELECT user_id, min(created_at) AS first_post_at, count(DISTINCT post_id) AS posts,
       sum(engagement) AS engagement_sum, avg(engagement) AS engagement_mean,
       CAST(hour(timezone('UTC', arg_max(created_at, (created_at, post_id)))) AS INT) AS last_hour,
       CAST(dayofweek(timezone('UTC', arg_max(created_at, (created_at, post_id)))) + 1 AS INT) AS last_weekday,
       arg_max_null(user_name, (created_at, post_id)) AS user_name, arg_max_null(badge, (created_at, post_id)) AS badge
FROM aud WHERE user_id IS NOT NULL GROUP BY user_id
"""
