"""Each job against its reference SQL, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import duckdb
import pytest

from tidepool.plans import accounts, audience, intent, notes, quality, usage
from tidepool.sources.tables import INPUT_TABLES

from conftest import assert_same_rows

CASES = [
    (audience.daily_audience_activity, audience.DAILY_AUDIENCE_ACTIVITY_SQL),
    (audience.monthly_active_users, audience.MONTHLY_ACTIVE_USERS_SQL),
    (audience.cumulative_users, audience.CUMULATIVE_USERS_SQL),
    (audience.dataset_summary, audience.DATASET_SUMMARY_SQL),
    (audience.keyword_top_values, audience.KEYWORD_TOP_VALUES_SQL),
    (audience.user_lifetime, audience.USER_LIFETIME_SQL),
    (accounts.most_saved_companies, accounts.MOST_SAVED_COMPANIES_SQL),
    (accounts.monthly_saved_trend, accounts.MONTHLY_SAVED_TREND_SQL),
    (accounts.download_activity_profile, accounts.DOWNLOAD_ACTIVITY_PROFILE_SQL),
    (accounts.account_child_counts, accounts.ACCOUNT_CHILD_COUNTS_SQL),
    (accounts.company_feature_mart, accounts.COMPANY_FEATURE_MART_SQL),
    (intent.score_composition, intent.SCORE_COMPOSITION_SQL),
    (intent.level_transitions, intent.LEVEL_TRANSITIONS_SQL),
    (intent.high_intent_rate_by_issue, intent.HIGH_INTENT_RATE_BY_ISSUE_SQL),
    (intent.daily_intent_trend, intent.DAILY_INTENT_TREND_SQL),
    (intent.intent_level_counts, intent.INTENT_LEVEL_COUNTS_SQL),
    (intent.client_intent_ranking, intent.CLIENT_INTENT_RANKING_SQL),
    (notes.note_quality_profile, notes.NOTE_QUALITY_PROFILE_SQL),
    (notes.note_parseability_tiers, notes.NOTE_PARSEABILITY_TIERS_SQL),
    (quality.foreign_key_audit, quality.FOREIGN_KEY_AUDIT_SQL),
    (usage.usage_metrics, usage.USAGE_METRICS_SQL),
    (usage.org_id_match_rate, usage.ORG_ID_MATCH_RATE_SQL),
    (notes.note_keyword_categories, notes.NOTE_KEYWORD_CATEGORIES_SQL),
    (intent.recent_high_intent_companies, intent.RECENT_HIGH_INTENT_COMPANIES_SQL),
]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, folder, job, sql):
    root = f"{data_dir}/{folder}"
    got = job(spark, root).collect()
    want = duck(root).execute(sql).fetchall()
    assert_same_rows(got, want)
