"""Account feature mart and churn jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import accounts as AC
from tidepool.operators import churn as CH
from tidepool.operators import intent as I
from tidepool.operators import usage as U
from tidepool.operators.contracts import split_status_sheet
from tidepool.plans.contracts import loss_reason_match
from tidepool.sources.storage import new_work_dir, store, write_parquet
from tidepool.sources.tables import read_table, require_columns

MART_INPUTS = {
    "contract_status": {"status": None, "corporate_no": None, "seats": None, "active_16_of_28": None,
                        "active_4_of_7": None},
    "companies": {"company_id": None, "corporate_no": None, "account_id": None},
    "memberships": {"membership_id": None, "account_id": None},
    "saved_items": {"container_id": None, "container_kind": None, "membership_id": None, "item_id": None},
    "account_notes": {"id": None, "membership_id": None, "company_id": None},
    "intent_scores": {"client_id": None, "corporate_no": None, "level": None, "change_date": None},
    "category_views": {"corporate_no": None, "category_id": None, "view_date": None},
}


def wide_mart(spark: SparkSession, root: str, as_of: str = "2025-11-30") -> DataFrame:
    t = {}
    for name, cols in MART_INPUTS.items():
        t[name] = read_table(spark, root, name)
        require_columns(t[name], cols, name)
    status = split_status_sheet(t["contract_status"])[0]
    flat = U.flat_events(read_table(spark, root, "web_events"))
    children = AC.child_counts(t["companies"], t["memberships"], t["saved_items"], t["account_notes"])
    intent = I.account_intent_features(t["intent_scores"], t["category_views"], as_of)
    return CH.feature_mart(status, t["companies"], U.usage_metrics(flat), U.page_group_usage(flat), children, intent)


def account_feature_mart(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The mart written as a table; returns the rows read back."""
    out = out or new_work_dir(spark, "account_mart")
    write_parquet(wide_mart(spark, root), out)
    return spark.read.parquet(out).select(*CH.MART_COLUMNS)


def active_contract_accounts(spark: SparkSession, root: str, minimum: int = 10) -> DataFrame:
    return CH.active_contracts(wide_mart(spark, root), minimum)


def churn_observation_alignment(spark: SparkSession, root: str) -> DataFrame:
    return CH.align_observation(store(wide_mart(spark, root), "account_mart"))


def churn_cohort_comparison(spark: SparkSession, root: str) -> DataFrame:
    return CH.compare_cohorts(store(wide_mart(spark, root), "account_mart"))


def churn_drivers(spark: SparkSession, root: str) -> DataFrame:
    return CH.churn_drivers(store(wide_mart(spark, root), "account_mart"))


def churn_rules(spark: SparkSession, root: str) -> DataFrame:
    return CH.churn_rules(store(wide_mart(spark, root), "account_mart"))


def account_risk_dossier(spark: SparkSession, root: str, as_of: str = "2025-11-30", scorer=None) -> DataFrame:
    """One scored JSON document per account with attributes and six months of trends.

    A company with several contracts shows the one with the smallest status.
    """
    companies = read_table(spark, root, "companies")
    status = split_status_sheet(read_table(spark, root, "contract_status"))[0]
    flat = U.flat_events(read_table(spark, root, "web_events"), *U.month_range(as_of))
    trends = U.account_monthly_trends(AC.accounts_of(companies), flat, read_table(spark, root, "memberships"),
                                      read_table(spark, root, "saved_items"), read_table(spark, root, "account_notes"),
                                      as_of)
    first = companies.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.min_by(F.struct("company_id", "name", "corporate_no", "industry_id", "region_code", "employees"),
                 "company_id").alias("c"))
    st = CH.one_contract(status)
    attrs = first.select("account_id", "c.*").join(st, "corporate_no", "left")
    return CH.risk_dossier(attrs, trends, scorer or CH.keyword_risk_scorer)


def churn_risk_scores(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every contract that still runs with its churn risk and main driver.

    Written to ``out``/scores; ``out``/quality tells how well such a model ranks
    contracts that it was not fitted on.
    """
    mart = store(wide_mart(spark, root), "account_mart")
    out = out or new_work_dir(spark, "churn_risk")
    write_parquet(CH.ranking_quality(mart), f"{out}/quality")
    write_parquet(CH.risk_scores(mart), f"{out}/scores")
    return spark.read.parquet(f"{out}/scores")


def account_churn_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Monthly usage of churned accounts up to their contract's end: how early does it drop?"""
    companies = read_table(spark, root, "companies")
    accounts = companies.where("corporate_no IS NOT NULL").groupBy("corporate_no").agg(
        F.min_by("account_id", "company_id").alias("account_id"))
    ends = loss_reason_match(spark, root).where("churned = 1 AND contract_end IS NOT NULL").join(
        accounts.where("account_id IS NOT NULL"), "corporate_no").groupBy("account_id").agg(
        F.max("contract_end").alias("contract_end"))
    return CH.usage_before_end(store(ends, "contract_ends"), U.flat_events(read_table(spark, root, "web_events")),
                               *[read_table(spark, root, t) for t in ("memberships", "saved_items", "account_notes")])
