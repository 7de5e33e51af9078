"""Hand-computed cases of the visit, retention, campaign, key and churn operators."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from tidepool.operators import campaign as C
from tidepool.operators import churn as CH
from tidepool.operators import intent as I
from tidepool.operators import quality as Q
from tidepool.operators import usage as U


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


EVENTS = ("visitor_id string, session_id long, event_ts timestamp, event_name string, page_location string, "
          "engagement_msec long, org_id string, event_date date")
APP = "https://app.example.jp/app/"


@pytest.fixture(scope="module")
def events(spark):
    rows = [("v", 1, "2025-06-01T23:59:59", "page_view", APP + "search", 5, None),
            ("v", 1, "2025-06-01T23:59:59", "page_view", APP + "home", None, "B"),
            ("v", 1, "2025-06-01T23:59:59", "click", None, None, "A"),
            ("v", 1, "2025-06-02T00:00:09", "page_view", APP + "odd", 7, "C"),
            ("v", 1, "2025-06-02T00:00:09", "page_view", APP + "odd", 7, "C"),
            ("v", 1, "2025-06-02T00:00:10", "scroll", APP + "x", None, None),
            ("v", None, "2025-06-02T00:00:09", "page_view", APP + "odd", 7, "C"),
            ("w", 1, "2025-06-03T00:00:00", "click", None, None, None),
            ("w", 2, "2025-07-03T00:00:00", "page_view", APP + "company/1", None, "C"),
            ("v", 3, "2025-07-04T00:00:00", "page_view", None, None, "C")]
    return spark.createDataFrame([(v, s, at(t), e, p, m, o, dt.date.fromisoformat(t[:10]))
                                  for v, s, t, e, p, m, o in rows], EVENTS)


def test_visits(events):
    visits = {(r["visitor_id"], r["session_id"]): tuple(r)[2:] for r in U.session_table(events).drop(
        "started_at", "ended_at").collect()}
    assert visits == {("v", 1): ("A", 11, 6, 4, 3, APP + "home", APP + "odd", 19), ("w", 1): (None, 0, 1, 0, 0, None, None, 0),
                      ("w", 2): ("C", 0, 1, 1, 1, APP + "company/1", APP + "company/1", 0), ("v", 3): ("C", 0, 1, 1, 0, None, None, 0)}


def test_funnel_of_users_and_their_unmapped_pages(events):
    # Users: v in B (home), v in C (odd), w in C (company); the search was in no account.
    assert [tuple(r) for r in U.user_value_funnel(events).orderBy("step_order").collect()] == [
        ("base", 0, 3, 100.0), ("searched", 1, 0, 0.0), ("viewed_company", 2, 1, pytest.approx(100 / 3)), ("used_tracking", 3, 0, 0.0)]
    assert {r["pct"] for r in U.user_value_funnel(events.limit(0)).collect()} == {None}
    assert [tuple(r) for r in U.unclassified_account_pages(events).collect()] == [("C", APP + "odd", 3, 1)]


def test_daily_effect_counts_users_without_posts(spark):
    arms = spark.createDataFrame([("t", "treatment", at("2025-11-29T00:00:00")), ("u", "treatment", at("2025-11-29T12:00:00")),
                                  ("c", "control", at("2025-11-30T00:00:00")), ("x", "control", at("2025-11-01T00:00:00"))],
                                 "user_id string, arm string, baseline timestamp")
    panel = spark.createDataFrame([("t", 1.0, True), ("u", 2.0, True), ("c", 0.5, True), ("x", 9.0, False)],
                                  "user_id string, rate_before double, both_sides boolean")
    posts = spark.createDataFrame([("t", at("2025-11-29T00:00:00")), ("t", at("2025-11-29T23:59:59")), ("t", at("2025-11-28T00:00:00")),
                                   ("t", at("2025-11-30T00:00:00")), ("u", at("2025-11-30T13:00:00")), ("x", at("2025-11-01T01:00:00"))],
                                  "user_id string, created_at timestamp")
    # The second day of u is only half in the window, so neither u nor its last post counts then.
    assert [tuple(r) for r in C.daily_effect(posts, panel, arms).orderBy("day").collect()] == [
        (0, 2, 1, 1.0, 0.0, 1.0, 1.0), (1, 1, 0, 1.0, None, None, 1.0)]


def test_label_distribution_has_every_arm_and_side(spark):
    window = spark.createDataFrame([("p", "control", "before"), ("q", "control", "before"), ("r", "treatment", "after")],
                                   "post_id string, arm string, side string")
    labels = spark.createDataFrame([("p", "joy", 1), ("p", "joy", 4), ("q", "joy", 4), ("q", "fear", 2), ("z", "joy", 5)],
                                   "post_id string, label string, strength int")
    rows = {tuple(r)[:3]: tuple(r)[3:] for r in C.arm_label_distribution(window, labels, ["joy", "fear", "other"]).collect()}
    assert len(rows) == 12 and rows["control", "before", "joy"] == (2, 2, 100.0, 3.0)
    assert rows["control", "before", "fear"] == (1, 2, 50.0, 2.0) and rows["control", "before", "other"] == (0, 2, 0.0, None)
    assert rows["treatment", "after", "joy"] == (0, 0, None, None)


def test_orphan_keys_find_their_parent(spark):
    child = spark.createDataFrame([("A1",), (" a1",), (" a1",), ("b2　",), ("c",), ("",), (" ",), (None,)], "k string")
    parent = spark.createDataFrame([("A1",), ("A1",), ("B2",), ("b2",), (" ",), (None,)], "p string")
    found = Q.repaired_keys(Q.Relation("r", "child", "k", "parent", "p"), child, parent)
    assert {tuple(r)[1:] for r in found.collect()} == {
        (" a1", 2, 1, "repaired", "A1"), ("b2　", 1, 2, "ambiguous", None), ("c", 1, 0, "unresolved", None), ("", 1, 0, "unresolved", None)}


def test_viewers_of_chosen_categories_by_current_level(spark):
    day = dt.date(2025, 11, 30)
    views = spark.createDataFrame([("1", day, "k", "crm tools"), ("1", day, "k", "crm tools"), ("2", day, "k", "crm tools"),
                                   ("1", day, "z", "food"), ("3", dt.date(2025, 11, 1), "k", "crm tools")],
                                  "corporate_no string, view_date date, category_id string, category string")
    scores = spark.createDataFrame([("x", 1, 3, dt.date(2025, 9, 1)), ("x", 1, 2, dt.date(2025, 9, 2)), ("y", 1, 3, dt.date(2025, 9, 1)),
                                    ("y", 2, 3, dt.date(2025, 12, 1))], "client_id string, corporate_no long, level int, change_date date")
    assert [tuple(r) for r in I.category_company_intent(views, scores, ["CRM"]).collect()] == [("k", "crm tools", 2, 1, 1)]


def test_usage_until_the_contract_ends(spark, events):
    ends = spark.createDataFrame([("C", dt.date(2025, 7, 3)), ("D", dt.date(2025, 7, 3))], "account_id string, contract_end date")
    members = spark.createDataFrame([("m", "C")], "membership_id string, account_id string")
    saved = spark.createDataFrame([("l", "list", "m", at("2025-04-02T00:00:00")), ("l", "list", "m", at("2025-06-02T00:00:00"))],
                                  "container_id string, container_kind string, membership_id string, created_at timestamp")
    notes = spark.createDataFrame([("m", at("2025-06-30T00:00:00")), ("m", at("2025-07-04T00:00:00"))], "membership_id string, created_at timestamp")
    rows = CH.usage_before_end(ends, events, members, saved, notes).orderBy("month").collect()
    assert [(r["account_id"], r["month"], *tuple(r)[3:]) for r in rows] == [
        ("C", "2025-04", 3, None, None, 1, 0, None), ("C", "2025-05", 2, None, None, 0, 0, None),
        ("C", "2025-06", 1, 3, 1, 0, 1, 100.0), ("C", "2025-07", 0, 1, 1, 0, 0, pytest.approx(100 / 3))]


def test_risk_rises_with_what_churned_accounts_share(spark):
    r = random.Random(1)
    rows = [(str(i), f"A{i}", i % 2, *[float(i % 2 * 3 + r.random()) if f == "users" else r.random() for f in CH.DRIVER_FEATURES])
            for i in range(60)]
    rows += [("like churned", "X", 0, *[3.5 if f == "users" else 0.5 for f in CH.DRIVER_FEATURES]),
             ("unknown", "Y", 0, *[None] * len(CH.DRIVER_FEATURES))]
    mart = spark.createDataFrame(rows, "corporate_no string, account_id string, churned int, "
                                 + ", ".join(f"{f} double" for f in CH.DRIVER_FEATURES))
    rated = {r["corporate_no"]: r for r in CH.risk_scores(mart).collect()}
    assert len(rated) == 32 and rated["like churned"]["level"] == "high" and rated["like churned"]["main_driver"] == "users"
    assert tuple(rated["unknown"])[2:] == (None, "unknown", None) and rated["0"]["level"] == "low"
    assert {r["level"] for r in CH.risk_scores(mart.where("churned = 0")).collect()} == {"unknown"}
    quality = CH.ranking_quality(mart).collect()
    assert sum(r["rows"] for r in quality) == 61 and min(r["auc"] for r in quality) > 0.9
