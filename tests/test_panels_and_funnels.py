"""Hand-computed cases of the campaign panel, the value funnel and user profiles."""

from __future__ import annotations

import datetime as dt

import pytest

from tidepool.operators import campaign as C
from tidepool.operators import segments as S
from tidepool.operators import usage as U


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def test_panel_counts_posts_around_each_baseline(spark):
    arms = spark.createDataFrame([("t", "treatment", at("2025-10-11T12:00:00")), ("c", "control", at("2025-10-01T06:00:00")),
                                  ("x", "control", at("2025-10-31T00:00:00"))], "user_id string, arm string, baseline timestamp")
    posts = spark.createDataFrame([
        ("t", "b", at("2025-10-01T00:00:00")), ("t", "a", at("2025-10-11T11:59:59")), ("t", "a", at("2025-10-11T12:00:00")),
        ("t", "b", at("2025-11-30T23:59:59")), ("t", "b", at("2025-12-01T00:00:00")), ("t", "z", at("2025-09-30T23:59:59")),
        ("c", "a", at("2025-10-02T00:00:00")), ("nobody", "a", at("2025-10-02T00:00:00"))],
        "user_id string, source string, created_at timestamp")
    rows = {r["user_id"]: tuple(r)[1:] for r in C.pre_post_panel(posts, arms).collect()}
    # t: 10 whole days before its baseline and 50 after; a and b tie as its source.  c: less than a day before counts as one.
    assert rows == {
        "t": ("treatment", 2, 2, 10, 50, pytest.approx(0.2), pytest.approx(0.04), pytest.approx(-0.16), pytest.approx(0.2), "a", True),
        "c": ("control", 0, 1, 1, 60, 0.0, pytest.approx(1 / 60), pytest.approx(1 / 60), None, "a", False)}


def test_funnel_steps_are_independent(spark):
    app = "https://app.example.jp/app/"
    rows = [("A", app + "search", "2025-11-30"), ("A", app + "company/1", "2025-09-01"), ("B", app + "company/2", "2025-09-02"),
            ("C", app + "search", "2025-08-01"), ("D", app + "search", "2025-12-01"), (None, app + "search", "2025-11-01")]
    flat = spark.createDataFrame([(o, u, dt.date.fromisoformat(d), "page_view") for o, u, d in rows],
                                 "org_id string, page_location string, event_date date, event_name string")
    flags = spark.createDataFrame([("B", 1, 0, 1), ("C", 1, 1, 1)], "account_id string, made_list int, downloaded int, wrote_note int")
    steps = {r["step"]: (r["step_order"], r["accounts"], r["pct"]) for r in U.value_funnel(U.funnel_flags(flat, flags)).collect()}
    # C was last seen more than 90 days before the reference date, D after it.
    assert steps == {"base": (0, 2, 100.0), "searched": (1, 1, 50.0), "viewed_company": (2, 2, 100.0), "used_tracking": (3, 0, 0.0),
                     "made_list": (4, 1, 50.0), "downloaded": (5, 0, 0.0), "wrote_note": (6, 1, 50.0)}


def test_profiles_and_segments(spark):
    columns = ("user_id string, created_at timestamp, likes long, reposts long, replies long, quotes long, "
               "followers long, badge boolean")
    posts = [("star", at(f"2025-10-{d:02}T00:00:00"), 100, 10, 1, 1, 2000, True) for d in range(1, 11)]
    posts += [("quiet", at("2025-10-01T00:00:00"), 0, 0, 0, 0, None, None), ("fan", at("2025-10-01T00:00:00"), 1, 0, 0, 0, 10, False),
              ("fan", at("2025-10-20T00:00:00"), 2, 0, 0, 0, 20, False), (None, at("2025-10-20T00:00:00"), 9, 9, 9, 9, 9, True)]
    profile = S.user_profile(spark.createDataFrame(posts, columns))
    found = {r["user_id"]: r for r in profile.collect()}
    assert (found["star"]["frequency"], found["star"]["continuity"], found["star"]["diversity"]) == (0.5, 0.5, 1.0)
    assert found["star"]["engagement_rate"] == pytest.approx((100 + 2 * 10 + 3 * 1) / 2000)
    assert (found["fan"]["posts"], found["fan"]["followers"], found["fan"]["likes_mean"], found["fan"]["diversity"]) == (2, 20, 1.5, 0.25)
    assert (found["quiet"]["engagement_rate"], found["quiet"]["verified"]) == (0.0, False)
    segments = {r["user_id"]: (r["core_reasons"], r["influencer_score"], r["segment"]) for r in S.user_segments(profile).collect()}
    # 90th percentiles lie between star and fan, so only star reaches them.  fan's rate is 1.5 / 20, above 5 %.
    assert segments == {"star": ("posts+engagement+diversity", 4, "core_influencer"), "fan": ("", 1, "casual"), "quiet": ("", 0, "casual")}
