"""Hand-computed cases of the company mart and of note sentiment."""

from __future__ import annotations

import datetime as dt

import pytest

from tidepool.operators import notes as N
from tidepool.operators.companies import company_mart


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


NOTES = "id string, content string, company_id string, membership_id string, created_at timestamp, priority string"


def test_company_mart_counts_until_the_reference_date(spark):
    companies = spark.createDataFrame([("c1", "12"), ("c2", "12"), ("c3", None), ("c4", "012")], "company_id string, corporate_no string")
    scores = spark.createDataFrame([
        (12, 3, day("2025-10-01")), (12, 1, day("2025-11-30")), (12, 2, day("2025-11-30")), (12, 3, day("2025-12-01"))],
        "corporate_no long, level int, change_date date")
    views = spark.createDataFrame([
        ("12", "a", day("2025-10-31")), ("12", "b", day("2025-11-01")), ("12", "b", day("2025-11-01")), ("12", "z", day("2025-12-01"))],
        "corporate_no string, category_id string, view_date date")
    saved = spark.createDataFrame([
        ("c1", "list", "l1", at("2025-11-01T00:00:00")), ("c1", "list", "l1", at("2025-11-01T00:00:00")),
        ("c1", "list", "l2", at("2025-10-31T23:59:59")), ("c1", "download", "l1", at("2025-11-30T23:59:59")),
        (None, "list", "l1", at("2025-11-05T00:00:00"))], "item_id string, container_kind string, container_id string, created_at timestamp")
    notes = spark.createDataFrame([
        ("n1", "", "c3", "m", at("2025-01-01T00:00:00"), "low"), ("n3", "", "c3", "m", at("2025-02-01T00:00:00"), " high　"),
        ("n2", "", "c3", "m", at("2025-02-01T00:00:00"), "low"), ("n4", "", "c3", "m", at("2025-12-01T00:00:00"), "low"),
        ("n5", "", "c4", "m", at("2025-01-01T00:00:00"), "low"), ("n6", "", "c4", "m", at("2025-01-02T00:00:00"), None)], NOTES)
    rows = company_mart(companies, scores, views, saved, notes).orderBy("company_id").collect()
    assert [tuple(r) for r in rows] == [
        ("c1", "12", 2, 3, 0, 2, 2, 1, 1, 0, None), ("c2", "12", 2, 3, 0, 2, 2, 0, 0, 0, None),
        ("c3", None, None, None, 0, 0, 0, 0, 0, 3, "HIGH"), ("c4", "012", None, None, 0, 0, 0, 0, 0, 2, None)]


def test_notes_are_rated_once_and_failures_listed(spark):
    # Contents are made up for the test: a rating, or text that the scorer cannot read or rates out of range.
    notes = spark.createDataFrame([
        ("1", "5", "c", "m1", at("2025-01-31T23:59:59"), None), ("2", "5", "c", "m2", at("2025-01-01T00:00:00"), None),
        ("3", "2", "c", "m1", at("2025-01-01T00:00:00"), None), ("4", "", "c", "m1", at("2025-01-01T00:00:00"), None),
        ("5", None, "c", "m1", at("2025-01-01T00:00:00"), None), ("6", "bad", "c", "m1", at("2025-01-01T00:00:00"), None),
        ("7", "bad", "c", "m1", at("2025-02-01T00:00:00"), None), ("8", "3", "c", "elsewhere", at("2025-02-01T00:00:00"), None),
        ("9", "3", "c", "m3", at("2025-02-01T00:00:00"), None), ("10", "9", "c", "m3", at("2025-02-01T00:00:00"), None)], NOTES)
    members = spark.createDataFrame([("m1", "A"), ("m2", "A"), ("m3", "unknown"), ("m4", None)], "membership_id string, account_id string")
    companies = spark.createDataFrame([("c1", "A"), ("c2", "A"), ("c3", None)], "company_id string, account_id string")
    ratings = N.rated_contents(notes, lambda texts: [(0, int(t)) for t in texts])
    assert {tuple(r) for r in ratings.collect()} == {("5", 5), ("2", 2), ("3", 3), ("bad", None), ("9", None)}
    rows = N.account_sentiment(notes, members, companies, ratings).orderBy("month").collect()
    assert [tuple(r) for r in rows] == [
        ("A", "2025-01", 6, 2, 3, 2, 0, 1, pytest.approx(4.0)), ("A", "2025-02", 1, 0, 0, 0, 0, 0, None)]
    assert {r["id"] for r in N.unrated_notes(notes, ratings).collect()} == {"6", "7", "10"}
