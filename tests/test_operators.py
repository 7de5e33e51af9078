"""Hand-computed cases, laws and edge rows for the operators."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from tidepool.functions.stats import chi2_1df_p, exact_quantiles, ordered_rank, t_two_sided_p
from tidepool.functions.text import TAG_PATTERNS, company_name_key, extract_all
from tidepool.operators import accounts as AC
from tidepool.operators import campaign as C
from tidepool.operators import churn as CH
from tidepool.operators import engagement as E
from tidepool.operators import labels as L
from tidepool.operators import pages as PG
from tidepool.operators import quality as Q
from tidepool.operators import posts as P
from tidepool.operators import usage as U
from tidepool.plans import audience


def test_ordered_rank_matches_row_number_with_a_hot_group(spark):
    rows = [("hot", i % 97, f"u{i:05d}") for i in range(3000)] + [(f"g{i % 7}", i, f"v{i}") for i in range(200)]
    df = spark.createDataFrame(rows, "g string, v int, id string").repartition(5)
    got = ordered_rank(df, [F.col("v").desc(), F.col("id")], ["g"], partitions=6)
    from pyspark.sql import Window
    want = df.withColumn("_want", F.row_number().over(Window.partitionBy("g").orderBy(F.col("v").desc(), "id")) - 1)
    j = got.join(want, ["g", "v", "id"])
    assert j.count() == 3200
    assert j.where(F.col("_rank") != F.col("_want")).count() == 0
    assert j.where((F.col("g") == "hot") & (F.col("_n") != 3000)).count() == 0


def test_exact_quantiles_linear_rule(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    q = exact_quantiles(df, "x", {"q25": 0.25, "median": 0.5, "q75": 0.75}, count_col="n").first()
    assert (q["q25"], q["median"], q["q75"], q["n"]) == (1.75, 2.5, 4.75, 4)
    vals = np.random.default_rng(3).integers(0, 50, 501).astype(float)
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    q = exact_quantiles(df, "x", {"p90": 0.9}).first()
    assert math.isclose(q["p90"], float(np.quantile(vals, 0.9)))


def test_p_values():
    assert math.isclose(chi2_1df_p(5.4), 0.0201, abs_tol=5e-5)
    assert math.isclose(t_two_sided_p(-2.4494897, 4.0), 0.0705, abs_tol=5e-5)


def test_welch_example(spark):
    rows = [("treatment", 1.0), ("treatment", 2.0), ("treatment", 3.0), ("control", 3.0), ("control", 4.0),
            ("control", 5.0)]
    r = C.welch_test(spark.createDataFrame(rows, "arm string, v double"), ["v"]).first()
    assert math.isclose(r["t"], -2.4495, abs_tol=1e-4) and math.isclose(r["df"], 4.0)
    assert math.isclose(r["p"], 0.0705, abs_tol=1e-4) and math.isclose(r["d"], -2.0)
    assert r["p_band"] == "<0.10" and r["d_band"] == "large"


def test_chi_square_example_and_empty_margin(spark):
    rows = ([("treatment", True)] * 10 + [("treatment", False)] * 20 + [("control", True)] * 20
            + [("control", False)] * 10)
    r = C.chi_square_2x2(spark.createDataFrame(rows, "arm string, positive boolean")).first()
    assert math.isclose(r["statistic"], 5.4) and math.isclose(r["p"], 0.0201, abs_tol=1e-4)
    only = C.chi_square_2x2(spark.createDataFrame(rows[:30], "arm string, positive boolean")).first()
    assert (only["statistic"], only["p"]) == (0.0, 1.0)


def test_tag_grammars(spark):
    df = spark.createDataFrame([("#a-b #café # #x#y",)], "t string")
    word = df.select(extract_all("t", TAG_PATTERNS["word"])).first()[0]
    delimited = df.select(extract_all("t", TAG_PATTERNS["delimited"])).first()[0]
    assert word == ["#a", "#café", "#x", "#y"]
    assert delimited == ["#a-b", "#café", "#x", "#y"]
    # U+3000 ends a delimited tag
    df = spark.createDataFrame([("#ひかり　#推し",)], "t string")
    assert df.select(extract_all("t", TAG_PATTERNS["delimited"])).first()[0] == ["#ひかり", "#推し"]


def test_company_name_keys_and_idempotence(spark):
    titles = ["株式会社サクラ物流様 更新案件", "（株）アオバ 御中", "ミライ工業_解約", " ", "Co., Ltd.ミライ", "株式 会社X", "X Co., Ltd.", "((株)株式株式会社会社)Y"]
    df = spark.createDataFrame([(t,) for t in titles], "t string")
    keys = [r[0] for r in df.select(company_name_key("t", from_title=True)).collect()]
    assert keys == ["サクラ物流", "アオバ", "ミライ工業", None, "ミライ", "X", "X", "Y"]
    again = df.select(company_name_key("t", from_title=True).alias("k")).select(company_name_key("k")).collect()
    assert [r[0] for r in again] == keys


def test_foreign_key_example(spark):
    parent = spark.createDataFrame([("1",), ("1",), ("2",)], "k string")
    child = spark.createDataFrame([("1",), ("3",), (None,)], "k string")
    r = Q.relation_audit(Q.Relation("x", "c", "k", "p", "k"), child, parent).first()
    assert (r["joined"], r["orphans"], r["null_keys"], r["parent_rows"], r["child_rows"]) == (2, 1, 1, 3, 3)


def test_response_parsing_edge_rows(spark):
    # made-up model responses for the test
    rows = [
        ("s", "1", '```json\n{"emotions": [{"emotion": "joy", "strength": 4, "evidence": "e"}]}\n```'),
        ("s", "2", 'Here: {"emotions": [{"emotion": 5, "strength": 3}, {"emotion": "sad", "strength": "3"},'
                   ' {"emotion": "ok", "strength": 6}, {"emotion": "late", "strength": 2}]}'),
        ("s", "3", '{"emotions": [{"emotion": "joy", "strength": 3}'),
        ("s", "4", None),
        ("s", "5", '{"emotions": []}'),
    ]
    df = spark.createDataFrame([(a, b, c, dt.datetime(2025, 12, 1)) for a, b, c in rows],
                               "source string, post_id string, response string, scored_at timestamp")
    labels = L.explode_labels(df).collect()
    assert [(r.post_id, r.entry, r.label, r.strength) for r in labels] == [("1", 1, "joy", 4)]
    st = {r.post_id: r for r in L.parse_status(df).collect()}
    assert st["1"].status == "parsed" and st["1"].fenced and not st["1"].wrapped and st["1"].labels == 1
    assert st["2"].status == "parsed" and st["2"].wrapped and st["2"].labels == 0
    assert st["3"].status == "failed" and st["4"].status == "null_response" and st["5"].labels == 0


def test_active_contracts_keep_no_usage(spark):
    mart = spark.createDataFrame([("a", "x", 0, 9), ("b", "y", 1, 10), ("c", "z", 0, None)],
                                 "corporate_no string, account_id string, churned int, page_views long")
    assert sorted(r.corporate_no for r in CH.active_contracts(mart).collect()) == ["b", "c"]


def test_quantile_bins_share_equal_values(spark):
    df = spark.createDataFrame([(v, 1) for v in [1, 1, 1, 1, 2, 3, 4, 10]], "text_length int, engagement int")
    bins = E.quantile_bin_stats(df).collect()
    assert sum(b.posts for b in bins) == 8
    assert bins[0].lo == 1.0 and bins[0].posts == 4  # all the 1s share the first bin


def test_ranking_rows_from_html():
    # made-up ranking page for the test
    html = ("<table><tr><th>Rank</th><th>Name</th><th>Followers</th></tr>"
            "<tr><td>1</td><td><h3>Hikari</h3>(@hk)</td><td>12,345</td></tr>"
            "<tr><td>2</td><td><a href='/x'>Sora</a></td><td>3万</td></tr>"
            "<tr><td>3</td><td>Nova @nv</td><td>99</td></tr></table>")
    assert PG.ranking_rows(html, PG.DEFAULT_HEADER_TERMS) == [(1, "Hikari", 12345), (2, "Sora", 30000), (3, "Nova", 99)]


def test_audience_laws(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    cum = audience.cumulative_users(spark, root).orderBy("day").collect()
    values = [r.cumulative_users for r in cum]
    assert values == sorted(values)
    users = audience.user_lifetime(spark, root).count()
    assert values[-1] == users
    sov = audience.share_of_voice(spark, root).groupBy("day").agg(F.sum("share_pct").alias("s")).collect()
    assert all(abs(r.s - 100) < 1e-9 for r in sov if r.s is not None)
    cells = audience.weekday_hour_matrix(spark, root)
    total = cells.select(sum(F.col(f"h{h:02d}") for h in range(24)).alias("t")).agg(F.sum("t")).first()[0]
    assert cells.count() == 7 and total == audience.dataset_summary(spark, root).first()["posts"] - \
        P.clean_posts(spark.read.parquet(f"{root}/post_snapshots.parquet")).where(
            F.col("handle").isNull() | F.col("created_at").isNull()).count()


def test_arms_disjoint_and_balanced_sample(spark, data_dir):
    from tidepool.plans import campaign
    root = f"{data_dir}/sf0.01"
    arms = campaign.campaign_arm_assignment(spark, root)
    assert arms.count() == arms.select("user_id").distinct().count()
    s = campaign.balanced_control_sample(spark, root)
    assert s.count() == s.select("post_id").distinct().count()
    per = {r.arm: r["count"] for r in s.groupBy("arm").count().collect()}
    assert per.get("control", 0) <= per["treatment"]
    assert s.groupBy("user_id", "side").count().where("count > 10").count() == 0


def test_impossible_event_dates_are_left_out(spark):
    from tidepool.operators.usage import flat_events
    schema = ("event_date string, intraday boolean, event_name string, visitor_id string, event_ts timestamp, "
              "event_params array<struct<key:string,value:struct<string_value:string,int_value:bigint>>>, "
              "user_properties array<struct<key:string,value:struct<string_value:string>>>")
    rows = [(d, False, "page_view", "v", None, [], []) for d in ("20250930", "20250931", "2025093x")]
    assert [str(r.event_date) for r in flat_events(spark.createDataFrame(rows, schema)).collect()] == ["2025-09-30"]


def test_whole_texts_are_scored_and_failures_stay_single(spark):
    from tidepool.operators.scoring import POSITIVE_WORDS, batch_label, keyword_scorer
    word = sorted(POSITIVE_WORDS)[0]
    texts = ["x " * 300 + f"{word} {word}", "plain", "broken"]

    def scorer(batch):
        if "broken" in batch:
            raise ValueError("made up for the test")
        return keyword_scorer(batch)

    df = spark.createDataFrame(list(enumerate(texts)), "post_id int, content string").coalesce(1)
    got = {r.post_id: (r.positivity, r.status) for r in batch_label(df, scorer).collect()}
    assert got == {0: (5, "ok"), 1: (3, "ok"), 2: (2, "failed")}


def test_ranks_hold_when_rows_carry_more_columns(spark):
    df = spark.range(20000).selectExpr("id % 7 AS v", "id", "repeat('x', int(id % 50)) AS more")
    ranks = ordered_rank(df, [F.col("v"), F.col("id")], partitions=5).select("_rank").distinct().count()
    assert ranks == 20000


def test_activity_reads_no_post_text(spark, data_dir):
    from tidepool.plans.audience import daily_audience_activity
    plan = daily_audience_activity(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    schema = plan[plan.index("ReadSchema"):]
    assert "content" not in schema and "media" not in schema


def test_date_ranges_follow_the_reference_date():
    from tidepool.operators.usage import days_until, month_range
    assert month_range("2025-11-30") == ("2025-06-01", "2025-11-30")
    assert month_range("2026-02-10") == ("2025-09-01", "2026-02-28")
    assert days_until("2025-12-31") == ("2025-10-02", "2025-12-31")


def test_dossier_shows_one_contract_of_a_company(spark):
    rows = [("c", "b", 0, 90), ("c", "a", 0, 5), ("c", None, 1, 70), ("d", None, 1, 3)]
    got = CH.one_contract(spark.createDataFrame(rows, "corporate_no string, status string, churned int, seats int"))
    assert sorted(map(tuple, got.collect())) == [("c", "a", 0, 5), ("d", None, 1, 3)]


def test_few_rows_give_the_single_rule(spark):
    schema = "churned int, " + ", ".join(f"{f} double" for f in CH.DRIVER_FEATURES)
    rows = [(c, *[float(i)] * len(CH.DRIVER_FEATURES)) for i, c in enumerate([1, 0, 0])]
    rule = CH.churn_rules(spark.createDataFrame(rows, schema)).collect()
    assert [(r.rule, r.prediction, r.rows, r.churned) for r in rule] == [("all rows", 0, 3, 1)]
    assert CH.churn_rules(spark.createDataFrame([], schema)).count() == 0


def test_delimited_files_read_back(spark, tmp_path):
    from tidepool.sources.storage import read_delimited, write_delimited
    texts = ['say "hi"', ' edge \t"tab" ', 'two\nlines, "quoted"', "back\\slash", "日本語"]
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "id string, text string")
    write_delimited(df, str(tmp_path / "out"), sep="\t")
    back = read_delimited(spark, str(tmp_path / "out"), sep="\t", multi_line=True)
    assert [r.text for r in back.orderBy("id").collect()] == texts


def test_audience_overlap_counts(spark):
    from tidepool.operators.segments import audience_overlap
    rows = [("a", "u1"), ("a", "u1"), ("a", "u2"), ("b", "u1"), ("b", "u3"), ("c", "u4"), ("c", None)]
    got = {(r.source_a, r.source_b): (r.users_a, r.users_b, r.both, r.only_a, r.jaccard)
           for r in audience_overlap(spark.createDataFrame(rows, "source string, user_id string")).collect()}
    assert got == {("a", "b"): (2, 2, 1, 1, pytest.approx(1 / 3)), ("a", "c"): (2, 1, 0, 2, 0.0),
                   ("b", "c"): (2, 1, 0, 2, 0.0)}


def test_exact_quantiles_of_skewed_groups(spark):
    r = random.Random(3)
    draw = lambda: r.choice([0.0, -5.0, r.gauss(0, 1), r.random() * 1e-10, 1e12 * r.random(), float(r.randrange(9))])
    rows = [(g, draw()) for g in ("a", None) for _ in range(500)] + [("c", 2.5), ("d", None)]
    probs = {"low": 0.0, "q1": 0.25, "median": 0.5, "p90": 0.9, "high": 1.0}
    found = {x["g"]: x for x in exact_quantiles(spark.createDataFrame(rows, "g string, v double"), "v", probs, ["g"], "n").collect()}
    assert set(found) == {"a", None, "c"}
    for g, x in found.items():
        values = [v for key, v in rows if key == g]
        assert x["n"] == len(values)
        assert [x[k] for k in probs] == pytest.approx(np.quantile(values, list(probs.values())), rel=1e-12)


def test_most_saved_counts_odd_rows(spark):
    saved = spark.createDataFrame([  # made up: repeated rows, missing keys and an unknown company
        ("L1", "list", "M1", "C1"), ("L1", "list", "M1", "C1"), ("L2", "list", None, "C1"), (None, "list", "M2", "C1"),
        ("L1", "list", "M1", "C2"), ("L2", "list", "M1", "C2"), ("L3", "list", "M1", None), ("L3", "list", "M1", "C9"),
        ("L1", "list", "M1", "C3"), ("X1", None, None, "C3")],
        "container_id string, container_kind string, membership_id string, item_id string")
    companies = spark.createDataFrame([("C1", "One"), ("C2", "Two"), ("C3", "Three"), ("C3", "Three")],
                                      "company_id string, name string")
    got = AC.most_saved(saved, companies, 3)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted([
        ("list", 1, "C1", "One", 2, 4, 2), ("list", 2, "C2", "Two", 2, 2, 1), ("list", 3, "C3", "Three", 1, 1, 1),
        (None, 1, "C3", "Three", 1, 1, 0), (None, 2, "C3", "Three", 1, 1, 0)], key=repr)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan  # no row is kept once per distinct count


def test_usage_metrics_count_odd_rows(spark):
    flat = spark.createDataFrame([  # made up: missing accounts, sessions and visitors, and an account named ALL
        ("A", "v1", 1, "page_view", 1), ("A", "v1", 1, "page_view", 1), (None, "v1", 1, "first_visit", 2),
        ("A", "v1", 2, "scroll", 3), ("A", "v2", None, "page_view", 4), ("A", None, 7, None, 5),
        ("ALL", "v3", 1, "page_view", 40)],
        "org_id string, visitor_id string, session_id bigint, event_name string, d int").withColumn(
        "event_date", F.date_add(F.lit(dt.date(2025, 6, 1)), F.col("d") - 1)).drop("d")
    day = lambda m, d: dt.date(2025, m, d)
    got = U.usage_metrics(flat)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted([
        ("A", "2025-06", 2, 2, 3, 0, 5, day(6, 1), day(6, 5)), (None, "2025-06", 1, 1, 0, 1, 1, day(6, 2), day(6, 2)),
        ("ALL", "2025-06", 2, 2, 3, 1, 6, day(6, 1), day(6, 5)), ("ALL", "2025-07", 1, 1, 1, 0, 1, day(7, 10), day(7, 10)),
        ("ALL", "2025-07", 1, 1, 1, 0, 1, day(7, 10), day(7, 10))], key=repr)
    plan = got.where("account_id = 'A'")._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan  # sessions of an account are counted without shuffling them again


def test_list_download_overlap_deals_out_pairs_by_range(spark):
    saved = spark.createDataFrame([  # made up: repeated rows, missing keys and another kind
        ("M1", "C1", "list"), ("M1", "C1", "list"), ("M1", "C1", "download"), ("M1", "C2", "list"), ("M1", "C3", None),
        ("M2", "C1", "download"), ("M3", "C1", "other"), ("M4", None, "list"), (None, "C1", "list"), ("M5", "C1", None)],
        "membership_id string, item_id string, container_kind string")
    got = AC.list_download_overlap(saved, 5)
    assert [tuple(x) for x in got.collect()] == [("M1", 2, 1, 1, 0.5), ("M2", 0, 1, 0, 0.0)]
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning(membership_id" in plan
