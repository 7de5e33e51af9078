"""Product usage from web events: flat events, usage metrics, page groups,
feature reach and the value funnel.

Key/value parameter arrays are read with ``filter``/``get`` (a key may
repeat; the first entry wins), never by building maps, which fail on
repeated keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.stats import exact_quantiles
from tidepool.functions.time import day_of
from tidepool.sources.tables import require_columns

# Feature page groups: ordered (group, path prefixes); the first match wins.
PAGE_GROUPS = [
    ("search", ["/app/search"]),
    ("company", ["/app/company/"]),
    ("list", ["/app/list"]),
    ("download", ["/app/download", "/app/export"]),
    ("tracking", ["/app/tracking"]),
    ("crm", ["/app/crm"]),
    ("intent", ["/app/intent"]),
    ("notes", ["/app/notes"]),
    ("home", ["/app/home"]),
]
OTHER = "other"
PATH_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*://)?[^/?]*([^?]*)"

EVENT_FIELDS = {"event_date": None, "intraday": None, "event_name": None, "visitor_id": None,
                "event_ts": None, "event_params": ["key", "value"], "user_properties": ["key", "value"]}


def kv_value(arr: str, key: str, field: str) -> F.Column:
    """``field`` of the value of the first entry with ``key``; NULL when absent."""
    return F.get(F.filter(F.col(arr), lambda e: e["key"] == F.lit(key)), 0)["value"][field]


def flat_events(events: DataFrame, start: str = "2025-06-01", end: str = "2025-11-30") -> DataFrame:
    """Daily-shard rows in [start, end] without intraday shards, with typed parameters.

    The date range is also applied to the raw ``yyyyMMdd`` text, so the
    filter reaches the Parquet scan; rows whose text is not a valid date
    are left out.
    """
    require_columns(events, EVENT_FIELDS, "web_events")
    s, e = start.replace("-", ""), end.replace("-", "")
    valid = F.col("event_date").rlike(r"^[0-9]{8}$")
    day = F.try_to_date(F.when(valid, F.col("event_date")), "yyyyMMdd")
    kept = events.where((F.col("event_date") >= s) & (F.col("event_date") <= e) & ~F.col("intraday"))
    out = kept.select(
        day.alias("event_date"), "event_ts", "event_name", "visitor_id",
        kv_value("event_params", "ga_session_id", "int_value").alias("session_id"),
        kv_value("event_params", "page_location", "string_value").alias("page_location"),
        kv_value("event_params", "page_title", "string_value").alias("page_title"),
        kv_value("event_params", "engagement_time_msec", "int_value").alias("engagement_msec"),
        kv_value("user_properties", "org_id", "string_value").alias("org_id"))
    return out.where(F.col("event_date").isNotNull()
                     & (F.col("event_date") >= F.to_date(F.lit(start)))
                     & (F.col("event_date") <= F.to_date(F.lit(end))))


def month_range(as_of: str, months: int = 6) -> tuple[str, str]:
    """First and last date of the ``months`` calendar months that end with the month of ``as_of``."""
    day = dt.date.fromisoformat(as_of)
    last = day.year * 12 + day.month - 1
    first_of = lambda m: dt.date(m // 12, m % 12 + 1, 1)
    return first_of(last - months + 1).isoformat(), (first_of(last + 1) - dt.timedelta(days=1)).isoformat()


def days_until(as_of: str, days: int = 90) -> tuple[str, str]:
    """The date ``days`` days before ``as_of``, and ``as_of``."""
    return (dt.date.fromisoformat(as_of) - dt.timedelta(days=days)).isoformat(), as_of


def page_path(col: str = "page_location") -> F.Column:
    return F.regexp_extract(F.col(col), PATH_PATTERN, 1)


def page_group(col: str = "page_location", groups=PAGE_GROUPS) -> F.Column:
    """First matching page group of a URL, else ``other`` (NULL URLs too)."""
    path = page_path(col)
    expr = None
    for name, prefixes in groups:
        cond = F.lit(False)
        for p in prefixes:
            cond = cond | path.startswith(p)
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(OTHER))


def feature_hit(name: str, col: str = "page_location", groups=PAGE_GROUPS) -> F.Column:
    """Does the URL match the prefixes of feature ``name`` (tested on its own)?"""
    path = page_path(col)
    cond = F.lit(False)
    for p in dict(groups)[name]:
        cond = cond | path.startswith(p)
    return F.coalesce(cond, F.lit(False))


def page_views(flat: DataFrame) -> DataFrame:
    return flat.where(F.col("event_name") == "page_view")


def usage_metrics(flat: DataFrame) -> DataFrame:
    """Per (account, month) and per month for all accounts (account 'ALL')."""
    x = flat.select(F.col("org_id").alias("account_id"), F.date_format("event_date", "yyyy-MM").alias("month"),
                    "visitor_id", "session_id", "event_name", "event_date")
    pre = x.groupBy("month", "account_id", "visitor_id", "session_id").agg(
        F.count_if(F.col("event_name") == "page_view").alias("pv"),
        F.count_if(F.col("event_name") == "first_visit").alias("fv"),
        F.count(F.lit(1)).alias("ev"), F.min("event_date").alias("d0"), F.max("event_date").alias("d1"))
    users = F.count_distinct("visitor_id").cast("bigint").alias("users")
    sums = [F.sum("pv").cast("bigint").alias("page_views"), F.sum("fv").cast("bigint").alias("first_visits"),
            F.sum("ev").cast("bigint").alias("events"), F.min("d0").alias("first_date"),
            F.max("d1").alias("last_date")]
    # Within an account and month each session is one row by now; over all accounts it may be several.
    sessions = F.count_if(F.col("visitor_id").isNotNull() & F.col("session_id").isNotNull())
    per = pre.groupBy("account_id", "month").agg(users, sessions.cast("bigint").alias("sessions"), *sums)
    sessions = F.count_distinct("visitor_id", "session_id")
    all_ = (pre.groupBy("month").agg(users, sessions.cast("bigint").alias("sessions"), *sums)
            .withColumn("account_id", F.lit("ALL")))
    return per.unionByName(all_.select(*per.columns))


def top_pages(flat: DataFrame, account: str | None = None, n: int = 100) -> DataFrame:
    """Most viewed (URL, title) pairs with views, users and sessions."""
    pv = page_views(flat)
    if account is not None:
        pv = pv.where(F.col("org_id") == F.lit(account))
    g = pv.groupBy("page_location", "page_title").agg(
        F.count(F.lit(1)).cast("bigint").alias("views"),
        F.count_distinct("visitor_id").cast("bigint").alias("users"),
        F.count_distinct("visitor_id", "session_id").cast("bigint").alias("sessions"))
    order = [F.col("views").desc(), F.col("page_location").asc_nulls_last(), F.col("page_title").asc_nulls_last()]
    top = g.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")) \
              .select("rank", "page_location", "page_title", "views", "users", "sessions")


def top_pages_per_account(flat: DataFrame, k: int = 5) -> DataFrame:
    pv = page_views(flat).where(F.col("org_id").isNotNull() & F.col("page_location").isNotNull())
    g = pv.groupBy(F.col("org_id").alias("account_id"), "page_location").agg(
        F.count(F.lit(1)).cast("bigint").alias("views"), F.count_distinct("visitor_id").cast("bigint").alias("users"))
    w = Window.partitionBy("account_id").orderBy(F.col("views").desc(), F.col("page_location").asc())
    return g.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k) \
            .select("account_id", "rank", "page_location", "views", "users")


def page_group_usage(flat: DataFrame, groups=PAGE_GROUPS) -> DataFrame:
    """Page views per account in each page group (first rule wins), and the total."""
    names = [g for g, _ in groups] + [OTHER]
    pv = page_views(flat).where(F.col("org_id").isNotNull()).select(
        F.col("org_id").alias("account_id"), page_group("page_location", groups).alias("grp"))
    g = pv.groupBy("account_id").agg(
        *[F.count_if(F.col("grp") == n).cast("bigint").alias(n) for n in names],
        F.count(F.lit(1)).cast("bigint").alias("total"))
    return g.select("account_id", *names, "total")


def unclassified_pages(flat: DataFrame, n: int = 50, groups=PAGE_GROUPS) -> DataFrame:
    pv = page_views(flat).where(F.col("page_location").isNotNull()
                                & (page_group("page_location", groups) == OTHER))
    g = pv.groupBy("page_location").agg(F.count(F.lit(1)).cast("bigint").alias("views"),
                                        F.count_distinct("org_id").cast("bigint").alias("accounts"))
    return g.orderBy(F.col("views").desc(), F.col("page_location").asc()).limit(n)


def feature_adoption(usage: DataFrame, groups=PAGE_GROUPS) -> DataFrame:
    """Per feature group: using accounts, their share of active accounts, views."""
    names = [g for g, _ in groups]
    long = usage.select("account_id", *names).unpivot(["account_id"], names, "feature", "views")
    active = usage.agg(F.count(F.lit(1)).alias("_active"))
    g = long.groupBy("feature").agg(F.count_if(F.col("views") > 0).cast("bigint").alias("accounts"),
                                    F.sum("views").cast("bigint").alias("views"))
    order = usage.sparkSession.createDataFrame([(n, i) for i, n in enumerate(names)], "feature string, _o int")
    g = order.join(g, "feature", "left").crossJoin(F.broadcast(active))
    return g.orderBy("_o").select(
        "feature", F.coalesce("accounts", F.lit(0)).cast("bigint").alias("accounts"),
        F.when(F.col("_active") > 0, 100.0 * F.coalesce("accounts", F.lit(0)) / F.col("_active")).alias("pct"),
        F.coalesce("views", F.lit(0)).cast("bigint").alias("views"),
        F.when(F.col("accounts") > 0, F.col("views") / F.col("accounts")).otherwise(F.lit(0.0))
        .alias("views_per_account"))


def account_status(companies: DataFrame, status: DataFrame) -> DataFrame:
    """Contract status per account: account -> corporate number -> status (smallest if several)."""
    st = status.groupBy("corporate_no").agg(F.min("status").alias("status"))
    return (companies.where(F.col("account_id").isNotNull()).select("account_id", "corporate_no")
            .join(st, "corporate_no").groupBy("account_id").agg(F.min("status").alias("status")))


def monthly_feature_reach(flat: DataFrame, acc_status: DataFrame, groups=PAGE_GROUPS) -> DataFrame:
    """Per month, feature and status ('all' or the account's contract status):
    distinct viewers and accounts reaching each feature and their shares."""
    names = [g for g, _ in groups]
    pv = (page_views(flat).select(F.date_format("event_date", "yyyy-MM").alias("month"), "visitor_id",
                                  F.col("org_id").alias("account_id"),
                                  *[feature_hit(n, "page_location", groups).alias(n) for n in names])
          .join(acc_status, "account_id", "left")
          .withColumn("status", F.coalesce("status", F.lit("unknown"))))
    per = pv.groupBy("month", "status", "visitor_id", "account_id").agg(*[F.max(n).alias(n) for n in names])
    per = per.unionByName(per.withColumn("status", F.lit("all")))
    den = per.groupBy("month", "status").agg(F.count_distinct("visitor_id").alias("_users"),
                                             F.count_distinct("account_id").alias("_accounts"))
    long = per.unpivot(["month", "status", "visitor_id", "account_id"], names, "feature", "hit").where("hit")
    num = long.groupBy("month", "feature", "status").agg(
        F.count_distinct("visitor_id").alias("users"), F.count_distinct("account_id").alias("accounts"))
    feats = flat.sparkSession.createDataFrame([(n,) for n in names], "feature string")
    grid = den.crossJoin(F.broadcast(feats))
    out = grid.join(num, ["month", "feature", "status"], "left")
    users = F.coalesce("users", F.lit(0))
    accounts = F.coalesce("accounts", F.lit(0))
    return out.select(
        "month", "feature", "status", users.cast("bigint").alias("users"),
        F.when((F.col("status") == "all") & (F.col("_users") > 0), 100.0 * users / F.col("_users")).alias("user_pct"),
        accounts.cast("bigint").alias("accounts"),
        F.when(F.col("_accounts") > 0, 100.0 * accounts / F.col("_accounts")).alias("account_pct"))


FUNNEL_STEPS = ["searched", "viewed_company", "used_tracking", "made_list", "downloaded", "wrote_note"]


def funnel_flags(flat: DataFrame, flags: DataFrame, as_of: str = "2025-11-30", days: int = 90,
                 groups=PAGE_GROUPS) -> DataFrame:
    """Base accounts (a page view from ``days`` days before ``as_of`` on) with one 0/1 flag per step."""
    end = F.to_date(F.lit(as_of))
    pv = page_views(flat).where(F.col("org_id").isNotNull() & (F.col("event_date") <= end)
                                & (F.col("event_date") >= F.date_sub(end, days)))
    grp = page_group("page_location", groups)
    base = pv.groupBy(F.col("org_id").alias("account_id")).agg(
        F.max((grp == "search").cast("int")).alias("searched"),
        F.max((grp == "company").cast("int")).alias("viewed_company"),
        F.max((grp == "tracking").cast("int")).alias("used_tracking"))
    j = base.join(flags, "account_id", "left")
    return j.select("account_id", *[F.coalesce(c, F.lit(0)).cast("int").alias(c) for c in FUNNEL_STEPS])


def value_funnel(ff: DataFrame) -> DataFrame:
    """Share of base accounts reaching each step; steps are independent flags."""
    s = ff.agg(F.count(F.lit(1)).alias("base"), *[F.sum(c).alias(c) for c in FUNNEL_STEPS])
    rows = [F.struct(F.lit("base").alias("step"), F.lit(0).alias("step_order"), F.col("base").alias("accounts"))]
    rows += [F.struct(F.lit(c).alias("step"), F.lit(i + 1).alias("step_order"),
                      F.coalesce(F.col(c), F.lit(0)).alias("accounts")) for i, c in enumerate(FUNNEL_STEPS)]
    out = s.select("base", F.explode(F.array(*rows)).alias("r")).select("r.*", "base")
    return out.select("step", F.col("step_order").cast("int"), F.col("accounts").cast("bigint"),
                      F.when(F.col("base") > 0, 100.0 * F.col("accounts") / F.col("base")).alias("pct"))


def funnel_by_segment(ff: DataFrame, segments: DataFrame, kinds: list[str], min_size: int = 3,
                      min_sizes: dict[str, int] | None = None) -> DataFrame:
    """The funnel per segment of each kind; segments with fewer base accounts are dropped."""
    min_sizes = min_sizes or {}
    j = ff.join(segments, "account_id", "left")
    long = j.select("account_id", *FUNNEL_STEPS, *[F.coalesce(F.col(k), F.lit("unknown")).alias(k) for k in kinds]) \
            .unpivot(["account_id", *FUNNEL_STEPS], kinds, "kind", "segment")
    g = long.groupBy("kind", "segment").agg(F.count(F.lit(1)).alias("base"), *[F.sum(c).alias(c) for c in FUNNEL_STEPS])
    limit = F.lit(min_size)
    for k, v in min_sizes.items():
        limit = F.when(F.col("kind") == k, F.lit(v)).otherwise(limit)
    g = g.where(F.col("base") >= limit)
    steps = g.unpivot(["kind", "segment", "base"], FUNNEL_STEPS, "step", "accounts")
    return steps.select("kind", "segment", "step", F.col("base").cast("bigint"), F.col("accounts").cast("bigint"),
                        (100.0 * F.col("accounts") / F.col("base")).alias("pct"))


def top_page_features(flat: DataFrame, k: int = 20) -> DataFrame:
    """Per account: views and a use flag for each of the k most viewed URLs overall."""
    pv = page_views(flat).where(F.col("org_id").isNotNull() & F.col("page_location").isNotNull()) \
        .select(F.col("org_id").alias("account_id"), "page_location")
    per = pv.groupBy("account_id", "page_location").agg(F.count(F.lit(1)).alias("views"))
    totals = per.groupBy("page_location").agg(F.sum("views").alias("_t"))
    order = [F.col("_t").desc(), F.col("page_location").asc()]
    top = totals.orderBy(*order).limit(k).withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    accounts = per.select("account_id").distinct()
    grid = accounts.crossJoin(F.broadcast(top.select("rank", "page_location")))  # accounts x k pages
    out = grid.join(per, ["account_id", "page_location"], "left")
    return out.select("account_id", "rank", "page_location", F.coalesce("views", F.lit(0)).cast("bigint").alias("views"),
                      F.coalesce(F.col("views") > 0, F.lit(False)).alias("used"))


def flag_top_percentile(df: DataFrame, col: str = "total", p: float = 0.8) -> DataFrame:
    """Flag rows at or above the interpolated p-quantile of ``col``."""
    t = exact_quantiles(df, col, {"threshold": p})
    j = df.crossJoin(F.broadcast(t))  # one-row threshold
    return j.withColumn("heavy", F.coalesce(F.col(col) >= F.col("threshold"), F.lit(False)))


def org_id_match_rate(flat: DataFrame, companies: DataFrame) -> DataFrame:
    accounts = companies.where(F.col("account_id").isNotNull()).select(F.col("account_id").alias("org_id")).distinct() \
        .withColumn("_m", F.lit(True))
    j = flat.groupBy("org_id").agg(F.count(F.lit(1)).alias("_n")).join(accounts, "org_id", "left")
    events = lambda cond: F.coalesce(F.sum(F.when(cond, F.col("_n"))), F.lit(0)).cast("bigint")
    s = j.agg(events(F.lit(True)).alias("events"), events(F.col("org_id").isNotNull()).alias("with_org"),
              events(F.col("_m")).alias("matched"),
              F.count_if(F.col("org_id").isNotNull() & F.col("_m").isNull()).cast("bigint").alias("unmatched_orgs"))
    return s.select("events", "with_org", "matched",
                    F.when(F.col("events") > 0, 100.0 * F.col("matched") / F.col("events")).alias("match_pct"),
                    "unmatched_orgs")


def account_monthly_trends(accounts: DataFrame, flat: DataFrame, memberships: DataFrame, saved: DataFrame,
                           notes: DataFrame, as_of: str = "2025-11-30", months: int = 6) -> DataFrame:
    """Per account and each of the last ``months`` calendar months: page views,
    lists created (by first row) and notes written; zeros filled."""
    spark = flat.sparkSession
    end = F.trunc(F.to_date(F.lit(as_of)), "month")
    month_list = spark.range(months).select(
        F.date_format(F.add_months(end, -(months - 1) + F.col("id").cast("int")), "yyyy-MM").alias("month"))
    grid = accounts.crossJoin(F.broadcast(month_list))  # accounts x six months
    pv = (page_views(flat).where(F.col("org_id").isNotNull())
          .groupBy(F.col("org_id").alias("account_id"), F.date_format("event_date", "yyyy-MM").alias("month"))
          .agg(F.count(F.lit(1)).alias("page_views")))
    mem = memberships.where(F.col("account_id").isNotNull()).select("membership_id", "account_id")
    lists = (saved.where(F.col("container_kind") == "list").join(mem, "membership_id")
             .groupBy("account_id", "container_id").agg(F.min("created_at").alias("_first"))
             .groupBy("account_id", F.date_format(day_of("_first"), "yyyy-MM").alias("month"))
             .agg(F.count(F.lit(1)).alias("lists_created")))
    n = (notes.join(mem, "membership_id")
         .groupBy("account_id", F.date_format(day_of("created_at"), "yyyy-MM").alias("month"))
         .agg(F.count(F.lit(1)).alias("notes")))
    out = grid.join(pv, ["account_id", "month"], "left").join(lists, ["account_id", "month"], "left") \
              .join(n, ["account_id", "month"], "left")
    return out.select("account_id", "month", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                               for c in ("page_views", "lists_created", "notes")])


def session_table(flat: DataFrame) -> DataFrame:
    """One row per visit (visitor_id, session_id): length, pages, entry, exit and account.

    Events without a session_id belong to no visit.  Of page views at the same
    time the smaller page is the entry and the greater one the exit.  Events are
    first summed per page of a visit, so a visitor with very many rows is no
    burden to one task.
    """
    page = F.when(F.col("event_name") == "page_view", F.col("page_location"))
    at_page = F.when(page.isNotNull(), F.struct("event_ts", "page_location"))
    per_page = flat.where("session_id IS NOT NULL").groupBy("visitor_id", "session_id", page.alias("page")).agg(
        F.min(F.when(F.col("org_id").isNotNull(), F.struct("event_ts", "org_id"))).alias("account"),
        F.min("event_ts").alias("started_at"), F.max("event_ts").alias("ended_at"), F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_name") == "page_view").alias("page_views"), F.min(at_page).alias("entry"),
        F.max(at_page).alias("exit"), F.sum("engagement_msec").alias("engagement_msec"))
    visits = per_page.groupBy("visitor_id", "session_id").agg(
        F.min("account").alias("account"), F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
        F.sum("events").alias("events"), F.sum("page_views").alias("page_views"), F.count("page").alias("pages"),
        F.min("entry").alias("entry"), F.max("exit").alias("exit"),
        F.coalesce(F.sum("engagement_msec"), F.lit(0)).alias("engagement_msec"))
    seconds = F.floor((F.unix_micros("ended_at") - F.unix_micros("started_at")) / 1_000_000).cast("long")
    return visits.select(
        "visitor_id", "session_id", F.col("account.org_id").alias("account_id"), "started_at", "ended_at",
        seconds.alias("seconds"), "events", "page_views", "pages", F.col("entry.page_location").alias("entry_page"),
        F.col("exit.page_location").alias("exit_page"), "engagement_msec")


# Steps of the funnel per user, each reached by a page view in one page group.
USER_STEPS = [("searched", "search"), ("viewed_company", "company"), ("used_tracking", "tracking")]


def user_value_funnel(flat: DataFrame) -> DataFrame:
    """Share of users, as pairs of visitor and account, with a page view in each step's page group."""
    reached = [F.max((F.col("_group") == group).cast("int")).alias(step) for step, group in USER_STEPS]
    users = (page_views(flat).where("org_id IS NOT NULL").withColumn("_group", page_group())
             .groupBy("visitor_id", "org_id").agg(*reached))
    totals = users.agg(F.count(F.lit(1)).alias("base"),
                       *[F.coalesce(F.sum(step), F.lit(0)).alias(step) for step, _ in USER_STEPS])
    rows = [F.struct(F.lit(step).alias("step"), F.lit(i).alias("step_order"), F.col(step).alias("users"))
            for i, step in enumerate(["base", *dict(USER_STEPS)])]
    return totals.select("base", F.inline(F.array(*rows))).select(
        "step", "step_order", "users", F.try_divide(100.0 * F.col("users"), F.col("base")).alias("pct"))


def unclassified_account_pages(flat: DataFrame) -> DataFrame:
    """Views and distinct viewers of each page that no page group covers, per account."""
    other = page_views(flat).where(F.col("org_id").isNotNull() & F.col("page_location").isNotNull()
                                   & (page_group() == OTHER))
    per_visitor = other.groupBy(F.col("org_id").alias("account_id"), "page_location", "visitor_id").agg(
        F.count(F.lit(1)).alias("_views"))
    return per_visitor.groupBy("account_id", "page_location").agg(
        F.sum("_views").alias("views"), F.count("visitor_id").alias("users"))
