"""The account feature mart and churn analyses.

The mart holds one row per contract; the models (``pyspark.ml``) fit on it
directly.  A tree's rules are read back as column expressions and evaluated
over the mart, so every leaf reports its row count and churn rate.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.shipping import ship_by_value
from tidepool.functions.stats import exact_quantiles
from tidepool.functions.time import day_of
from tidepool.operators.accounts import seats_band
from tidepool.operators.usage import page_views

ship_by_value(__name__)

SHARE_GROUPS = ["search", "company", "list"]
MART_COLUMNS = ["corporate_no", "account_id", "churned", "seats_band", "users", "sessions", "page_views",
                "sessions_per_user", "views_per_user", "views_per_session", "share_search", "share_company",
                "share_list", "lists", "notes", "any_high"]
COHORT_METRICS = ["users", "sessions", "page_views", "sessions_per_user", "views_per_user", "views_per_session",
                  "share_search", "lists", "notes", "any_high", "active_16_of_28", "active_4_of_7"]
DRIVER_FEATURES = [m for m in COHORT_METRICS if m != "any_high"]


def feature_mart(status: DataFrame, companies: DataFrame, usage: DataFrame, groups: DataFrame,
                 children: DataFrame, intent: DataFrame) -> DataFrame:
    """Contract rows left-joined to account usage, page groups, list/note counts and intent.

    Carries the extra columns the churn analyses need (activity counts and
    the first and last usage date) besides ``MART_COLUMNS``.
    """
    ids = (companies.where(F.col("corporate_no").isNotNull()).groupBy("corporate_no")
           .agg(F.min_by("account_id", "company_id").alias("account_id")))
    per_account = usage.where(F.col("account_id") != "ALL").groupBy("account_id").agg(
        F.sum("users").cast("bigint").alias("users"), F.sum("sessions").cast("bigint").alias("sessions"),
        F.sum("page_views").cast("bigint").alias("page_views"),
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"))
    g = groups.select("account_id", *SHARE_GROUPS, F.col("total").alias("_total"))
    ch = children.select("account_id", "lists", "notes")
    it = intent.select(F.col("client_id").alias("account_id"), "any_high")
    m = status.join(ids, "corporate_no", "left")
    for part in (per_account, g, ch, it):
        m = m.join(part, "account_id", "left")
    div = lambda a, b: F.try_divide(F.col(a).cast("double"), F.col(b).cast("double"))
    share = lambda c: F.when(F.col("_total") > 0, F.col(c) / F.col("_total"))
    return m.select(
        "corporate_no", "account_id", "churned", seats_band("seats").alias("seats_band"),
        "users", "sessions", "page_views",
        F.when(F.col("users") > 0, div("sessions", "users")).alias("sessions_per_user"),
        F.when(F.col("users") > 0, div("page_views", "users")).alias("views_per_user"),
        F.when(F.col("sessions") > 0, div("page_views", "sessions")).alias("views_per_session"),
        *[share(c).alias(f"share_{c}") for c in SHARE_GROUPS],
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("lists", "notes")],
        F.coalesce("any_high", F.lit(0)).cast("int").alias("any_high"),
        "active_16_of_28", "active_4_of_7", "first_date", "last_date")


def active_contracts(mart: DataFrame, minimum: int = 10) -> DataFrame:
    """Rows with at least ``minimum`` page views, and rows with no usage record."""
    return mart.where((F.col("page_views") >= minimum) | F.col("page_views").isNull()) \
               .select("corporate_no", "account_id", "churned", "page_views")


def align_observation(mart: DataFrame) -> DataFrame:
    """Flag accounts whose observed usage span is within the floor of the median
    span of churned accounts (every row is within when no churned span exists)."""
    m = mart.where(F.col("account_id").isNotNull()).withColumn(
        "observed_days", F.datediff("last_date", "first_date").cast("int"))
    med = exact_quantiles(m.where(F.col("churned") == 1), "observed_days", {"_med": 0.5})
    cutoff = med.select(F.floor("_med").cast("int").alias("cutoff"))
    one = m.sparkSession.range(1).select(F.lit(1).alias("_k"))
    cutoff = one.join(cutoff.withColumn("_k", F.lit(1)), "_k", "left").drop("_k")
    j = m.crossJoin(F.broadcast(cutoff))  # one row
    within = F.col("cutoff").isNull() | F.col("observed_days").isNull() | (F.col("observed_days") <= F.col("cutoff"))
    return j.select("corporate_no", "account_id", "churned", "observed_days", "cutoff", within.alias("within"))


def compare_cohorts(mart: DataFrame, metrics: list[str] = COHORT_METRICS, label: str = "churned") -> DataFrame:
    """Per metric: n, median and mean for churned (1) and retained (0), and the median gap."""
    long = mart.select(label, *[F.col(c).cast("double") for c in metrics]).unpivot([label], metrics, "metric", "v") \
               .where(F.col("v").isNotNull() & F.col(label).isin(0, 1))
    base = long.groupBy("metric").agg(
        *[F.count_if(F.col(label) == k).cast("bigint").alias(f"{n}_n") for k, n in ((1, "churned"), (0, "retained"))],
        *[F.avg(F.when(F.col(label) == k, F.col("v"))).alias(f"{n}_mean") for k, n in ((1, "churned"), (0, "retained"))])
    q = exact_quantiles(long, "v", {"med": 0.5}, ["metric", label]).groupBy("metric").agg(
        F.max(F.when(F.col(label) == 1, F.col("med"))).alias("churned_median"),
        F.max(F.when(F.col(label) == 0, F.col("med"))).alias("retained_median"))
    names = mart.sparkSession.createDataFrame([(m, i) for i, m in enumerate(metrics)], "metric string, _o int")
    j = names.join(base, "metric", "left").join(q, "metric", "left").orderBy("_o")
    return j.select("metric", F.coalesce("churned_n", F.lit(0)).cast("bigint").alias("churned_n"), "churned_median",
                    "churned_mean", F.coalesce("retained_n", F.lit(0)).cast("bigint").alias("retained_n"),
                    "retained_median", "retained_mean",
                    (F.col("retained_median") - F.col("churned_median")).alias("gap"))


@dataclass(frozen=True)
class ChurnModel:
    """A fitted churn model: per feature its mean, deviation and weight on the standardised value."""
    features: list[str]
    means: list[float]
    deviations: list[float]
    weights: list[float]
    intercept: float
    rows: int

    def contributions(self) -> list[F.Column]:
        """What each feature adds to the log-odds of a row; NULL where the feature is."""
        return [F.when(F.col(f).isNotNull(), (F.col(f) - F.lit(m)) / F.lit(d) * F.lit(w) if d > 0 else F.lit(0.0))
                for f, m, d, w in zip(self.features, self.means, self.deviations, self.weights)]

    def probability(self) -> F.Column:
        return 1 / (1 + F.exp(-sum(self.contributions(), F.lit(self.intercept))))


def fit_churn_model(mart: DataFrame, features: list[str] = DRIVER_FEATURES, label: str = "churned",
                    c: float = 1.0, min_rows: int = 10) -> ChurnModel | None:
    """Standardised L2 logistic regression of churn on rows without NULLs; None for ``min_rows`` rows or fewer.

    Minimises 0.5 * |w|^2 + C * sum(log loss) with an unpenalised intercept,
    which is Spark's objective with regParam = 1 / (C * n).
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    complete = mart.where(F.col(label).isNotNull())
    for f in features:
        complete = complete.where(F.col(f).isNotNull())
    data = complete.select(F.col(label).cast("double").alias("label"), *[F.col(f).cast("double") for f in features])
    stats = data.agg(F.count(F.lit(1)).alias("n"), *[F.avg(f).alias(f"m_{f}") for f in features],
                     *[F.stddev_pop(f).alias(f"s_{f}") for f in features]).first()
    n = stats["n"]
    if n <= min_rows:
        return None
    z = data.select("label", *[(F.when(F.lit(stats[f"s_{f}"] or 0.0) > 0,
                                       (F.col(f) - F.lit(stats[f"m_{f}"])) / F.lit(stats[f"s_{f}"] or 1.0))
                                .otherwise(F.lit(0.0))).alias(f) for f in features])
    vec = VectorAssembler(inputCols=features, outputCol="features").transform(z)
    model = LogisticRegression(regParam=1.0 / (c * n), elasticNetParam=0.0, standardization=False,
                               fitIntercept=True, maxIter=1000, tol=1e-10).fit(vec)
    return ChurnModel(features, [stats[f"m_{f}"] for f in features], [stats[f"s_{f}"] or 0.0 for f in features],
                      [float(x) for x in model.coefficients], float(model.intercept), int(n))


def churn_drivers(mart: DataFrame, features: list[str] = DRIVER_FEATURES, label: str = "churned",
                  c: float = 1.0, min_rows: int = 10) -> DataFrame:
    """Features ranked by the size of their coefficient in the churn model."""
    schema = "feature string, coefficient double, abs_coef double, direction string, rank int, rows_used bigint"
    model = fit_churn_model(mart, features, label, c, min_rows)
    if model is None:
        return mart.sparkSession.createDataFrame([], schema)
    rows = [(f, w, abs(w), "raises_churn" if w > 0 else "lowers_churn" if w < 0 else "none")
            for f, w in zip(features, model.weights)]
    ranked = sorted(rows, key=lambda r: (-r[2], r[0]))
    out = [(r[0], r[1], r[2], r[3], i + 1, model.rows) for i, r in enumerate(ranked)]
    return mart.sparkSession.createDataFrame(out, schema)


def risk_scores(mart: DataFrame) -> DataFrame:
    """Churn probability of every contract that still runs, and the feature that raises it most.

    Rows with a NULL feature stay, with level 'unknown', as do all rows if there
    is nothing to learn from: too few rows, or all of them with one outcome.
    """
    model = fit_churn_model(mart) if _has_both_outcomes(mart) else None
    if model:
        # The greatest contribution wins, then the name that comes first.
        added = [F.struct((-part).alias("less"), F.lit(f).alias("feature"))
                 for f, part in zip(model.features, model.contributions())]
        strongest = F.array_min(F.array(*added))
        risk, driver = 100 * model.probability(), F.when(strongest["less"] < 0, strongest["feature"])
    else:
        risk, driver = F.lit(None).cast("double"), F.lit(None).cast("string")
    rated = mart.where("churned = 0").select("corporate_no", "account_id", risk.alias("risk"), driver.alias("main_driver"))
    level = (F.when(F.col("risk") >= 70, "high").when(F.col("risk") >= 40, "medium")
             .when(F.col("risk").isNotNull(), "low").otherwise("unknown"))
    return rated.select("corporate_no", "account_id", "risk", level.alias("level"),
                        F.when(F.col("risk").isNotNull(), F.col("main_driver")).alias("main_driver"))


def _has_both_outcomes(mart: DataFrame) -> bool:
    return mart.dropna(subset=[*DRIVER_FEATURES, "churned"]).select("churned").distinct().count() == 2


def ranking_quality(mart: DataFrame, parts: int = 3) -> DataFrame:
    """How well such a model ranks contracts left out of its fitting: one row (part, rows, auc) per part left out.

    auc is the chance that a churned contract is rated above one that runs, 0.5
    for ties.  Contracts of one company are left out together.  Parts with one
    outcome only, or nothing to learn from, have no auc.
    """
    mart = mart.dropna(subset=[*DRIVER_FEATURES, "churned"]).withColumn("_part", F.pmod(F.xxhash64("corporate_no"), F.lit(parts)))
    found = mart.sparkSession.createDataFrame([], "part int, rows long, auc double")
    for part in range(parts):
        rest, held = mart.where(F.col("_part") != part), mart.where(F.col("_part") == part)
        model = fit_churn_model(rest) if _has_both_outcomes(rest) else None
        rated = held.select(F.round(model.probability(), 6).alias("risk") if model else F.lit(0.5).alias("risk"), "churned")
        # Rows per rounded probability, so the running sum sees a bounded number of rows.
        steps = rated.groupBy("risk").agg(F.sum("churned").alias("gone"), F.sum(1 - F.col("churned")).alias("stay"))
        below = F.coalesce(F.sum("stay").over(Window.orderBy("risk").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        pairs = steps.select("gone", "stay", ((below + F.col("stay") / 2) * F.col("gone")).alias("won"))
        auc = F.try_divide(F.sum("won"), F.sum("gone") * F.sum("stay"))
        found = found.unionByName(pairs.agg(
            F.lit(part).alias("part"), F.coalesce(F.sum(F.col("gone") + F.col("stay")), F.lit(0)).alias("rows"),
            (auc if model else F.lit(None).cast("double")).alias("auc")))
    return found


def usage_before_end(ends: DataFrame, flat: DataFrame, memberships: DataFrame, saved: DataFrame,
                     notes: DataFrame) -> DataFrame:
    """Monthly usage of each account of ``ends`` (account_id, contract_end) up to the month its contract ended.

    Starts with the account's first month of any use; later months without use
    have 0.  Page views and users of months before web events were recorded at
    all are NULL.  Use after the contract's end is left out.
    """
    month = lambda date: F.trunc(date, "month").alias("_month")
    in_time = lambda rows, date: rows.join(ends, "account_id").where(F.col(date) <= F.col("contract_end"))
    members = memberships.where("account_id IS NOT NULL").select("membership_id", "account_id")
    views = in_time(page_views(flat).withColumn("account_id", F.col("org_id")), "event_date").groupBy(
        "account_id", month("event_date"), "visitor_id").agg(F.count(F.lit(1)).alias("_views")).groupBy(
        "account_id", "_month").agg(F.sum("_views").alias("page_views"), F.count("visitor_id").alias("users"))
    lists = saved.where("container_kind = 'list'").join(members, "membership_id").groupBy(
        "account_id", "container_id").agg(F.min(day_of("created_at")).alias("_day"))
    lists = in_time(lists, "_day").groupBy("account_id", month("_day")).agg(F.count(F.lit(1)).alias("lists_created"))
    written = in_time(notes.join(members, "membership_id").select("account_id", day_of("created_at").alias("_day")), "_day") \
        .groupBy("account_id", month("_day")).agg(F.count(F.lit(1)).alias("notes"))
    used = views.join(lists, ["account_id", "_month"], "full").join(written, ["account_id", "_month"], "full")
    recorded = flat.agg(F.trunc(F.min("event_date"), "month").alias("_recorded"))
    months = F.sequence("_first", F.trunc("contract_end", "month"), F.expr("INTERVAL 1 MONTH"))
    every = used.groupBy("account_id").agg(F.min("_month").alias("_first")).join(ends, "account_id").select(
        "account_id", "contract_end", F.explode(months).alias("_month")).crossJoin(F.broadcast(recorded))
    known = F.col("_month") >= F.col("_recorded")
    rows = every.join(used, ["account_id", "_month"], "left").select(
        "account_id", F.date_format("_month", "yyyy-MM").alias("month"), "contract_end",
        F.months_between(F.trunc("contract_end", "month"), "_month").cast("int").alias("months_before_end"),
        *[F.when(known, F.coalesce(c, F.lit(0))).alias(c) for c in ("page_views", "users")],
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("lists_created", "notes")])
    highest = F.max("page_views").over(Window.partitionBy("account_id"))
    return rows.withColumn("peak_pct", F.try_divide(100.0 * F.col("page_views"), highest))


_SPLIT = re.compile(r"^\s*(If|Else) \(feature (\d+) (<=|>|in|not in) ([^)]+)\)\s*$")
_LEAF = re.compile(r"^\s*Predict: ([0-9.eE+-]+)\s*$")


def _tree_rules(debug: str, features: list[str]) -> list[tuple[list[tuple[str, str, float]], float]]:
    """Leaves of a tree's debug text as (conditions, prediction)."""
    rules, path = [], []
    for line in debug.splitlines()[1:]:
        depth = len(line) - len(line.lstrip())
        m = _SPLIT.match(line)
        if m:
            level = depth
            path = [p for p in path if p[0] < level]
            path.append((level, features[int(m.group(2))], m.group(3), float(m.group(4))))
            continue
        m = _LEAF.match(line)
        if m:
            rules.append(([(f, op, v) for _, f, op, v in path], float(m.group(1))))
    return rules


def churn_rules(mart: DataFrame, features: list[str] = DRIVER_FEATURES, label: str = "churned",
                depth: int = 4, min_leaf: int = 5) -> DataFrame:
    """Threshold rules of a Gini tree (depth 4, 5 rows per leaf), one row per leaf,
    each evaluated over the mart for its rows and churn rate.  Too few rows to
    split give the single rule "all rows"; no rows give none."""
    from pyspark.ml.classification import DecisionTreeClassifier
    from pyspark.ml.feature import VectorAssembler

    spark = mart.sparkSession
    schema = "leaf int, rule string, prediction int, rows bigint, churned bigint, churn_rate double"
    data = mart.where(F.col(label).isNotNull())
    for f in features:
        data = data.where(F.col(f).isNotNull())
    data = data.select(F.col(label).cast("double").alias("label"), *[F.col(f).cast("double") for f in features])
    if data.isEmpty():
        return spark.createDataFrame([], schema)
    vec = VectorAssembler(inputCols=features, outputCol="features").transform(data)
    model = DecisionTreeClassifier(maxDepth=depth, minInstancesPerNode=min_leaf, impurity="gini", seed=1).fit(vec)
    leaves = _tree_rules(model.toDebugString, features)
    aggs, meta = [], []
    for i, (conds, pred) in enumerate(leaves):
        cond = F.lit(True)
        for f, op, v in conds:
            cond = cond & ((F.col(f) <= v) if op == "<=" else (F.col(f) > v))
        text = " AND ".join(f"{f} {op} {v}" for f, op, v in conds) or "all rows"
        meta.append((i + 1, text, int(pred)))
        aggs += [F.count_if(cond).alias(f"r{i}"), F.count_if(cond & (F.col("label") == 1)).alias(f"c{i}")]
    if not leaves:
        return spark.createDataFrame([], schema)
    counts = data.agg(*aggs)
    rows = [F.struct(F.lit(l).alias("leaf"), F.lit(t).alias("rule"), F.lit(p).alias("prediction"),
                     F.col(f"r{l - 1}").cast("bigint").alias("rows"), F.col(f"c{l - 1}").cast("bigint").alias("churned"))
            for l, t, p in meta]
    out = counts.select(F.explode(F.array(*rows)).alias("x")).select("x.*")
    return out.withColumn("churn_rate", F.when(F.col("rows") > 0, F.col("churned") / F.col("rows")))


def keyword_risk_scorer(document: str) -> int:
    """Deterministic stand-in scorer, 0-100: falling page views, no recent
    lists or notes and a churned-looking status raise the risk."""
    d = json.loads(document)
    months = d.get("months") or []
    views = [m.get("page_views") or 0 for m in months]
    recent, earlier = sum(views[-3:]), sum(views[:-3])
    score = 30
    if earlier > 0 and recent < earlier:
        score += int(40 * (earlier - recent) / earlier)
    elif earlier == 0 and recent == 0:
        score += 40
    if sum((m.get("lists_created") or 0) for m in months[-3:]) == 0:
        score += 15
    if sum((m.get("notes") or 0) for m in months[-3:]) == 0:
        score += 15
    return max(0, min(100, score))


def one_contract(status: DataFrame) -> DataFrame:
    """Status, churn flag and seats of one contract per company: the smallest status, then flag and seats."""
    first = F.min(F.struct(F.col("status").isNull().alias("_none"), "status", "churned", "seats"))
    return status.groupBy("corporate_no").agg(first.alias("c")).select("corporate_no", "c.status", "c.churned", "c.seats")


def risk_dossier(attrs: DataFrame, trends: DataFrame, scorer=keyword_risk_scorer) -> DataFrame:
    """One JSON document per account (attributes plus its monthly trends), rated
    by ``scorer``: high 70-100, medium 40-69, low 0-39."""
    months = trends.groupBy("account_id").agg(
        F.sort_array(F.collect_list(F.struct("month", "page_views", "lists_created", "notes"))).alias("months"))
    docs = attrs.join(months, "account_id", "left")
    attr_cols = [c for c in attrs.columns if c != "account_id"]
    docs = docs.select("account_id", F.to_json(F.struct("account_id", *attr_cols, "months")).alias("document"))

    def score(batches):
        for pdf in batches:
            s = [int(scorer(d)) for d in pdf["document"]]
            yield pd.DataFrame({"account_id": pdf["account_id"], "document": pdf["document"], "score": s})

    scored = docs.mapInPandas(score, "account_id string, document string, score int")
    rating = F.when(F.col("score") >= 70, "high").when(F.col("score") >= 40, "medium").otherwise("low")
    return scored.withColumn("rating", rating)
