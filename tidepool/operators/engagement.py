"""Engagement statistics over clean posts and their features.

Quantiles are exact and linearly interpolated, computed with the
distributed rank of ``tidepool.functions.stats``; all other statistics
are single-pass aggregates.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.stats import exact_quantiles


def long_form(df: DataFrame, columns: list[str], ids: list[str] = (), name: str = "column",
              value: str = "value") -> DataFrame:
    """Wide to long: one row per (ids, column) with the value as double; NULLs kept."""
    return df.select(*ids, *[F.col(c).cast("double").alias(c) for c in columns]) \
             .unpivot(list(ids), columns, name, value)


def hourly_stats(features: DataFrame) -> DataFrame:
    """Engagement statistics per UTC hour of day."""
    g = features.groupBy("hour").agg(
        F.count(F.lit(1)).cast("bigint").alias("posts"),
        F.sum("engagement").cast("bigint").alias("engagement_sum"),
        F.avg("engagement").alias("engagement_mean"),
        F.stddev_samp("engagement").alias("engagement_std"),
        F.min("engagement").alias("engagement_min"), F.max("engagement").alias("engagement_max"),
        F.avg("likes").alias("likes_mean"),
        F.avg(F.col("has_media").cast("int")).alias("media_rate"))
    med = exact_quantiles(features, "engagement", {"engagement_median": 0.5}, ["hour"])
    return g.join(med, "hour", "left").select(
        "hour", "posts", "engagement_sum", "engagement_mean", "engagement_median", "engagement_std",
        "engagement_min", "engagement_max", "likes_mean", "media_rate")


def describe_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of each column."""
    long = long_form(df, columns)
    base = long.groupBy("column").agg(
        F.count("value").cast("bigint").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"))
    q = exact_quantiles(long, "value", {"q25": 0.25, "median": 0.5, "q75": 0.75}, ["column"])
    names = long.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns)], "column string, _o int")
    return (names.join(base, "column", "left").join(q, "column", "left").orderBy("_o")
            .select("column", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
                    "mean", "std", "min", "q25", "median", "q75", "max"))


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair over rows where both are present.

    NULL when fewer than two such rows or either side has no variance.
    """
    x = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    aggs = []
    pairs = list(itertools.combinations_with_replacement(range(len(columns)), 2))
    for i, j in pairs:
        a, b = columns[i], columns[j]
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        xa, xb = F.when(both, F.col(a)), F.when(both, F.col(b))
        aggs += [F.count_if(both).alias(f"n_{i}_{j}"), F.covar_samp(xa, xb).alias(f"c_{i}_{j}"),
                 F.var_samp(xa).alias(f"va_{i}_{j}"), F.var_samp(xb).alias(f"vb_{i}_{j}")]
    s = x.agg(*aggs)
    rows = []
    for i, j in pairs:
        va, vb, c = F.col(f"va_{i}_{j}"), F.col(f"vb_{i}_{j}"), F.col(f"c_{i}_{j}")
        corr = F.when((F.col(f"n_{i}_{j}") >= 2) & (va > 0) & (vb > 0), c / F.sqrt(va * vb))
        corr = F.when(F.lit(i == j) & corr.isNotNull(), F.lit(1.0)).otherwise(corr)
        for (p, q) in ({(i, j), (j, i)}):
            rows.append(F.struct(F.lit(columns[p]).alias("col_a"), F.lit(columns[q]).alias("col_b"),
                                 F.col(f"n_{i}_{j}").cast("bigint").alias("pairs"), corr.alias("corr")))
    return s.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def quantile_bin_stats(features: DataFrame, col: str = "text_length", q: int = 4,
                       measure: str = "engagement") -> DataFrame:
    """Statistics per quantile bin of ``col``; equal values share a bin.

    Edges are the interpolated quantiles 0, 1/q, ..., 1 with repeats merged;
    bins are right-closed and the first one also holds the minimum.
    """
    probs = {f"e{i}": i / q for i in range(q + 1)}
    edges = (exact_quantiles(features, col, probs)
             .select(F.array_sort(F.array_distinct(F.array(*[F.col(k) for k in probs]))).alias("edges")))
    v = F.col(col).cast("double")
    binned = (features.where(F.col(col).isNotNull()).crossJoin(F.broadcast(edges))
              .withColumn("bin", F.greatest(F.lit(1), F.size(F.filter("edges", lambda e: e < v)))))
    stats = binned.groupBy("bin").agg(F.count(F.lit(1)).cast("bigint").alias("posts"),
                                      F.avg(measure).alias(f"{measure}_mean"))
    med = exact_quantiles(binned, measure, {f"{measure}_median": 0.5}, ["bin"])
    spine = edges.select(F.posexplode(F.when(F.size("edges") > 1, F.slice("edges", 2, 1_000_000))
                                      .otherwise(F.col("edges"))).alias("i", "hi"), "edges") \
                 .select((F.col("i") + 1).cast("int").alias("bin"),
                         F.when(F.size("edges") > 1, F.element_at("edges", F.col("i") + 1))
                         .otherwise(F.col("hi")).alias("lo"), "hi")
    return (spine.join(stats, "bin", "left").join(med, "bin", "left")
            .select("bin", "lo", "hi", F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts"),
                    f"{measure}_mean", f"{measure}_median").orderBy("bin"))


def log_histogram(clean: DataFrame, measure: str = "engagement", bins: int = 20,
                  by: str = "source") -> DataFrame:
    """Equal-width histogram of ln(1 + measure) per group, edges shared by all groups."""
    x = clean.where(F.col(measure).isNotNull()).select(by, F.log1p(F.col(measure).cast("double")).alias("x"))
    rng = x.agg(F.min("x").alias("_lo"), F.max("x").alias("_hi"))
    w = (F.col("_hi") - F.col("_lo")) / bins
    b = F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col("x") - F.col("_lo")) / w).cast("int") + 1, F.lit(bins)))
    counted = (x.crossJoin(F.broadcast(rng)).withColumn("bin", b.cast("int"))
               .groupBy(by, "bin", "_lo", "_hi").agg(F.count(F.lit(1)).cast("bigint").alias("count")))
    same = F.col("_hi") == F.col("_lo")
    return counted.select(
        by, "bin",
        F.when(same, F.col("_lo")).otherwise(F.col("_lo") + (F.col("bin") - 1) * w).alias("lo"),
        F.when(same, F.col("_hi")).otherwise(
            F.when(F.col("bin") == bins, F.col("_hi")).otherwise(F.col("_lo") + F.col("bin") * w)).alias("hi"),
        "count")


def box_stats(clean: DataFrame, measure: str = "engagement", by: str = "source") -> DataFrame:
    """Quartiles, whiskers at the furthest values within 1.5 IQR, and outliers."""
    x = clean.where(F.col(measure).isNotNull()).select(by, measure)
    q = exact_quantiles(x, measure, {"q1": 0.25, "median": 0.5, "q3": 0.75}, [by])
    j = x.join(F.broadcast(q), by)
    iqr = F.col("q3") - F.col("q1")
    lo_f, hi_f = F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr
    v = F.col(measure)
    return j.groupBy(by, "q1", "median", "q3").agg(
        F.count(F.lit(1)).cast("bigint").alias("posts"),
        F.min(F.when(v >= lo_f, v)).cast("bigint").alias("lower_whisker"),
        F.max(F.when(v <= hi_f, v)).cast("bigint").alias("upper_whisker"),
        F.count_if((v < lo_f) | (v > hi_f)).cast("bigint").alias("outliers")) \
        .select(by, "posts", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")


def flag_lift(features: DataFrame, flags: list[str], measure: str = "engagement") -> DataFrame:
    """Rows, share and mean of ``measure`` with and without each flag, and the lift."""
    aggs = []
    for f in flags:
        aggs += [F.count_if(F.col(f) == F.lit(True)).alias(f"w_{f}"),
                 F.count_if(F.col(f) == F.lit(False)).alias(f"wo_{f}"),
                 F.avg(F.when(F.col(f) == F.lit(True), F.col(measure))).alias(f"mw_{f}"),
                 F.avg(F.when(F.col(f) == F.lit(False), F.col(measure))).alias(f"mwo_{f}")]
    s = features.agg(*aggs)
    rows = []
    for f in flags:
        w, wo = F.col(f"w_{f}"), F.col(f"wo_{f}")
        mw, mwo = F.col(f"mw_{f}"), F.col(f"mwo_{f}")
        rows.append(F.struct(
            F.lit(f).alias("flag"), w.cast("bigint").alias("rows_with"), wo.cast("bigint").alias("rows_without"),
            F.when(w + wo > 0, 100.0 * w / (w + wo)).alias("share_with_pct"),
            mw.alias("mean_with"), mwo.alias("mean_without"),
            F.when(mwo != 0, mw / mwo).alias("lift")))
    return s.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def crosstab_margins(df: DataFrame, row: str, col: str, measure: str,
                     row_kind: str, col_kind: str) -> DataFrame:
    """Count and mean of ``measure`` per (row, col) cell with margins from the raw rows."""
    g = (df.where(F.col(row).isNotNull() & F.col(col).isNotNull())
         .cube(row, col).agg(F.count(F.lit(1)).cast("bigint").alias("posts"),
                             F.avg(measure).alias(f"{measure}_mean"),
                             F.grouping_id().alias("_g")))
    kind = (F.when(F.col("_g") == 0, "cell").when(F.col("_g") == 1, row_kind)
            .when(F.col("_g") == 2, col_kind).otherwise("all"))
    return g.select(kind.alias("margin_kind"), row, col, "posts", f"{measure}_mean")
