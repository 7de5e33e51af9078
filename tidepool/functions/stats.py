"""Distributed exact ranks and quantiles, and test p-values.

``ordered_rank`` numbers rows inside groups without a window over a whole
group: rows are range-partitioned and sorted on (group, order), and each
row's rank is its partition's offset within the group plus its position in
the partition.  Only a small (partition, group) count table is windowed, so
a group holding a third of all rows is still spread over many tasks.
"""

from __future__ import annotations

import math
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tidepool.functions.shipping import ship_by_value
from tidepool.sources.storage import new_work_dir

ship_by_value(__name__)


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    if not keys:
        return left.crossJoin(F.broadcast(right)) if how == "inner" else left.join(F.broadcast(right), how=how)
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"__r_{k}"))
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"__r_{k}" for k in keys])


def ordered_rank(df: DataFrame, order: list[Column], by: list[str] = (),
                 rank_col: str = "_rank", size_col: str | None = "_n",
                 partitions: int | None = None) -> DataFrame:
    """Add the 0-based rank of each row within its group ``by`` in ``order``.

    Equal sort keys always land in the same partition, so ranks among
    exact ties are arbitrary but consistent; give a unique last key for a
    total order.  ``size_col`` receives the group's row count.
    """
    by = list(by)
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc_nulls_first() for c in by] + list(order)
    s = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
           .withColumn("_pid", F.spark_partition_id())
           .withColumn("_mid", F.monotonically_increasing_id()))
    # Both uses below must see the same partitions, so the sorted rows are stored.
    path = new_work_dir(spark, "ranked")
    s.write.parquet(path)
    s = spark.read.schema(s.schema).parquet(path)
    stats = s.groupBy("_pid", *by).agg(F.count(F.lit(1)).alias("_cnt"), F.min("_mid").alias("_first"))
    before = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    if size_col:
        stats = stats.withColumn(size_col, F.sum("_cnt").over(Window.partitionBy(*by)))
    out = _null_safe_join(s, stats, ["_pid", *by])
    out = out.withColumn(rank_col, (F.col("_offset") + F.col("_mid") - F.col("_first")).cast("bigint"))
    return out.drop("_pid", "_mid", "_cnt", "_first", "_offset")


def value_range(value: Column) -> Column:
    """Number of the range a value lies in: greater values never have a smaller one.

    Ranges are a thousandth of their values wide, and a thousandth of 1e-9 around 0.
    """
    size = F.floor(F.log1p(F.abs(value) * 1e9) * 1000)
    return F.when(F.isnan(value), F.lit(1 << 62)).when(value < 0, -size).otherwise(size)


def exact_quantiles(df: DataFrame, value: str, probs: dict[str, float], by: list[str] = (),
                    count_col: str | None = None) -> DataFrame:
    """Linearly interpolated quantiles (the 'linear' rule) of ``value`` per group.

    Rows are counted per value before anything is shuffled, so a value that
    fills most of a column is one row.  Counts per range of values then tell which
    ranges hold a quantile, and only the values of those are sorted, each range by
    itself.  NULL values are skipped; groups with no value are absent.  Returns the
    ``by`` columns, one double column per entry of ``probs`` and, when
    ``count_col`` is given, the count of non-null values.
    """
    by = list(by)
    values = df.select(*by, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull()).groupBy(
        *by, "_v").agg(F.count(F.lit(1)).alias("_cnt"))
    values = values.withColumn("_range", value_range(F.col("_v")))
    # There are some 100,000 ranges at most, however many values a group has.
    group = Window.partitionBy(*by)
    ranges = values.groupBy(*by, "_range").agg(F.sum("_cnt").alias("_cnt")).withColumn(
        "_n", F.sum("_cnt").over(group)).withColumn("_end", F.sum("_cnt").over(group.orderBy("_range")))

    def holds(place: Column) -> Column:
        return (place < F.col("_end")) & (place >= F.col("_end") - F.col("_cnt"))

    places = {name: (F.col("_n") - 1) * F.lit(float(p)) for name, p in probs.items()}
    wanted = [holds(edge(h)) for h in places.values() for edge in (F.floor, F.ceil)]
    ranges = ranges.where(reduce(Column.__or__, wanted)).select(
        *by, "_range", "_n", (F.col("_end") - F.col("_cnt")).alias("_start"))
    inside = F.sum("_cnt").over(Window.partitionBy(*by, "_range").orderBy("_v"))
    values = _null_safe_join(values, ranges, [*by, "_range"]).withColumn("_end", F.col("_start") + inside)
    aggs, cols = [F.first("_n").alias("_n")], [F.col(c) for c in by]
    for name, h in places.items():
        for edge, place in (("lo", F.floor(h)), ("hi", F.ceil(h))):
            here = holds(place)
            aggs.append(F.max(F.when(here, F.col("_v"))).alias(f"_{edge}_{name}"))
        lo, hi = F.col(f"_lo_{name}"), F.col(f"_hi_{name}")
        cols.append((lo + (h - F.floor(h)) * (hi - lo)).alias(name))
    if count_col:
        cols.append(F.col("_n").cast("bigint").alias(count_col))
    return values.groupBy(*by).agg(*aggs).select(*cols)


# --- p-values, evaluated on aggregated rows only -------------------------

def _beta_fraction(x: float, a: float, b: float) -> float:
    """1 / (1 + d1 / (1 + d2 / (1 + ...))), the continued fraction of the incomplete beta function.

    Evaluated from the inside out, with twice as many terms until the value stands still.
    """
    def term(k: int) -> float:
        m = k // 2
        if k % 2:
            return -(a + m) * (a + b + m) * x / ((a + k - 1) * (a + k))
        return m * (b - m) * x / ((a + k - 1) * (a + k))

    terms, latest = 32, math.inf
    while True:
        value = 1.0
        for k in range(terms, 0, -1):
            value = 1.0 + term(k) / value
        if abs(value - latest) <= 1e-15 * abs(value) or terms > 100_000:
            return 1.0 / value
        terms, latest = 2 * terms, value


def regularized_beta(x: float, a: float, b: float) -> float:
    """I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    front = math.exp(ln)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _beta_fraction(x, a, b) / a
    return 1.0 - front * _beta_fraction(1.0 - x, b, a) / b


def t_two_sided_p(t: float | None, df: float | None) -> float | None:
    """Two-sided p-value of Student's t with ``df`` degrees of freedom."""
    if t is None or df is None or (isinstance(t, float) and math.isnan(t)) or df <= 0:
        return None
    if math.isinf(t):
        return 0.0
    return regularized_beta(df / (df + t * t), df / 2.0, 0.5)


def chi2_1df_p(x: float | None) -> float | None:
    """Upper-tail p-value of a chi-square statistic with one degree of freedom."""
    if x is None or (isinstance(x, float) and math.isnan(x)):
        return None
    return math.erfc(math.sqrt(max(x, 0.0) / 2.0))


@F.pandas_udf(DoubleType())
def t_p_value(t: pd.Series, dof: pd.Series) -> pd.Series:
    out = [t_two_sided_p(None if pd.isna(a) else float(a), None if pd.isna(b) else float(b))
           for a, b in zip(t, dof)]
    return pd.Series(out, dtype="float64")


@F.pandas_udf(DoubleType())
def chi2_p_value(x: pd.Series) -> pd.Series:
    return pd.Series([chi2_1df_p(None if pd.isna(v) else float(v)) for v in x], dtype="float64")
