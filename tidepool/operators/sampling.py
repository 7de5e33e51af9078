"""Seeded random samples that do not depend on partitioning.

The order key is a hash of the seed and the row id, so a sample is the
same on any cluster layout and a retried task draws the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def hash_order(seed: int | str, key: str) -> F.Column:
    return F.md5(F.concat(F.lit(str(seed)), F.lit(":"), F.col(key).cast("string")))


def sample_n(df: DataFrame, n: int, key: str, seed: int | str = 0) -> DataFrame:
    """Exactly min(n, rows) distinct rows without replacement (distributed top-n by hash)."""
    return df.orderBy(hash_order(seed, key), F.col(key)).limit(n)


def sample_per_group(df: DataFrame, by: list[str], n: int, key: str, seed: int | str = 0) -> DataFrame:
    """At most n rows per group, the first n in hash order."""
    w = Window.partitionBy(*by).orderBy(hash_order(seed, key), F.col(key))
    return df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n).drop("_r")
