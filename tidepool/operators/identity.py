"""Social identities seen in posts and their link to registered product users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.operators.posts import handle_from_url


def identity_directory(raw: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct (handle, user id, name) over all snapshots, left-joined to
    registered users on their social id (exact text)."""
    ids = (raw.select(handle_from_url(F.col("post.url")).alias("handle"), F.col("user.id").alias("user_id"),
                      F.col("user.name").alias("user_name"))
           .where(F.col("handle").isNotNull() & F.col("user_id").isNotNull()).distinct())
    reg = users.where(F.col("social_user_id").isNotNull()).select(
        F.col("social_user_id").alias("user_id"), F.col("id").alias("registered_id"))
    return ids.join(reg, "user_id", "left").select(
        "handle", "user_id", "user_name", "registered_id", F.col("registered_id").isNotNull().alias("linked"))


def search_columns(df: DataFrame, columns: list[str], term: str) -> DataFrame:
    """Rows where any column, lower-cased, holds the lower-cased term literally."""
    if term == "":
        return df
    t = F.lit(term.lower())
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.coalesce(F.lower(F.col(c).cast("string")).contains(t), F.lit(False))
    return df.where(cond)


def unlinked_active_users(clean: DataFrame, users: DataFrame) -> DataFrame:
    """Posting users with no registered account: post count and latest post."""
    active = clean.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("posts"), F.max("created_at").alias("last_post_at"))
    reg = users.where(F.col("social_user_id").isNotNull()).select(F.col("social_user_id").alias("user_id"))
    return active.join(reg, "user_id", "left_anti")
