"""Clean posts: latest snapshot per post, flattened, and per-post features."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.time import day_of, hour_of, weekday_monday0
from tidepool.sources.tables import require_columns

SNAPSHOT_FIELDS = {
    "source": None,
    "ingested_at": None,
    "post": ["id", "created_epoch", "url", "content", "likes", "reposts", "replies", "quotes", "media"],
    "user": ["id", "name", "badge", "followers"],
}
HANDLE_PATTERN = r"^https://x\.example/([^/]+)/status"

CLEAN_POST_COLUMNS = [
    "post_id", "source", "ingested_at", "created_at", "user_id", "user_name", "badge",
    "followers", "handle", "url", "content", "media_count", "likes", "reposts",
    "replies", "quotes", "engagement",
]


def handle_from_url(url) -> F.Column:
    """Author handle: the URL segment before ``/status``; no match gives NULL."""
    handle = F.regexp_extract(url, HANDLE_PATTERN, 1)
    return F.when(handle != "", handle)


def flatten_snapshots(raw: DataFrame) -> DataFrame:
    """Lift the nested post and user fields of snapshot rows to flat columns."""
    return raw.select(
        F.col("post.id").alias("post_id"),
        "source",
        "ingested_at",
        F.timestamp_seconds("post.created_epoch").alias("created_at"),
        F.col("user.id").alias("user_id"),
        F.col("user.name").alias("user_name"),
        F.col("user.badge").alias("badge"),
        F.col("user.followers").alias("followers"),
        handle_from_url(F.col("post.url")).alias("handle"),
        F.col("post.url").alias("url"),
        F.col("post.content").alias("content"),
        F.array_size("post.media").cast("int").alias("media_count"),
        F.col("post.likes").alias("likes"),
        F.col("post.reposts").alias("reposts"),
        F.col("post.replies").alias("replies"),
        F.col("post.quotes").alias("quotes"),
        (F.col("post.likes") + F.col("post.reposts") + F.col("post.replies")
         + F.col("post.quotes")).alias("engagement"),
    )


def latest_per_key(df: DataFrame, key: str, order: list) -> DataFrame:
    """Keep the first row of each key in ``order`` (``row_number() == 1``).

    Spark plans this with a partial per-partition group limit before the
    shuffle, so repeated snapshots are cut down map-side.
    """
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_snapshots(flat: DataFrame) -> DataFrame:
    """The flat snapshot with the greatest ``ingested_at`` of each post (ties to the smallest source)."""
    return latest_per_key(flat, "post_id", [F.col("ingested_at").desc(), F.col("source").asc()])


def clean_posts(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per post id: the snapshot with the greatest ``ingested_at``
    (ties to the smallest source), flattened.  NULL post ids are dropped.

    ``columns`` keeps only those clean columns (plus the ordering keys), so
    the scan reads only the nested fields they need.
    """
    require_columns(raw, SNAPSHOT_FIELDS, "post_snapshots")
    flat = flatten_snapshots(raw.where(F.col("post.id").isNotNull()))
    if columns:
        keep = ["post_id", "source", "ingested_at"] + [c for c in columns if c not in ("post_id", "source", "ingested_at")]
        flat = flat.select(*keep)
    return latest_snapshots(flat)


def audience_posts(clean: DataFrame, excluded: list[str] = ()) -> DataFrame:
    """Clean posts with a known author handle not in ``excluded`` and a creation time.

    As with any NOT IN, a NULL handle is excluded too.
    """
    cond = F.col("handle").isNotNull() & F.col("created_at").isNotNull()
    if excluded:
        cond = cond & ~F.col("handle").isin(list(excluded))
    return clean.where(cond)


def post_features(clean: DataFrame) -> DataFrame:
    """Calendar fields, media and link flags, text length and engagement measures."""
    text_length = F.coalesce(F.char_length("content"), F.lit(0)).cast("int")
    band = (F.when((text_length > 0) & (text_length <= 50), 1)
            .when((text_length > 50) & (text_length <= 100), 2)
            .when((text_length > 100) & (text_length <= 150), 3)
            .when((text_length > 150) & (text_length <= 200), 4)
            .when((text_length > 200) & (text_length <= 300), 5))
    return clean.select(
        "post_id",
        day_of("created_at").alias("day"),
        hour_of("created_at").alias("hour"),
        weekday_monday0("created_at").alias("weekday"),
        F.coalesce(F.col("media_count") > 0, F.lit(False)).alias("has_media"),
        F.coalesce(F.col("content").contains("http"), F.lit(False)).alias("has_url"),
        text_length.alias("text_length"),
        "engagement",
        (F.col("engagement") / (text_length + 1)).alias("engagement_per_char"),
        band.cast("int").alias("length_band"),
        # carried for downstream statistics; dropped by the feature job
        "source", "likes", "reposts", "replies", "quotes", "media_count", "followers", "badge",
    )
