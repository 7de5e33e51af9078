"""Sales-note text: terms, quality bands, keyword categories, tiers and timing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.text import LETTER_RUN_PATTERN, contains_any, extract_all
from tidepool.functions.time import hour_of, month_of, wall_clock
from tidepool.operators.scoring import batch_label, keyword_scorer
from tidepool.sources.storage import store

STOP_WORDS = ["the", "and", "to", "of", "a"]
# Keyword categories of sales notes (matched case-insensitively as substrings).
NOTE_LEXICON = {
    "budget": ["予算", "budget", "見積", "pricing"],
    "competition": ["競合", "competitor"],
    "churn_risk": ["解約", "懸念", "left"],
    "expansion": ["追加", "導入", "renewal", "更新"],
    "meeting": ["訪問", "打ち合わせ", "demo"],
}
LENGTH_BANDS = [("band_0_9", 0, 9), ("band_10_49", 10, 49), ("band_50_99", 50, 99), ("band_100_499", 100, 499)]


def edge_trim(col: F.Column) -> F.Column:
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def term_frequency(notes: DataFrame, k: int = 100, stopwords: list[str] = STOP_WORDS) -> DataFrame:
    """Top k letter-run terms per normalised priority, without one-letter or stop words."""
    terms = notes.select("id", edge_trim(F.upper("priority")).alias("group"),
                         F.explode(extract_all("content", LETTER_RUN_PATTERN)).alias("term")) \
                 .withColumn("term", F.lower("term"))
    terms = terms.where((F.char_length("term") > 1) & ~F.col("term").isin(list(stopwords)))
    g = terms.groupBy("group", "term").agg(F.count(F.lit(1)).cast("bigint").alias("occurrences"),
                                           F.count_distinct("id").cast("bigint").alias("notes"))
    w = Window.partitionBy("group").orderBy(F.col("occurrences").desc(), F.col("term").asc())
    return g.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k) \
            .select("group", "rank", "term", "occurrences", "notes")


def quality_profile(notes: DataFrame) -> DataFrame:
    n = F.coalesce(F.char_length("content"), F.lit(0))
    return notes.agg(
        F.count(F.lit(1)).cast("bigint").alias("total"),
        F.count_if(n == 0).cast("bigint").alias("empty"),
        F.count_if(n < 10).cast("bigint").alias("short"),
        F.count_if(n >= 10).cast("bigint").alias("valid"),
        *[F.count_if((n >= lo) & (n <= hi)).cast("bigint").alias(name) for name, lo, hi in LENGTH_BANDS],
        F.count_if(n >= 500).cast("bigint").alias("band_500_plus"))


def keyword_categories(notes: DataFrame, lexicon: dict[str, list[str]] = NOTE_LEXICON) -> DataFrame:
    s = notes.agg(F.count(F.lit(1)).alias("_n"),
                  *[F.count_if(contains_any("content", terms, ignore_case=True)).alias(f"c_{i}")
                    for i, terms in enumerate(lexicon.values())])
    rows = [F.struct(F.lit(name).alias("category"), F.col(f"c_{i}").cast("bigint").alias("notes"),
                     F.when(F.col("_n") > 0, 100.0 * F.col(f"c_{i}") / F.col("_n")).alias("pct"))
            for i, name in enumerate(lexicon)]
    return s.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def parseability_tiers(notes: DataFrame, lexicon: dict[str, list[str]] = NOTE_LEXICON,
                       min_length: int = 50) -> DataFrame:
    n = F.coalesce(F.char_length("content"), F.lit(0))
    any_kw = contains_any("content", [t for terms in lexicon.values() for t in terms], ignore_case=True)
    tier = F.when((n >= min_length) & any_kw, "high").when(n >= min_length, "medium").otherwise("low")
    return notes.select("id", n.cast("int").alias("length"), tier.alias("tier"))


def calendar_profile(notes: DataFrame, tz: str = "Asia/Tokyo") -> DataFrame:
    """Notes and writing members per weekday (Monday = 1) and per hour in ``tz``,
    every slot present, with the busiest slot of each unit marked."""
    spark = notes.sparkSession
    x = notes.select("membership_id", (F.weekday(wall_clock("created_at", tz)) + 1).alias("weekday"),
                     hour_of("created_at", tz).alias("hour"))
    parts = []
    for unit, col, slots in (("weekday", "weekday", range(1, 8)), ("hour", "hour", range(24))):
        g = x.groupBy(F.col(col).alias("slot")).agg(F.count(F.lit(1)).alias("notes"),
                                                     F.count_distinct("membership_id").alias("members"))
        spine = spark.createDataFrame([(unit, s) for s in slots], "unit string, slot int")
        parts.append(spine.join(g, "slot", "left"))
    out = parts[0].unionByName(parts[1]).select(
        "unit", "slot", F.coalesce("notes", F.lit(0)).cast("bigint").alias("notes"),
        F.coalesce("members", F.lit(0)).cast("bigint").alias("members"))
    w = Window.partitionBy("unit").orderBy(F.col("notes").desc(), F.col("slot").asc())
    return out.withColumn("peak", F.row_number().over(w) == 1).orderBy("unit", "slot")


def rated_contents(notes: DataFrame, scorer: Callable[[list[str]], list[tuple[int, int]]] = keyword_scorer) -> DataFrame:
    """(content, positivity) of each distinct note text that is not empty; positivity is NULL where rating failed.

    Equal texts are rated once, so they always agree and cost one call.  The
    ratings are stored: a lost executor does not call the scorer again for them.
    """
    texts = notes.where("content <> ''").select("content").distinct().withColumn("_text", F.col("content"))
    valid = (F.col("status") == "ok") & F.col("positivity").between(0, 5)
    return store(batch_label(texts, scorer, text="_text").select(
        "content", F.when(valid, F.col("positivity")).alias("positivity")), "note_ratings")


def account_sentiment(notes: DataFrame, memberships: DataFrame, companies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Notes of each account and month by how positive they are: 5 positive, 3-4 neutral, below negative.

    ``ratings`` comes from ``rated_contents``.  A note counts for the account of
    its writer if a company has that account.  Empty notes and those whose rating
    failed are counted, but have no part in the mean.
    """
    accounts = companies.select("account_id").distinct()
    members = memberships.join(accounts, "account_id", "left_semi").select("membership_id", "account_id")
    # Equal texts of a month are counted before they meet their rating, however often a text is used.
    texts = notes.join(members, "membership_id").groupBy(
        "account_id", month_of("created_at").alias("month"), "content").agg(F.count(F.lit(1)).alias("_n"))
    rated, n = texts.join(ratings, "content", "left"), F.col("_n")
    level = F.col("positivity")
    total = lambda which, name: F.sum(F.when(which, n).otherwise(0)).alias(name)
    return rated.groupBy("account_id", "month").agg(
        F.sum(n).alias("notes"), total(F.coalesce(F.col("content") == "", F.lit(True)), "empty"),
        total(level.isNotNull(), "scored"), total(level == 5, "positive"), total(level.between(3, 4), "neutral"),
        total(level < 3, "negative"), F.try_divide(F.sum(level * n), F.sum(F.when(level.isNotNull(), n))).alias("positivity_mean"))


def unrated_notes(notes: DataFrame, ratings: DataFrame) -> DataFrame:
    """Id, writer and time of every note whose text could not be rated."""
    failed = ratings.where("positivity IS NULL").select("content")
    return notes.join(failed, "content", "left_semi").select("id", "membership_id", "created_at")
