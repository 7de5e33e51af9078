"""Accounts, memberships, saved lists and downloads, and company bands.

Bridge rows (saved items) are aggregated to one row per key before any join
to a dimension, so a company or account holding a large share of the rows
is reduced map-side and the joins never fan out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.time import day_of, hour_of, month_of

STAFF_BANDS = [(10, "up to 10"), (50, "11-50"), (200, "51-200"), (1000, "201-1000")]
STAFF_TOP = "over 1000"
# Prefecture codes 1-47 grouped into regions (inclusive code ranges).
REGION_GROUPS = [(1, 7, "hokkaido_tohoku"), (8, 14, "kanto"), (15, 23, "chubu"), (24, 30, "kinki"),
                 (31, 39, "chugoku_shikoku"), (40, 47, "kyushu")]


def _rank_top(df: DataFrame, order: list, n: int, by: list[str] = ()) -> DataFrame:
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)


def most_saved(saved: DataFrame, companies: DataFrame, n: int = 20) -> DataFrame:
    """Per container kind: the n companies in most distinct containers.

    Nearly every (company, container) pair is new, so pairs are dealt out before they are
    counted: each task holds one range of them, and a company on very many lists spans
    several ranges.  The rank needs no members; they are counted for the ranked companies.
    """
    saved = saved.where(F.col("item_id").isNotNull())
    # A fixed count keeps Spark from merging partitions: they are small as files, but not when counted in memory.
    parts = int(saved.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    per = (saved.select("container_kind", "item_id", "container_id")
           .repartitionByRange(parts, "item_id", "container_id")
           .groupBy("container_kind", "item_id").agg(
               F.count_distinct("container_id").cast("bigint").alias("containers"),
               F.count(F.lit(1)).cast("bigint").alias("links")))
    j = per.join(companies.select(F.col("company_id").alias("item_id"), "name"), "item_id")
    top = _rank_top(j, [F.col("containers").desc(), F.col("links").desc(), F.col("item_id").asc()], n,
                    ["container_kind"]).withColumnRenamed("item_id", "company_id")
    members = saved.select(F.col("container_kind").alias("kind"), "item_id", "membership_id")
    ranked = members.join(F.broadcast(top), F.col("kind").eqNullSafe(F.col("container_kind"))  # n rows per kind
                          & (F.col("item_id") == F.col("company_id")))
    return ranked.groupBy("container_kind", "rank", "company_id", "name", "containers", "links").agg(
        F.count_distinct("membership_id").cast("bigint").alias("members"))


def membership_stats(saved: DataFrame, container: str = "container_id", item: str = "item_id") -> DataFrame:
    """Size of each list and a summary of items on several lists."""
    lists = saved.where(F.col("container_kind") == "list")
    pairs = lists.where(F.col(item).isNotNull()).select(container, item).distinct()
    sizes = (lists.select(container).distinct()
             .join(pairs.groupBy(container).agg(F.count(F.lit(1)).alias("size")), container, "left")
             .select(F.lit("list").alias("kind"), F.col(container).alias("container_id"),
                     F.coalesce("size", F.lit(0)).cast("bigint").alias("size"),
                     F.lit(None).cast("bigint").alias("multi"), F.lit(None).cast("bigint").alias("lists")))
    per_item = pairs.groupBy(item).agg(F.count(F.lit(1)).alias("_k"))
    s_items = per_item.agg(F.count(F.lit(1)).cast("bigint").alias("size"),
                           F.count_if(F.col("_k") >= 2).cast("bigint").alias("multi"))
    s_lists = lists.agg(F.count_distinct(container).cast("bigint").alias("lists"))
    summary = s_items.crossJoin(s_lists).select(F.lit("summary").alias("kind"),
                                                F.lit(None).cast("string").alias("container_id"),
                                                "size", "multi", "lists")
    return sizes.unionByName(summary)


def top_list_creators(saved: DataFrame, memberships: DataFrame, n: int = 20) -> DataFrame:
    """Members who added the most companies to lists."""
    per = (saved.where((F.col("container_kind") == "list") & F.col("membership_id").isNotNull())
           .groupBy("membership_id").agg(F.count("item_id").cast("bigint").alias("additions"),
                                         F.count_distinct("container_id").cast("bigint").alias("lists")))
    top = per.orderBy(F.col("additions").desc(), F.col("membership_id").asc()).limit(n)
    j = top.join(memberships.select("membership_id", "user_id", "account_id"), "membership_id", "left")
    return _rank_top(j, [F.col("additions").desc(), F.col("membership_id").asc()], n) \
        .select("rank", "membership_id", "user_id", "account_id", "additions", "lists")


def account_drilldown(companies: DataFrame, memberships: DataFrame, saved: DataFrame,
                      account: str, k: int = 5) -> DataFrame:
    """Companies on the lists of one account's members, with leading industries and regions."""
    mem = memberships.where(F.col("account_id") == F.lit(account)).select("membership_id")
    rows = (saved.where(F.col("container_kind") == "list").join(mem, "membership_id")
            .where(F.col("item_id").isNotNull())
            .groupBy(F.col("item_id").alias("company_id")).agg(F.count(F.lit(1)).cast("bigint").alias("count")))
    items = rows.join(companies.select("company_id", "name", "industry_id", "region_code"), "company_id")
    out = items.select(F.lit("item").alias("kind"), "company_id", "name",
                       F.lit(None).cast("string").alias("value"), "count")
    for kind, col in (("industry", "industry_id"), ("region", "region_code")):
        freq = items.groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).cast("bigint").alias("count"))
        top = _rank_top(freq, [F.col("count").desc(), F.col("value").asc_nulls_last()], k)
        out = out.unionByName(top.select(F.lit(kind).alias("kind"), F.lit(None).cast("string").alias("company_id"),
                                         F.lit(None).cast("string").alias("name"), "value", "count"))
    return out


def download_activity(saved: DataFrame) -> DataFrame:
    """Downloads per UTC date and per hour of day; a download counts once, at its earliest row.

    Dates without downloads are absent, hours without are 0.  Rows without a
    container or a time are left out.
    """
    first = saved.where((F.col("container_kind") == "download") & F.col("container_id").isNotNull()) \
                 .groupBy("container_id").agg(F.min("created_at").alias("_t")).where(F.col("_t").isNotNull())
    slots = first.groupBy(day_of("_t").alias("day"), hour_of("_t").alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    days = slots.groupBy("day").agg(F.sum("n").alias("downloads")).select(
        F.lit("day").alias("unit"), "day", F.lit(None).cast("int").alias("hour"), "downloads")
    hours = saved.sparkSession.range(24).select(F.col("id").cast("int").alias("hour")).join(
        slots.groupBy("hour").agg(F.sum("n").alias("downloads")), "hour", "left").select(
        F.lit("hour").alias("unit"), F.lit(None).cast("date").alias("day"), "hour",
        F.coalesce("downloads", F.lit(0)).alias("downloads"))
    return days.unionByName(hours)


def accounts_of(companies: DataFrame) -> DataFrame:
    return companies.where(F.col("account_id").isNotNull()).select("account_id").distinct()


def _member_accounts(memberships: DataFrame) -> DataFrame:
    return memberships.where(F.col("account_id").isNotNull()).select("membership_id", "account_id")


def activity_flags(companies: DataFrame, memberships: DataFrame, saved: DataFrame,
                   notes: DataFrame) -> DataFrame:
    """Per account, 0/1 flags: any list, any download, any note through its members
    (or a note on a company that holds the account)."""
    accounts = accounts_of(companies)
    mem = _member_accounts(memberships)
    kinds = (saved.where(F.col("membership_id").isNotNull()).select("membership_id", "container_kind").distinct()
             .join(mem, "membership_id").select("account_id", "container_kind").distinct())
    by_member = notes.select("membership_id").distinct().join(mem, "membership_id").select("account_id")
    by_company = (notes.where(F.col("company_id").isNotNull()).select("company_id").distinct()
                  .join(companies.where(F.col("account_id").isNotNull()).select("company_id", "account_id"),
                        "company_id").select("account_id"))
    wrote = by_member.unionByName(by_company).distinct().withColumn("wrote_note", F.lit(1))
    flags = kinds.groupBy("account_id").agg(
        F.max((F.col("container_kind") == "list").cast("int")).alias("made_list"),
        F.max((F.col("container_kind") == "download").cast("int")).alias("downloaded"))
    out = accounts.join(flags, "account_id", "left").join(wrote, "account_id", "left")
    return out.select("account_id", *[F.coalesce(c, F.lit(0)).cast("int").alias(c)
                                      for c in ("made_list", "downloaded", "wrote_note")])


def child_counts(companies: DataFrame, memberships: DataFrame, saved: DataFrame,
                 notes: DataFrame) -> DataFrame:
    """Per account: distinct members, lists, downloads, saved companies and notes; zeros kept."""
    accounts = accounts_of(companies)
    mem = _member_accounts(memberships)
    members = mem.groupBy("account_id").agg(F.count_distinct("membership_id").alias("members"))
    s = saved.where(F.col("membership_id").isNotNull()).join(mem, "membership_id")
    containers = (s.select("account_id", "container_kind", "container_id").distinct()
                  .groupBy("account_id").agg(F.count_if(F.col("container_kind") == "list").alias("lists"),
                                             F.count_if(F.col("container_kind") == "download").alias("downloads")))
    items = s.where(F.col("item_id").isNotNull()).groupBy("account_id").agg(
        F.count_distinct("item_id").alias("saved_companies"))
    n = notes.join(mem, "membership_id").groupBy("account_id").agg(F.count_distinct("id").alias("notes"))
    out = accounts
    for part in (members, containers, items, n):
        out = out.join(part, "account_id", "left")
    return out.select("account_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                      for c in ("members", "lists", "downloads", "saved_companies", "notes")])


def list_download_overlap(saved: DataFrame, n: int = 200) -> DataFrame:
    """Per member: companies listed, downloaded, both, and both / listed."""
    # Nearly every pair is new, so nothing is merged before the shuffle; ranges keep a member's pairs together and
    # split those of a very busy one.  Grouping holds a partition twice, hence twice the usual number of them.
    parts = 2 * int(saved.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = (saved.where(F.col("membership_id").isNotNull() & F.col("item_id").isNotNull())
             .select("membership_id", "item_id", "container_kind")
             .repartitionByRange(parts, "membership_id", "item_id"))
    per = pairs.groupBy("membership_id", "item_id").agg(
        F.max((F.col("container_kind") == "list").cast("int")).alias("l"),
        F.max((F.col("container_kind") == "download").cast("int")).alias("d"))
    m = per.groupBy("membership_id").agg(F.sum("l").cast("bigint").alias("listed"),
                                          F.sum("d").cast("bigint").alias("downloaded"),
                                          F.sum(F.col("l") * F.col("d")).cast("bigint").alias("both"))
    m = m.where((F.col("listed") > 0) | (F.col("downloaded") > 0)).withColumn(
        "ratio", F.when(F.col("listed") > 0, F.col("both") / F.col("listed")).otherwise(F.lit(0.0)))
    return m.orderBy(F.col("ratio").desc(), F.col("both").desc(), F.col("membership_id").asc()).limit(n) \
            .select("membership_id", "listed", "downloaded", "both", "ratio")


def monthly_saved_trend(saved: DataFrame) -> DataFrame:
    """Per month and kind: rows, distinct containers, members and companies."""
    return (saved.withColumn("month", month_of("created_at")).groupBy("month", "container_kind").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_distinct("container_id").cast("bigint").alias("containers"),
        F.count_distinct("membership_id").cast("bigint").alias("members"),
        F.count_distinct("item_id").cast("bigint").alias("companies")))


def staff_band(col: str = "employees") -> F.Column:
    c = F.col(col)
    expr = F.when(c.isNull() | (c <= 0), F.lit("unknown"))
    for hi, label in STAFF_BANDS:
        expr = expr.when(c <= hi, F.lit(label))
    return expr.otherwise(F.lit(STAFF_TOP))


def seats_band(col: str = "seats") -> F.Column:
    c = F.col(col)
    return (F.when(c.isNull() | (c <= 0), "unknown").when(c == 1, "1").when(c <= 5, "2-5")
            .when(c <= 10, "6-10").otherwise("11+"))


def region_group(col: str = "region_code") -> F.Column:
    code = F.expr(f"try_cast({col} AS INT)")
    expr = F.when(code.isNull(), F.lit("unknown"))
    for lo, hi, label in REGION_GROUPS:
        expr = expr.when((code >= lo) & (code <= hi), F.lit(label))
    return expr.otherwise(F.lit("other"))


def collapse_rare(df: DataFrame, col: str, k: int = 10, other: str = "other", out: str | None = None) -> DataFrame:
    """Keep the k most frequent non-null values (ties by value); others and NULL become ``other``."""
    top = (df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_c"))
           .orderBy(F.col("_c").desc(), F.col(col).asc()).limit(k).select(col, F.lit(True).alias("_keep")))
    j = df.join(F.broadcast(top), col, "left")
    return j.withColumn(out or col, F.when(F.col("_keep"), F.col(col).cast("string")).otherwise(F.lit(other))) \
            .drop("_keep")


def company_profile_bands(companies: DataFrame, k: int = 10) -> DataFrame:
    """Per company: staff band, region group and industry with rare values collapsed."""
    c = companies.select("company_id", "industry_id", staff_band().alias("staff_band"),
                         region_group().alias("region_group"))
    return collapse_rare(c, "industry_id", k, out="industry").select(
        "company_id", "staff_band", "region_group", "industry")
