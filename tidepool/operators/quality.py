"""Data-quality audits: table and column profiles, declared-relation checks,
key hygiene and cross-source key matching.

Each check is one aggregate per table side (counts per key, then sums), so
no audit materialises the child-parent product of a many-to-many relation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType


@dataclass(frozen=True)
class Relation:
    """A declared relation: child.key -> parent.key (keys may be dotted struct paths)."""
    relation_id: str
    child: str
    child_key: str
    parent: str
    parent_key: str


DECLARED_RELATIONS = [
    Relation("r1", "memberships", "account_id", "companies", "account_id"),
    Relation("r2", "saved_items", "membership_id", "memberships", "membership_id"),
    Relation("r3", "saved_items", "item_id", "companies", "company_id"),
    Relation("r4", "account_notes", "company_id", "companies", "company_id"),
    Relation("r5", "account_notes", "membership_id", "memberships", "membership_id"),
    Relation("r6", "registered_users", "social_user_id", "post_snapshots", "user.id"),
    Relation("r7", "contract_status", "corporate_no", "companies", "corporate_no"),
    Relation("r8", "category_views", "corporate_no", "companies", "corporate_no"),
]
ISSUE_ORDER = ["orphans", "null_keys", "padded", "lowercase", "non_ascii", "control"]


# JSON that tells NULL fields from absent ones and keeps microseconds.
WHOLE_VALUES = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
                "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def digest(text: F.Column) -> F.Column:
    """128 bits that stand for a text; NULL stays NULL."""
    return F.unhex(F.md5(text))


def table_quality(name: str, df: DataFrame) -> DataFrame:
    """Rows, top-level columns, repeated rows beyond the first and NULL-cell percentage.

    Rows are compared by a 128-bit digest of their whole content, so wide rows need not be shuffled.
    """
    cols = df.columns
    nulls = sum(F.col(c).isNull().cast("bigint") for c in cols)
    per_row = df.groupBy(digest(F.to_json(F.struct(*cols), WHOLE_VALUES))).agg(F.count(F.lit(1)).alias("_k"), F.first(nulls).alias("_nulls"))
    s = per_row.agg(F.sum("_k").alias("rows"), F.count(F.lit(1)).alias("_distinct"),
                    F.sum(F.col("_k") * F.col("_nulls")).alias("_null_cells"))
    return s.select(F.lit(name).alias("table_name"), F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                    F.lit(len(cols)).cast("int").alias("columns"),
                    F.coalesce(F.col("rows") - F.col("_distinct"), F.lit(0)).cast("bigint").alias("duplicate_rows"),
                    F.when(F.col("rows") > 0, 100.0 * F.col("_null_cells") / (F.col("rows") * len(cols))).alias("null_pct"))


def leaf_paths(schema: StructType, prefix: str = "") -> list[tuple[str, str]]:
    """Every column and struct field by dotted path with its SQL type; arrays are not descended."""
    out = []
    for f in schema.fields:
        path = f"{prefix}{f.name}"
        out.append((path, f.dataType.simpleString()))
        if isinstance(f.dataType, StructType):
            out.extend(leaf_paths(f.dataType, f"{path}."))
    return out


def column_profile(name: str, df: DataFrame) -> DataFrame:
    """Per path: type, non-null and NULL counts, NULL percentage and distinct non-null values."""
    paths = leaf_paths(df.schema)
    def as_text(p, t):
        c = F.col(p)
        return digest(F.to_json(c, WHOLE_VALUES) if t.startswith(("array", "struct", "map")) else c.cast("string"))
    long = df.select(F.explode(F.array(*[F.struct(F.lit(p).alias("path"), as_text(p, t).alias("v"))
                                         for p, t in paths])).alias("x")).select("x.path", "x.v")
    counts = long.groupBy("path", "v").agg(F.count(F.lit(1)).alias("_k"))
    g = counts.groupBy("path").agg(F.sum("_k").alias("_rows"),
                                   F.sum(F.when(F.col("v").isNotNull(), F.col("_k"))).alias("non_null"),
                                   F.count("v").alias("distinct"))
    types = df.sparkSession.createDataFrame([(p, t, i) for i, (p, t) in enumerate(paths)],
                                            "path string, type string, _o int")
    j = types.join(g, "path", "left").orderBy("_o")
    nn = F.coalesce("non_null", F.lit(0))
    rows = F.coalesce("_rows", F.lit(0))
    return j.select(F.lit(name).alias("table_name"), "path", "type", nn.cast("bigint").alias("non_null"),
                    (rows - nn).cast("bigint").alias("nulls"),
                    F.when(rows > 0, 100.0 * (rows - nn) / rows).alias("null_pct"),
                    F.coalesce("distinct", F.lit(0)).cast("bigint").alias("distinct"))


def _key(df: DataFrame, path: str) -> DataFrame:
    return df.select(F.col(path).cast("string").alias("k"))


def relation_audit(rel: Relation, child: DataFrame, parent: DataFrame) -> DataFrame:
    """Parent and child rows, joined pairs, orphans and NULL keys of one relation."""
    c = _key(child, rel.child_key).groupBy("k").agg(F.count(F.lit(1)).alias("c"))
    p = _key(parent, rel.parent_key).where(F.col("k").isNotNull()).groupBy("k").agg(F.count(F.lit(1)).alias("p"))
    prow = parent.agg(F.count(F.lit(1)).alias("parent_rows"))
    j = c.join(p, "k", "left")
    s = j.agg(F.sum("c").alias("child_rows"),
              F.sum(F.when(F.col("k").isNotNull(), F.col("c") * F.coalesce("p", F.lit(0)))).alias("joined"),
              F.sum(F.when(F.col("k").isNotNull() & F.col("p").isNull(), F.col("c"))).alias("orphans"),
              F.sum(F.when(F.col("k").isNull(), F.col("c"))).alias("null_keys"))
    out = s.crossJoin(prow)  # one row each
    return out.select(F.lit(rel.relation_id).alias("relation_id"),
                      *[F.coalesce(x, F.lit(0)).cast("bigint").alias(x)
                        for x in ("parent_rows", "child_rows", "joined", "orphans", "null_keys")])


def key_hygiene(rel: Relation, child: DataFrame) -> DataFrame:
    k = _key(child, rel.child_key).where(F.col("k").isNotNull())
    padded = F.col("k") != F.regexp_replace("k", "^[ \\t\\n\\u3000]+|[ \\t\\n\\u3000]+$", "")
    lower = F.col("k").rlike(r"\p{Ll}")
    non_ascii = F.col("k").rlike(r"[^\x00-\x7F]")
    control = F.col("k").rlike(r"[\x00-\x1F]")
    s = k.agg(F.count(F.lit(1)).alias("keys"), F.count_if(padded).alias("padded"), F.count_if(lower).alias("lowercase"),
              F.count_if(non_ascii).alias("non_ascii"), F.count_if(control).alias("control"),
              F.count_if(padded | lower | non_ascii | control).alias("any_issue"))
    return s.select(F.lit(rel.relation_id).alias("relation_id"),
                    *[F.col(c).cast("bigint") for c in ("keys", "padded", "lowercase", "non_ascii", "control", "any_issue")])


def cross_source_match(pair: str, a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of each side whose key text is among the other side's keys.

    Rows are counted per key first, so one join of distinct keys answers both directions.
    """
    per_key = lambda side, name: side.where("k IS NOT NULL").groupBy("k").agg(F.count(F.lit(1)).alias(name))
    both = per_key(a, "a").join(per_key(b, "b"), "k", "full").agg(
        *[F.coalesce(F.sum(x), F.lit(0)).alias(x) for x in ("a", "b")],
        *[F.coalesce(F.sum(F.when(F.col(y).isNotNull(), F.col(x))), F.lit(0)).alias(f"{x}_in_{y}")
          for x, y in (("a", "b"), ("b", "a"))])
    rows = F.array(*[F.struct(F.lit(way).alias("direction"), F.col(way[0]).alias("rows"), F.col(way).alias("matched"))
                     for way in ("a_in_b", "b_in_a")])
    return both.select(F.explode(rows).alias("r")).select(
        F.lit(pair).alias("pair"), "r.*", F.try_divide(100.0 * F.col("r.matched"), F.col("r.rows")).alias("pct"))


def audit_report(spark: SparkSession, audits: DataFrame, hygiene: DataFrame, errors: list[str] = ()) -> DataFrame:
    """One row per relation: counts, ordered issue codes and an ok flag; unreadable relations as errors."""
    j = audits.join(hygiene, "relation_id", "left")
    codes = [F.when(F.col(c) > 0, F.lit(c)) for c in ISSUE_ORDER]
    empty = F.when((F.col("joined") == 0) & (F.col("child_rows") > 0), F.lit("empty_join"))
    issues = F.concat_ws(",", empty, *codes)
    ok = j.select("relation_id", F.lit("ok").alias("status"), "child_rows", "joined", "orphans", "null_keys",
                  issues.alias("issues"))
    if errors:
        err = spark.createDataFrame([(r,) for r in errors], "relation_id string").select(
            "relation_id", F.lit("error").alias("status"), *[F.lit(None).cast("bigint").alias(c)
                                                              for c in ("child_rows", "joined", "orphans", "null_keys")],
            F.lit(None).cast("string").alias("issues"))
        ok = ok.unionByName(err)
    return ok.withColumn("ok", F.coalesce(F.col("issues") == "", F.lit(False)))


def repaired_keys(rel: Relation, child: DataFrame, parent: DataFrame) -> DataFrame:
    """Per distinct orphan key of a relation, the parent key that agrees with it but for edge blanks and letter case."""
    plain = F.upper(F.regexp_replace("k", "^[ \\t\\n\\u3000]+|[ \\t\\n\\u3000]+$", ""))
    parents = _key(parent, rel.parent_key).where("k IS NOT NULL").distinct()
    orphans = _key(child, rel.child_key).where("k IS NOT NULL").groupBy("k").agg(
        F.count(F.lit(1)).alias("child_rows")).join(parents, "k", "left_anti")
    known = parents.withColumn("_plain", plain).where("_plain <> ''").groupBy("_plain").agg(
        F.count(F.lit(1)).alias("_many"), F.min("k").alias("_first"))
    many = F.coalesce("_many", F.lit(0))
    status = F.when(many == 1, "repaired").when(many > 1, "ambiguous").otherwise("unresolved")
    return orphans.withColumn("_plain", plain).join(known, "_plain", "left").select(
        F.lit(rel.relation_id).alias("relation_id"), F.col("k").alias("raw_key"), "child_rows", many.alias("candidates"),
        status.alias("status"), F.when(many == 1, F.col("_first")).alias("parent_key"))
