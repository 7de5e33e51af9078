"""Data-quality jobs over the input tables of a folder."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import quality as Q
from tidepool.operators.usage import flat_events
from tidepool.sources.storage import new_work_dir, write_delimited, write_parquet
from tidepool.sources.tables import INPUT_TABLES, read_table, table_path

PROFILED_TABLES = ["post_snapshots", "web_events", "companies"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def table_inventory(spark: SparkSession, root: str, tables: list[str] = INPUT_TABLES) -> DataFrame:
    """Rows and stored bytes of every table, from the files' own metadata, largest first."""
    parts = []
    for name in tables:
        df = spark.read.parquet(table_path(root, name))
        per_file = df.select("_metadata.file_path", "_metadata.file_size").groupBy("file_path", "file_size") \
                     .agg(F.count(F.lit(1)).alias("_rows"))
        parts.append(per_file.agg(F.sum("_rows").alias("rows"), F.sum("file_size").alias("bytes"))
                     .select(F.lit(name).alias("table_name"), F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                             F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes")))
    return _union(parts).withColumn("mib", F.col("bytes") / 1048576.0).orderBy(F.col("bytes").desc(), "table_name")


def table_quality(spark: SparkSession, root: str, tables: list[str] = INPUT_TABLES) -> DataFrame:
    return _union([Q.table_quality(t, read_table(spark, root, t)) for t in tables])


def column_profile(spark: SparkSession, root: str, tables: list[str] = PROFILED_TABLES) -> DataFrame:
    return _union([Q.column_profile(t, read_table(spark, root, t)) for t in tables])


def foreign_key_audit(spark: SparkSession, root: str, relations=Q.DECLARED_RELATIONS) -> DataFrame:
    return _union([Q.relation_audit(r, read_table(spark, root, r.child), read_table(spark, root, r.parent))
                   for r in relations])


def key_hygiene(spark: SparkSession, root: str, relations=Q.DECLARED_RELATIONS) -> DataFrame:
    return _union([Q.key_hygiene(r, read_table(spark, root, r.child)) for r in relations])


def cross_source_key_match(spark: SparkSession, root: str) -> DataFrame:
    companies = read_table(spark, root, "companies").select(F.col("corporate_no").alias("k"))
    intent = read_table(spark, root, "intent_scores").select(F.col("corporate_no").cast("string").alias("k"))
    views = read_table(spark, root, "category_views").select(F.col("corporate_no").alias("k"))
    return Q.cross_source_match("intent_scores~companies", intent, companies).unionByName(
        Q.cross_source_match("category_views~companies", views, companies))


def audit_report(spark: SparkSession, root: str, relations=Q.DECLARED_RELATIONS, out: str | None = None) -> DataFrame:
    """Audit and hygiene counts with issue codes per relation, also written as CSV.

    A relation whose tables cannot be read becomes an error row."""
    readable, errors = [], []
    for r in relations:
        try:
            child, parent = read_table(spark, root, r.child), read_table(spark, root, r.parent)
            child.select(F.col(r.child_key)).schema
            parent.select(F.col(r.parent_key)).schema
            readable.append((r, child, parent))
        except Exception:  # missing table or key column: reported, not raised
            errors.append(r.relation_id)
    audits = _union([Q.relation_audit(r, c, p) for r, c, p in readable])
    hygiene = _union([Q.key_hygiene(r, c) for r, c, _ in readable])
    report = Q.audit_report(spark, audits, hygiene, errors)
    out = out or new_work_dir(spark, "audit_report")
    write_delimited(report.coalesce(1), out)
    return report


def orphan_key_repair(spark: SparkSession, root: str, relations=Q.DECLARED_RELATIONS, out: str | None = None) -> DataFrame:
    """Map from orphan keys to the parent keys they were meant to name, written to ``out``.

    Besides the declared relations it covers the account ids of web events.
    """
    found = [Q.repaired_keys(r, read_table(spark, root, r.child), read_table(spark, root, r.parent)) for r in relations]
    web = Q.Relation("r9", "web_events", "org_id", "companies", "account_id")
    found.append(Q.repaired_keys(web, flat_events(read_table(spark, root, "web_events")), read_table(spark, root, "companies")))
    out = out or new_work_dir(spark, "key_map")
    write_parquet(_union(found), out)
    return spark.read.parquet(out)


# Reference SQL (DuckDB dialect) stating what the relation audit returns.
FOREIGN_KEY_AUDIT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{r.relation_id}' AS relation_id,
       (SELECT count(*) FROM {r.parent}) AS parent_rows,
       (SELECT count(*) FROM {r.child}) AS child_rows,
       (SELECT count(*) FROM {r.child} c JOIN {r.parent} p
          ON CAST(c.{r.child_key} AS VARCHAR) = CAST(p.{r.parent_key.replace('user.', '"user".')} AS VARCHAR)) AS joined,
       (SELECT count(*) FROM {r.child} c WHERE c.{r.child_key} IS NOT NULL AND NOT EXISTS (
          SELECT 1 FROM {r.parent} p
          WHERE CAST(p.{r.parent_key.replace('user.', '"user".')} AS VARCHAR) = CAST(c.{r.child_key} AS VARCHAR))) AS orphans,
       (SELECT count(*) FROM {r.child} c WHERE c.{r.child_key} IS NULL) AS null_keys"""
    for r in Q.DECLARED_RELATIONS)
