"""Stored model responses: parsing into emotion labels, vocabulary coercion,
label mix and polarity.

Responses are parsed JSON-side with Spark's variant type, which keeps each
value's JSON type so an entry can be checked for a string label and an
integer strength without any Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Fixed label vocabulary, in matching order.
CANDIDATES = ["joy", "gratitude", "excitement", "anticipation", "affection", "nostalgia",
              "surprise", "sadness", "anxiety", "frustration"]
OTHER = "other"
POSITIVE = ["joy", "gratitude", "excitement", "anticipation", "affection"]
NEGATIVE = ["sadness", "anxiety", "frustration"]
MAX_ENTRIES = 3
# Archetype rules in order: (name, labels, top k).
ARCHETYPES = [("celebratory", ["joy", "excitement"], 2), ("devoted", ["affection", "gratitude"], 2),
              ("anxious", ["anxiety", "sadness", "frustration"], 3)]
DEFAULT_ARCHETYPE = "mixed"


def latest_responses(responses: DataFrame) -> DataFrame:
    """Per (source, post): the response with the latest ``scored_at`` (ties: greatest response)."""
    w = Window.partitionBy("source", "post_id").orderBy(F.col("scored_at").desc(),
                                                        F.col("response").desc_nulls_last())
    return responses.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


def _unfenced(col: str = "response") -> F.Column:
    x = F.regexp_replace(F.col(col), r"^\s*```(?:json)?", "")
    return F.regexp_replace(x, r"```\s*$", "")


def _braced(col: str = "response") -> F.Column:
    return F.regexp_extract(_unfenced(col), r"(?s)(\{.*\})", 1)


def with_parsed(df: DataFrame, col: str = "response") -> DataFrame:
    """Add ``_emotions`` (array of variants, NULL when the response does not
    parse to an object with an emotions array) and ``_kept`` (valid entries
    among the first three, with their 1-based position)."""
    v = F.expr("try_parse_json(nullif(_braced_text, ''))")
    x = df.withColumn("_braced_text", _braced(col)).withColumn("_v", v)
    x = x.withColumn("_emotions", F.expr("try_variant_get(_v, '$.emotions', 'array<variant>')"))
    entry = ("named_struct('entry', i + 1, "
             "'label', CASE WHEN schema_of_variant(variant_get(e, '$.emotion')) = 'STRING' "
             "THEN variant_get(e, '$.emotion', 'string') END, "
             "'strength', CASE WHEN schema_of_variant(variant_get(e, '$.strength')) = 'BIGINT' "
             "THEN try_variant_get(e, '$.strength', 'int') END, "
             "'evidence', try_variant_get(e, '$.evidence', 'string'))")
    kept = (f"filter(transform(slice(_emotions, 1, {MAX_ENTRIES}), (e, i) -> {entry}), "
            "k -> k.label IS NOT NULL AND k.strength BETWEEN 1 AND 5)")
    return x.withColumn("_kept", F.expr(kept)).drop("_braced_text", "_v")


def explode_labels(responses: DataFrame) -> DataFrame:
    """One row per kept entry of each post's latest response."""
    p = with_parsed(latest_responses(responses))
    return p.select("source", "post_id", F.inline("_kept")) \
        .select("source", "post_id", F.col("entry").cast("int"), "label", F.col("strength").cast("int"), "evidence")


def unparsable(responses: DataFrame) -> DataFrame:
    """Latest responses that do not parse to an emotions array, with their post ids."""
    p = with_parsed(latest_responses(responses))
    return p.where(F.col("_emotions").isNull()).select("source", "post_id", "scored_at", "response")


def parse_status(responses: DataFrame) -> DataFrame:
    """Per stored response: parse status, fence and wrapping flags, kept labels."""
    p = with_parsed(responses)
    un = _unfenced("response")
    outside = F.regexp_replace(un, r"(?s)\{.*\}", "")
    status = (F.when(F.col("response").isNull(), "null_response")
              .when(F.col("_emotions").isNotNull(), "parsed").otherwise("failed"))
    return p.select(
        "source", "post_id", "scored_at", status.alias("status"),
        F.coalesce(F.col("response").rlike(r"^\s*```"), F.lit(False)).alias("fenced"),
        F.coalesce(F.regexp_replace(outside, r"(?U)\s+", "") != "", F.lit(False)).alias("wrapped"),
        F.coalesce(F.size("_kept"), F.lit(0)).cast("int").alias("labels"))


def canonical_label(col: str = "label", candidates: list[str] = CANDIDATES) -> F.Column:
    """First candidate contained in the lower-cased label, else ``other``."""
    low = F.lower(F.col(col))
    expr = None
    for c in candidates:
        hit = F.coalesce(low.contains(c), F.lit(False))
        expr = F.when(hit, F.lit(c)) if expr is None else expr.when(hit, F.lit(c))
    return expr.otherwise(F.lit(OTHER))


def coerce_labels(labels: DataFrame) -> DataFrame:
    return labels.select("source", "post_id", "entry", "label", canonical_label().alias("canonical"))


def label_mix(coerced: DataFrame, vocabulary: list[str] = CANDIDATES + [OTHER]) -> DataFrame:
    """Count, share and rank of every vocabulary label per source, with labels per post."""
    counts = coerced.groupBy("source", F.col("canonical").alias("label")).agg(F.count(F.lit(1)).alias("count"))
    per_source = coerced.groupBy("source").agg(F.count(F.lit(1)).alias("_rows"),
                                               F.count_distinct("post_id").alias("_posts"))
    vocab = coerced.sparkSession.createDataFrame([(v,) for v in vocabulary], "label string")
    grid = per_source.crossJoin(F.broadcast(vocab))  # sources x vocabulary
    out = grid.join(counts, ["source", "label"], "left").withColumn("count", F.coalesce("count", F.lit(0)).cast("bigint"))
    w = Window.partitionBy("source").orderBy(F.col("count").desc(), F.col("label").asc())
    return out.select("source", "label", "count", (100.0 * F.col("count") / F.col("_rows")).alias("pct"),
                      F.row_number().over(w).cast("int").alias("rank"),
                      (F.col("_rows") / F.col("_posts")).alias("labels_per_post"))


def source_archetype(mix: DataFrame, rules=ARCHETYPES, default: str = DEFAULT_ARCHETYPE) -> DataFrame:
    aggs, expr = [], None
    for name, labels, k in rules:
        hit = F.max((F.col("label").isin(labels) & (F.col("rank") <= k)).cast("int")) == 1
        expr = F.when(hit, F.lit(name)) if expr is None else expr.when(hit, F.lit(name))
    return mix.groupBy("source").agg(expr.otherwise(F.lit(default)).alias("archetype"))


def post_polarity(labels: DataFrame, positive: list[str] = POSITIVE) -> DataFrame:
    """Per post id (all sources together): positive when the strongest label
    (ties: smaller label) is a positive one."""
    top = labels.groupBy("post_id").agg(
        F.min_by("label", F.struct(-F.col("strength"), F.col("label"))).alias("_top"))
    return top.select("post_id", F.col("_top").isin(positive).alias("positive"))
