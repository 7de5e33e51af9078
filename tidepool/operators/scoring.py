"""Jobs around caller-supplied functions: batch scoring of texts, incremental
labelling against stored labels, and enrichment of distinct keys.

The functions run inside ``mapInPandas`` on executors, a batch of rows at a
time.  A task retry may call them again, so results should be written to
storage before they are reused.  The default scorer and resolver are
deterministic stand-ins for tests; they do not reproduce a model's judgement.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.functions.shipping import ship_by_value

ship_by_value(__name__)

POSITIVE_WORDS = ["ありがとう", "最高", "楽しみ", "大好き", "うれしい", "感動", "happy", "great", "amazing", "love"]
NEGATIVE_WORDS = ["残念", "寂しい", "心配", "落選", "worried", "sad", "miss"]
MALICE_WORDS = ["最悪", "嫌い", "hate", "worst"]
FAILED = (None, 2, "neutral")


def keyword_scorer(texts: list[str]) -> list[tuple[int, int]]:
    """(malice 0-5, positivity 0-5) per text from word counts."""
    out = []
    for t in texts:
        low = (t or "").lower()
        pos = sum(low.count(w) for w in POSITIVE_WORDS)
        neg = sum(low.count(w) for w in NEGATIVE_WORDS)
        mal = sum(low.count(w) for w in MALICE_WORDS)
        out.append((min(5, mal), max(0, min(5, 3 + pos - neg))))
    return out


def sentiment_of(positivity: int | None) -> str:
    if positivity is None:
        return "neutral"
    return "positive" if positivity >= 5 else "neutral" if positivity >= 3 else "negative"


def _scored(scorer: Callable[[list[str]], list[tuple[int, int]]], texts: list[str]) -> list[tuple]:
    """(malice, positivity, sentiment, status) per text; when a call fails its texts are tried one by one."""
    try:
        found = list(scorer(texts))
    except Exception:  # the scorer is the caller's; a failure is recorded per text below
        found = []
    if len(found) == len(texts):
        return [(malice, positivity, sentiment_of(positivity), "ok") for malice, positivity in found]
    if len(texts) == 1:
        return [(*FAILED, "failed")]
    return [row for text in texts for row in _scored(scorer, [text])]


def batch_label(df: DataFrame, scorer: Callable[[list[str]], list[tuple[int, int]]] = keyword_scorer,
                batch: int = 10, key: str = "post_id", text: str = "content") -> DataFrame:
    """Score whole texts in batches of ``batch``.

    A text whose own call fails is stored as (malice NULL, positivity 2,
    neutral) with status 'failed'; the status column tells it apart from a real
    positivity of 2.
    """
    keep = [c for c in df.columns if c not in (text,)]
    x = df.select(*keep, F.col(text).alias("_text"))

    def run(batches):
        for pdf in batches:
            texts = pdf["_text"].tolist()
            rows = [r for start in range(0, len(texts), batch) for r in _scored(scorer, texts[start:start + batch])]
            out = pdf.drop(columns=["_text"]).copy()
            out["malice"] = pd.array([r[0] for r in rows], dtype="Int32")
            out["positivity"] = pd.array([r[1] for r in rows], dtype="Int32")
            out["sentiment"] = [r[2] for r in rows]
            out["status"] = [r[3] for r in rows]
            yield out

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in x.schema.fields if f.name != "_text")
    return x.mapInPandas(run, schema + ", malice int, positivity int, sentiment string, status string")


def label_incrementally(df: DataFrame, cache: DataFrame, scorer=keyword_scorer, key: str = "post_id",
                        text: str = "content") -> DataFrame:
    """Stored labels for known ids, and scores for ids not yet labelled; one row per id."""
    cache = cache.groupBy(key).agg(F.min(F.struct("source", "sentiment")).alias("_s")).select(key, "_s.*")
    fresh = df.join(cache.select(key).distinct(), key, "left_anti")
    scored = batch_label(fresh.select(key, "source", text), scorer, key=key, text=text) \
        .select(key, "source", "sentiment", F.lit("scored").alias("origin"), "status")
    stored = cache.select(key, "source", "sentiment", F.lit("stored").alias("origin"), F.lit("ok").alias("status"))
    return stored.unionByName(scored)


def profile_stub(key: str) -> dict | None:
    """Deterministic stand-in for an external profile lookup."""
    if not key:
        return None
    return {"digits": sum(ch.isdigit() for ch in key), "numeric": key.isdigit()}


def enrich_distinct_keys(df: DataFrame, key: str, resolver: Callable[[str], dict | None] = profile_stub,
                         fields: dict[str, str] | None = None) -> DataFrame:
    """Resolve each distinct non-null key once and join the attributes back.

    A failed lookup gives NULL attributes; a field missing from a good
    response gives 0 (numbers) or false (flags)."""
    fields = fields or {"digits": "int", "numeric": "boolean"}
    keys = df.where(F.col(key).isNotNull()).select(F.col(key).alias("_key")).distinct()
    defaults = {"int": 0, "bigint": 0, "double": 0.0, "boolean": False, "string": ""}

    def run(batches):
        for pdf in batches:
            cols = {n: [] for n in fields}
            found = []
            for k in pdf["_key"]:
                try:
                    r = resolver(k)
                except Exception:  # a failed lookup leaves the attributes NULL
                    r = None
                found.append(r is not None)
                for n, t in fields.items():
                    cols[n].append(None if r is None else r.get(n, defaults[t]))
            out = pd.DataFrame({"_key": pdf["_key"], "resolved": found})
            for n, t in fields.items():
                out[n] = pd.array(cols[n], dtype={"int": "Int32", "bigint": "Int64", "boolean": "boolean",
                                                  "double": "Float64", "string": "string"}[t])
            yield out

    schema = "_key string, resolved boolean, " + ", ".join(f"{n} {t}" for n, t in fields.items())
    attrs = keys.mapInPandas(run, schema)
    return df.join(attrs, df[key] == attrs["_key"], "left").drop("_key")
