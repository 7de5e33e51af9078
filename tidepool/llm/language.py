"""Language identification with averaged hashed subword embeddings.

A text's subwords are the byte n-grams of its lower-cased form.  Each hashes to
a row of an embedding table; the mean of the rows goes through a linear softmax.
Table and softmax are trained together by stochastic gradient descent in numpy
on a bounded sample.  A second part of the sample calibrates the model: a
temperature makes the score match the share of right answers, and texts whose
score stays below the level that nearly all right answers reach are rejected.

As the model is linear in the mean, prediction needs only each subword's scores
per language, which are looked up for whole blocks of text at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.shipping import ship_by_value
from tidepool.llm.common import in_small_batches, schema_with, slices, texts_as_bytes
from tidepool.sources.tables import read_table

ship_by_value(__name__)

UNDETERMINED = "und"
LENGTHS = (2, 3, 4)
BUCKETS = 1 << 16


def subwords(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per n-gram length: hashed n-grams of all texts, and where each text's begin.

    Texts are separated by a space on each side, so no n-gram holds letters of two.
    """
    joined = b"".join(b" " + t.lower() + b"   " for t in texts)
    starts = np.concatenate([[0], np.cumsum([len(t) + 4 for t in texts])[:-1]]).astype(np.int64)
    raw = np.frombuffer(joined + b"    ", np.uint8).astype(np.uint32)
    n = len(joined)
    key = raw[:n].copy()
    for length in range(2, max(LENGTHS) + 1):
        key = key * np.uint32(0x01000193) + raw[length - 1:n + length - 1]
        if length in LENGTHS:
            mixed = (key ^ np.uint32(length)) * np.uint32(0x9E3779B1)
            yield mixed >> np.uint32(32 - 16), starts


@dataclass
class LanguageModel:
    """Scores per subword and language, a temperature and the level below which texts are rejected."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    least_score: float = 0.0

    def logits(self, texts: list[bytes]) -> np.ndarray:
        total = np.zeros((len(texts), len(self.languages)))
        for keys, starts in subwords(texts):
            for k in range(len(self.languages)):
                total[:, k] += np.add.reduceat(self.table[k][keys], starts, dtype=np.float64)
        sizes = np.array([len(t) + 4 for t in texts])[:, None] * len(LENGTHS)
        return total / sizes + self.bias

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        return softmax(self.logits(texts) / self.temperature)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(texts: list[bytes], languages: list[str], dimensions: int = 16, epochs: int = 8, rate: float = 2.0,
          seed: int = 0) -> LanguageModel:
    """Fit on all but each fifth text and calibrate on those.  One language gives a constant model."""
    names = sorted(set(languages))
    if not names:
        raise ValueError("no labelled text to learn from")
    random = np.random.default_rng(seed)
    labels = np.searchsorted(names, languages)
    rows = []
    for t in texts:
        keys = np.concatenate([k for k, _ in subwords([t])])
        found, counts = np.unique(keys, return_counts=True)
        rows.append((found, (counts / counts.sum()).astype(np.float32)))
    check = np.arange(len(texts)) % 5 == 4
    fit = np.flatnonzero(~check)
    embedding = (random.random((BUCKETS, dimensions), np.float32) - 0.5) / dimensions
    weights, bias = np.zeros((dimensions, len(names)), np.float32), np.zeros(len(names), np.float32)
    for epoch in range(epochs):
        step = np.float32(rate * (1 - epoch / epochs))
        for i in random.permutation(fit):
            keys, share = rows[i]
            mean = share @ embedding[keys]
            error = softmax((mean @ weights + bias)[None])[0]
            error[labels[i]] -= 1
            back = weights @ error
            weights -= step * np.outer(mean, error)
            bias -= step * 0.01 * error
            # The mean spreads the gradient thinly over many rows, so rows take longer steps.
            embedding[keys] -= step * 10 * share[:, None] * back
    model = LanguageModel(names, np.ascontiguousarray((embedding @ weights).T), bias.astype(np.float64))
    if check.any() and len(names) > 1:
        logits, truth = model.logits([texts[i] for i in np.flatnonzero(check)]), labels[check]
        loss = lambda t: -np.log(softmax(logits / t)[np.arange(len(truth)), truth] + 1e-12).mean()
        model.temperature = float(min(np.geomspace(0.05, 5, 60), key=loss))
        p = softmax(logits / model.temperature)
        right = p.max(axis=1)[p.argmax(axis=1) == truth]
        # Half of what the weakest right answers reach, and more than a blind guess.
        model.least_score = float(max(0.5 * np.quantile(right, 0.001), 1.05 / len(names))) if len(right) else 0.0
    return model


def fit_languages(labelled: DataFrame, sample_rows: int = 1500) -> LanguageModel | None:
    """Train on at most ``sample_rows`` rows of (doc_id, text, lang), drawn by a hash of doc_id.

    Rows without text or lang are skipped; if none is left, there is no model.
    """
    rows = labelled.where("lang IS NOT NULL AND text != ''").withColumn("_draw", F.xxhash64("doc_id"))
    # The border is found on the hashes alone, so that only the sample's texts travel.
    border = rows.select("_draw").orderBy("_draw").limit(sample_rows).agg(F.max("_draw")).first()[0]
    sample = rows.where(F.col("_draw") <= F.lit(border)).select("_draw", "text", "lang").limit(2 * sample_rows).collect()
    if not sample:
        return None
    sample = sorted(sample)[:sample_rows]
    return train([r["text"].encode() for r in sample], [r["lang"] for r in sample])


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add lang_pred, lang_score (0 to 1) and lang_accepted to ``docs``; columns of those names are replaced.

    A NULL text or one without a letter gets ``und``, score 0, and is not
    accepted.  Only the text is looked at, and all of it.  Without a model every
    text gets ``und`` and score 0, and all are accepted, since nothing speaks
    against them.
    """
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "lang_score": F.lit(0.0), "lang_accepted": F.lit(True)})
    shared = docs.sparkSession.sparkContext.broadcast(model)
    added = ["lang_pred", "lang_score", "lang_accepted"]
    kept = in_small_batches(docs).drop(*added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in slices(batches, size=1 << 20):
            lettered = [any(map(str.isalpha, t or "")) for t in batch.column("text").to_pylist()]
            p = m.probabilities(texts_as_bytes(batch))
            best, score = p.argmax(axis=1), p.max(axis=1)
            yield pa.RecordBatch.from_arrays([
                *batch.columns,
                pa.array([m.languages[b] if ok else UNDETERMINED for b, ok in zip(best, lettered)], pa.string()),
                pa.array(np.where(lettered, score, 0.0)),
                pa.array(np.where(lettered, score >= m.least_score, False)),
            ], [*batch.schema.names, *added])

    return kept.mapInArrow(run, schema_with(kept, lang_pred="string", lang_score="double", lang_accepted="boolean"))


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a quarter of them, marked held_out, is never learnt from."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    model = fit_languages(docs.where(~_held_out()))
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", _held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"),
        F.col("lang_accepted").alias("accepted"))
