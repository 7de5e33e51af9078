"""Text scoring with a deleted-interpolation bigram model.

The probability of a word after another mixes three estimates: how often it
followed that word, how often it occurs at all, and an equal share for every
word.  Mixture weights depend on how often the preceding word was seen.  They
are learned by expectation-maximisation on held-out counts: for a tenth of the
training documents, each document's own counts are deleted from the totals
before it is looked at.

Counts cover every training document and are never gathered in one place.
Documents are cut into blocks.  A block asks for the totals of its distinct
words and word pairs, dealt by hash range; one task per range adds up what all
blocks counted and answers each of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.shipping import ship_by_value
from tidepool.llm.common import in_small_batches, settle, slices, texts_as_bytes
from tidepool.llm.words import from_planes, mixed, planes, word_hashes
from tidepool.sources.tables import read_table

ship_by_value(__name__)

# Documents whose counts one task adds up, on average.
GROUP_DOCS = 4000
END, START = np.uint64(0x5DEECE66D1234567), np.uint64(0x2545F4914F6CDD1D)
PAIR = np.uint64(0x9E3779B97F4A7C15)
# Low bytes of a hash that are sent.  A range holds a few million keys at any size of the corpus, which 48 bits
# tell apart.
KEY_BYTES = 6
# Steps per factor of e in which estimates are grouped for learning the weights.
GRAIN = 8
NEVER = -10_000
BLOCK = "block long, tune boolean, doc_ids binary, named binary, train binary, sizes binary, words binary, tokens binary"


def _blocks(docs: DataFrame) -> DataFrame:
    """Documents (doc_id, text, train, tune) as blocks of word numbers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import uuid
        for batch in slices(batches, size=4 << 20):
            texts = texts_as_bytes(batch)
            train, tune = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("train", "tune"))
            named = batch.column("doc_id").is_valid().to_numpy(zero_copy_only=False)
            ids = batch.column("doc_id").fill_null(0).to_numpy()
            for kind in (False, True):
                rows = np.flatnonzero(tune == kind)
                if not len(rows):
                    continue
                hashed = [np.append(word_hashes(texts[i]), END) for i in rows]
                words, tokens = np.unique(np.concatenate(hashed), return_inverse=True)
                yield pa.RecordBatch.from_pylist([{
                    "block": uuid.uuid4().int >> 66, "tune": kind, "doc_ids": ids[rows].astype("<i8").tobytes(),
                    "named": named[rows].tobytes(),
                    "train": train[rows].astype(np.uint8).tobytes(),
                    "sizes": np.array([len(h) for h in hashed], "<i8").tobytes(), "words": planes(words),
                    "tokens": planes(tokens.astype("<u4"))}], schema)

    schema = pa.schema([("block", pa.int64()), ("tune", pa.bool_()),
                        *((c, pa.binary()) for c in ("doc_ids", "named", "train", "sizes", "words", "tokens"))])
    return settle(docs.mapInArrow(run, BLOCK), "text_blocks")


class Block:
    """The documents of one block and its distinct words and word pairs."""

    def __init__(self, row: dict):
        self.doc_ids = pa.array(np.frombuffer(row["doc_ids"], "<i8"), mask=~np.frombuffer(row["named"], bool))
        self.train = np.frombuffer(row["train"], np.uint8).astype(bool)
        self.sizes = np.frombuffer(row["sizes"], "<i8")
        self.words = from_planes(row["words"], "<u8")
        self.tokens = from_planes(row["tokens"], "<u4").astype(np.int64)
        self.doc = np.repeat(np.arange(len(self.sizes)), self.sizes)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.before = np.concatenate([[0], self.tokens[:-1]])
        hashes = self.words[self.before]
        hashes[self.starts] = START
        self.pairs, self.pair = np.unique(mixed(mixed(hashes) * PAIR + self.words[self.tokens]), return_inverse=True)

    def counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Occurrences of each word and pair in the training documents."""
        counted = self.train[self.doc]
        return (np.bincount(self.tokens[counted], minlength=len(self.words)),
                np.bincount(self.pair[counted], minlength=len(self.pairs)))


def _ranges(keys: np.ndarray, groups: int) -> np.ndarray:
    """Borders of ``groups`` equal hash ranges in ascending ``keys``."""
    return np.searchsorted(((keys >> np.uint64(32)) * np.uint64(groups)) >> np.uint64(32), np.arange(groups + 1))


def _totals(blocks: DataFrame, groups: int) -> DataFrame:
    """Answers (block, part, totals) to each block, in order of its keys.

    Parts below ``groups`` hold words, those from there on word pairs.  Rows
    with block -1 have the number of distinct words and of tokens instead.
    """
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row)
                rows = []
                for first, keys, counts in zip((0, groups), (block.words, block.pairs), block.counts()):
                    edges = _ranges(keys, groups)
                    rows += [{"block": row["block"], "part": first + g, "keys": planes(keys[a:b])[:KEY_BYTES * (b - a)],
                              "counts": counts[a:b].astype("<u4").tobytes()}
                             for g, (a, b) in enumerate(zip(edges[:-1], edges[1:])) if a < b]
                yield pa.RecordBatch.from_pylist(rows, pa.schema([
                    ("block", pa.int64()), ("part", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())]))

    def answer(key: tuple, table: pa.Table) -> pa.Table:
        part = key[0].as_py()
        sent = table["keys"].to_pylist()
        lengths = [len(k) // KEY_BYTES for k in sent]
        keys = np.concatenate([from_planes(k + bytes((8 - KEY_BYTES) * n), "<u8") for k, n in zip(sent, lengths)])
        counts = np.frombuffer(b"".join(table["counts"].to_pylist()), "<u4")
        found, place = np.unique(keys, return_inverse=True)
        total = np.bincount(place, weights=counts, minlength=len(found)).astype(np.int64)
        rows = [{"block": b, "part": part, "totals": planes(t.astype("<u4" if t.max(initial=0) < 2 ** 32 else "<u8"))}
                for b, t in zip(table["block"].to_pylist(), np.split(total[place], np.cumsum(lengths)[:-1]))]
        if part < groups:
            rows.append({"block": -1, "part": part, "words": int((total > 0).sum()), "tokens": int(total.sum())})
        return pa.Table.from_pylist(rows, pa.schema([("block", pa.int64()), ("part", pa.int32()), ("totals", pa.binary()),
                                                     ("words", pa.int64()), ("tokens", pa.int64())]))

    asked = blocks.mapInArrow(ask, "block long, part int, keys binary, counts binary")
    return settle(asked.groupBy("part").applyInArrow(
        answer, "block long, part int, totals binary, words long, tokens long"), "word_totals")


def _join_totals(block: Block, answers: list[dict], groups: int) -> tuple[np.ndarray, np.ndarray]:
    """Totals of the block's words and pairs."""
    held = {a["part"]: a["totals"] for a in answers}
    out = []
    for first, keys in ((0, block.words), (groups, block.pairs)):
        edges = _ranges(keys, groups)
        parts = [from_planes(held[first + g], "<u4" if len(held[first + g]) == 4 * (b - a) else "<u8").astype(np.int64)
                 for g, (a, b) in enumerate(zip(edges[:-1], edges[1:])) if a < b]
        out.append(np.concatenate(parts))
    return out[0], out[1]


def _estimates(block: Block, words: np.ndarray, pairs: np.ndarray, tokens: int, texts: int,
               delete_own: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per token: context bucket, pair estimate and word estimate; a document's own counts may be deleted."""
    pair, word, context = pairs[block.pair], words[block.tokens], words[block.before].copy()
    context[block.starts] = texts
    if delete_own:
        own = lambda number, size: _within(block.doc * size + number)
        pair = pair - own(block.pair, len(pairs))
        in_doc = own(block.tokens, len(words))
        word = word - in_doc
        # A word precedes another as often as it occurs; the start of a text does so once.
        context = context - np.where(np.isin(np.arange(len(context)), block.starts), 1, np.roll(in_doc, 1))
        tokens = tokens - block.sizes[block.doc]
    bucket = np.where(context > 0, np.log2(np.maximum(context, 1)).astype(np.int64) + 1, 0)
    return bucket, pair / np.maximum(context, 1), word / np.maximum(tokens, 1)


def _within(keys: np.ndarray) -> np.ndarray:
    """How often each entry's key occurs."""
    _, place, count = np.unique(keys, return_inverse=True, return_counts=True)
    return count[place]


def learn_weights(table: pd.DataFrame, words: int, passes: int = 50) -> np.ndarray:
    """Weights (pair, word, equal share) per context bucket, by expectation-maximisation.

    ``table`` has bucket, pair and word (estimates as whole steps of their
    logarithm) and n.  Buckets without held-out tokens take those of the
    nearest bucket below.
    """
    weights = np.full((66, 3), 1 / 3)
    weights[0] = 0, 0.5, 0.5
    seen = np.zeros(len(weights), bool)
    for bucket, rows in table.groupby("bucket"):
        value = lambda c: np.where(rows[c] == NEVER, 0.0, np.exp(rows[c].to_numpy(float) / GRAIN))
        p = np.stack([value("pair"), value("word"), np.full(len(rows), 1 / (words + 1))], axis=1)
        n = rows["n"].to_numpy(float)[:, None]
        for _ in range(passes):
            share = weights[bucket] * p
            share /= share.sum(axis=1, keepdims=True)
            # One token's worth in all keeps every estimate in play.
            weights[bucket] = ((share * n).sum(axis=0) + 1 / 3) / (n.sum() + 1)
        seen[bucket] = True
    weights[0, 0] = 0.0
    weights[0] /= weights[0].sum()
    for bucket in range(2, len(weights)):
        if not seen[bucket]:
            weights[bucket] = weights[bucket - 1]
    return weights


def score_texts(docs: DataFrame) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text, train), learning from the rows with ``train``.

    Returns doc_id, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (single words with 0.1 added to each count) and score, both as
    log10 probabilities.  Every text ends with an end token; a NULL or empty one
    is that token alone.  Rows that repeat are counted and scored each time.
    """
    tune = F.col("train") & (F.pmod(F.xxhash64("doc_id"), F.lit(10)) == 0)
    rows = in_small_batches(docs).select(F.col("doc_id").cast("long"), "text", F.coalesce("train", F.lit(False)).alias("train"))
    groups = max(1, rows.count() // GROUP_DOCS)
    blocks = _blocks(rows.withColumn("tune", tune))
    totals = _totals(blocks, groups)
    words, tokens = totals.where("block = -1").agg(
        F.coalesce(F.sum("words"), F.lit(0)), F.coalesce(F.sum("tokens"), F.lit(0))).first()
    texts = rows.where("train").count()
    answers = totals.where("block >= 0").select("block", "part", "totals").groupBy("block")

    def tuning(left: pa.Table, right: pa.Table) -> pa.Table:
        block = Block(left.to_pylist()[0])
        found = _estimates(block, *_join_totals(block, right.to_pylist(), groups), tokens, texts, True)
        steps = [np.where(p > 0, np.round(np.log(np.where(p > 0, p, 1)) * GRAIN), NEVER) for p in found[1:]]
        table = pd.DataFrame({"bucket": found[0], "pair": steps[0], "word": steps[1]}).astype("int64")
        return pa.Table.from_pandas(table.value_counts().rename("n").reset_index(), preserve_index=False)

    # The grouped estimates are few, however many tokens there are.
    asked = totals.join(blocks.where("tune").select("block"), "block", "left_semi")
    held_out = blocks.where("tune").groupBy("block").cogroup(
        asked.select("block", "part", "totals").groupBy("block")).applyInArrow(
        tuning, "bucket long, pair long, word long, n long")
    weights = learn_weights(held_out.groupBy("bucket", "pair", "word").agg(F.sum("n").alias("n")).toPandas(), words)

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        block = Block(left.to_pylist()[0])
        of_words, of_pairs = _join_totals(block, right.to_pylist(), groups)
        bucket, pair, word = _estimates(block, of_words, of_pairs, tokens, texts, False)
        w = weights[bucket]
        p = w[:, 0] * pair + w[:, 1] * word + w[:, 2] / (words + 1)
        count = of_words[block.tokens]
        base = np.log10((count + 0.1) / (tokens + 0.1 * (words + 1)))
        add = lambda x: np.add.reduceat(x, block.starts)
        return pa.table({"doc_id": block.doc_ids, "n_tokens": block.sizes, "n_known": add((count > 0).astype(np.int64)),
                         "train_tokens": np.full(len(block.sizes), tokens), "base_score": add(base),
                         "score": add(np.log10(p))})

    return blocks.groupBy("block").cogroup(answers).applyInArrow(
        score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents; a tenth of them, marked held_out, is never learnt from."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    docs = read_table(spark, root, "documents").select("doc_id", "text", (~held_out).alias("train"))
    return score_texts(docs).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                                    "base_score", "score")
