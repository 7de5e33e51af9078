"""Removing lines that earlier documents already hold.

Two Bloom filters find the lines worth looking at: a document's line sets bits
in the first one, and bits that were already set there are set in the second.
A line whose bits are all in the second filter may occur in several documents;
any other line occurs in one and is never moved.  The suspects are then
compared exactly, and each repeated line stays in its first document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.shipping import ship_by_value
from tidepool.llm.common import in_small_batches, settle, slices, texts_as_bytes
from tidepool.sources.tables import read_table

ship_by_value(__name__)

# Filters take a bit for so many bytes of text, up to 64 MB.  Where texts have more lines than that suits, more single
# lines pass and are compared for nothing; the result stays the same.
BYTES_PER_BIT, LARGEST_FILTER = 16, 1 << 29
# Bits of a filter that one task fills.
PART_BITS = 1 << 21
# So many repeated lines are sent to all tasks (24 bytes each).  If there are more, texts are shuffled to meet theirs.
MOST_SENT = 1_000_000
BLANKS = b" \t\n\v\f\r"


def line_key(line: bytes) -> bytes:
    """What is compared of a line: no white space at its ends, A-Z in lower case."""
    return line.strip(BLANKS).lower()


def _long_enough(key: bytes, shortest: int) -> bool:
    return len(key) >= 4 * shortest or len(key) >= shortest and len(key.decode("utf-8", "replace")) >= shortest


def _names(keys: list[bytes]) -> np.ndarray:
    """128-bit hashes that stand for lines, as two numbers each."""
    import xxhash
    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, keys)), np.int64).reshape(-1, 2)


def _keys_of(text: bytes, shortest: int) -> list[bytes]:
    return [k for k in set(map(line_key, text.split(b"\n"))) if _long_enough(k, shortest)]


def _filter_bits(names: np.ndarray, size: int) -> np.ndarray:
    """The two bits of each line in filters of ``size`` bits, a power of two."""
    return names & (size - 1)


def repeated_line_filter(docs: DataFrame, shortest: int) -> np.ndarray:
    """The filter of lines seen twice, as packed bits; 64 MB at most.

    Each task sends the bits that its documents set, and one task per range of
    bits fills both filters there, a batch at a time.
    """
    held = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    size = PART_BITS
    while size < min(held // BYTES_PER_BIT, LARGEST_FILTER):
        size *= 2

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            keys = [k for t in texts_as_bytes(batch) for k in _keys_of(t, shortest)]
            bits = np.sort(_filter_bits(_names(keys), size).ravel())
            edges = np.searchsorted(bits, np.arange(0, size + 1, PART_BITS))
            yield pa.RecordBatch.from_pylist(
                [{"part": p, "bits": (bits[a:b] % PART_BITS).astype("<u4").tobytes()}
                 for p, (a, b) in enumerate(zip(edges, edges[1:])) if a < b],
                pa.schema([("part", pa.int32()), ("bits", pa.binary())]))

    def fill(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(PART_BITS, bool), np.zeros(PART_BITS, bool)
        for batch in batches:
            for data in batch.column("bits").to_pylist():
                bits = np.frombuffer(data, "<u4")
                twice[bits[1:][bits[1:] == bits[:-1]]] = True
                twice[bits[once[bits]]] = True
                once[bits] = True
        yield pa.RecordBatch.from_pydict({"part": pa.array([key[0].as_py()], pa.int32()),
                                          "twice": pa.array([np.packbits(twice).tobytes()], pa.binary())})

    found = np.zeros((size // PART_BITS, PART_BITS // 8), np.uint8)
    for part, twice in docs.select("text").mapInArrow(set_bits, "part int, bits binary").groupBy("part").applyInArrow(
            fill, "part int, twice binary").collect():
        found[part] = np.frombuffer(twice, np.uint8)
    return found.ravel()


def _suspected_lines(docs: DataFrame, shortest: int) -> DataFrame:
    """(doc_id, row, a, b) for each line whose bits were all set twice; a and b name the line."""
    seen_twice = docs.sparkSession.sparkContext.broadcast(repeated_line_filter(docs, shortest))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = seen_twice.value
        for batch in slices(batches):
            held = [_keys_of(t, shortest) for t in texts_as_bytes(batch)]
            names = _names([k for keys in held for k in keys])
            place = _filter_bits(names, 8 * len(bits))
            hit = (bits[place >> 3] >> (7 - (place & 7)).astype(np.uint8) & 1).all(axis=1)
            owner = np.repeat(np.arange(len(held)), [len(keys) for keys in held])[hit]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(pa.array(owner)) for c in ("doc_id", "row")),
                 *(pa.array(np.ascontiguousarray(c)) for c in names[hit].T)], ["doc_id", "row", "a", "b"])

    return docs.mapInArrow(run, "doc_id long, row long, a long, b long")


def _keep_lines(docs: DataFrame, is_lost: Callable[[pa.RecordBatch, np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """Texts without the lines that ``is_lost`` picks by a batch, the row each line is in and its name."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            held = [t.split(b"\n") for t in texts_as_bytes(batch)]
            sizes = np.array([len(lines) for lines in held])
            lost = is_lost(batch, np.repeat(np.arange(len(held)), sizes),
                           _names([line_key(line) for lines in held for line in lines]))
            ends = np.cumsum(sizes)
            dropped = np.diff(np.concatenate([[0], np.cumsum(lost)[ends - 1]]))
            texts = [b"\n".join(compress(lines, ~lost[end - len(lines):end]) if n else lines)
                     for lines, end, n in zip(held, ends, dropped)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes), pa.array(dropped, pa.int64()),
                                              pa.array(texts, pa.binary()).cast(pa.string())],
                                             ["doc_id", "n_lines", "n_dropped", "text"])

    return docs.mapInArrow(run, "doc_id long, n_lines long, n_dropped long, text string")


def drop_repeated_lines(docs: DataFrame, shortest: int = 10) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_lines, n_dropped and the text of the lines that stay.

    Lines are equal if they are so without white space at their ends and with
    A-Z in lower case.  A line of ``shortest`` characters or more that several
    documents hold stays in the one with the smallest doc_id only, there as often
    as it occurs.  Rows that share a doc_id count as one document, and rows
    without a doc_id as one that comes last.  A NULL or empty text is one empty
    line.
    """
    docs = in_small_batches(docs).select(F.col("doc_id").cast("long"), "text").withColumn(
        "row", F.xxhash64("doc_id", "text"))
    lines = settle(_suspected_lines(docs, shortest), "suspected_lines")
    first = lines.groupBy("a", "b").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"),
                                        F.count_if(F.col("doc_id").isNull()).alias("nameless"))
    # Lines that only looked repeated are in one document, as are those of nameless ones alone.
    first = settle(first.where("first < last OR (first IS NOT NULL AND nameless > 0)").select("a", "b", "first"),
                   "repeated_lines")
    if first.count() <= MOST_SENT:
        known = first.orderBy("a", "b").toArrow()
        sent = docs.sparkSession.sparkContext.broadcast([known[c].to_numpy() for c in ("a", "b", "first")])

        def has_earlier(batch: pa.RecordBatch, owner: np.ndarray, names: np.ndarray) -> np.ndarray:
            a, b, earliest = sent.value
            if not len(a):
                return np.zeros(len(names), bool)
            at = np.searchsorted(a, names[:, 0]).clip(max=len(a) - 1)
            ids = batch.column("doc_id")
            later = pa.compute.fill_null(ids, np.iinfo(np.int64).max).to_numpy()[owner] > earliest[at]
            return (a[at] == names[:, 0]) & (b[at] == names[:, 1]) & later

        return _keep_lines(docs.select("doc_id", "text"), has_earlier)

    lost = lines.join(first, ["a", "b"]).where("doc_id IS NULL OR first < doc_id").groupBy("row").agg(
        F.collect_set(F.struct("a", "b")).alias("lost"))

    def is_listed(batch: pa.RecordBatch, owner: np.ndarray, names: np.ndarray) -> np.ndarray:
        listed = {(i, name["a"], name["b"]) for i, lost in enumerate(batch.column("lost").to_pylist())
                  for name in lost or ()}
        return np.fromiter(((i, a, b) in listed for i, (a, b) in zip(owner.tolist(), names.tolist())), bool, len(names))

    return _keep_lines(docs.join(lost, "row", "left").select("doc_id", "text", "lost"), is_listed)


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines that each document loses because an earlier one holds them, with a checksum of what stays."""
    kept = drop_repeated_lines(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
