"""Packing tokenized documents into sequences of fixed capacity.

Lengths are whole numbers up to the capacity, so a packing is decided on the
table of how many pieces have each length, which never has more rows than the
capacity, however many documents there are.  Pieces above a third of the
capacity share a sequence with one other such piece at most: greedy matching
pairs each with the longest partner that still fits.  Shorter pieces go, longest
first, to the sequences with the tightest gap that holds them.  The decisions
cover whole ranges of pieces ("the next 900 pieces of 512 tokens go in threes to
sequences 7000 to 7299 from offset 2560"); each piece finds its own place from
its number among the pieces of its length.
"""

from __future__ import annotations

import bisect
import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tidepool.functions.shipping import ship_by_value
from tidepool.llm.common import in_small_batches, settle, slices, texts_as_bytes, worker_state
from tidepool.sources.tables import read_table

ship_by_value(__name__)

# Pieces that one numbering covers on average.
GROUP_ROWS = 5000
# Distinct words in each of the two generations a worker remembers, and the longest word it does.
WORDS_KEPT, WORD_BYTES = 200_000, 64


class WordIds(dict):
    """Token ids of white-space separated words as little-endian 32-bit integers, filled on demand.

    The tokenizer drops white space and never joins characters across it, so
    the ids of a text are those of its words in order.  A full generation of
    words is kept until the next one is full, so frequent words stay known.
    """

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.model = tokenizer.model
        added = tokenizer.get_added_tokens_decoder().values()
        # Whether ASCII letters only need lower case before the model splits them.
        self.direct = not any(t.content.isalpha() for t in added) and all(
            self.of_letters(w) == self.of_any(w) for w in (b"s", b"and", b"Probe", b"LETTERS", b"unquestionably"))
        self.older: dict[bytes, bytes] = {}

    def of_letters(self, word: bytes) -> bytes:
        found = [t.id for t in self.model.tokenize(word.lower().decode())]
        return struct.pack(f"<{len(found)}I", *found)

    def of_any(self, word: bytes) -> bytes:
        found = self.tokenizer.encode(word.decode(), add_special_tokens=False).ids
        return struct.pack(f"<{len(found)}I", *found)

    def __missing__(self, word: bytes) -> bytes:
        ids = self.older.pop(word, None)
        if ids is not None:
            pass
        elif word[-1] in b".,!|" and word[-2:-1].isalnum():
            ids = self[word[:-1]] + self[word[-1:]]
        elif self.direct and word.isalpha():
            ids = self.of_letters(word)
        else:
            ids = self.of_any(word)
        if len(word) <= WORD_BYTES:
            if len(self) >= WORDS_KEPT:
                self.older = self.copy()
                self.clear()
            self[word] = ids
        return ids


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Token ids of each document, cut only where it exceeds ``capacity``.

    Returns doc_id, piece (from 0), start (ids before it), length and ids
    (little-endian 32-bit integers).  Every document ends with ``end_id``; a
    NULL or empty text is that id alone.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = spark_broadcast(docs, f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def load():
            from tokenizers import Tokenizer
            return WordIds(Tokenizer.from_str(spec.value))

        words = worker_state(f"ids of {tokenizer_file}", load)
        end, step = np.asarray([end_id], "<u4").tobytes(), 4 * capacity
        for batch in slices(batches):
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts_as_bytes(batch)):
                ids = b"".join(map(words.__getitem__, text.split())) + end
                for k, at in enumerate(range(0, len(ids), step)):
                    part = ids[at:at + step]
                    rows.append((doc_id, k, at // 4, len(part) // 4, part))
            columns = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                ["doc_id", "piece", "start", "length", "ids"])

    return in_small_batches(docs).select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids binary")


def spark_broadcast(df: DataFrame, value):
    return df.sparkSession.sparkContext.broadcast(value)


def plan_placements(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go, in ranges.

    ``counts`` has the number of pieces per length.  Rows of the result:
    length, first piece number, pieces per sequence, first sequence, offset of
    the first piece; sorted by the first two.
    """
    left = {n: c for n, c in counts.items() if c > 0}
    used = dict.fromkeys(left, 0)
    placed: list[tuple[int, int, int, int, int]] = []
    open_gaps: dict[int, list[tuple[int, int]]] = {}  # gap -> ranges of sequences (first, how many)
    sizes: list[int] = []  # the gaps in use, ascending
    sequences = 0

    def leave(gap: int, first: int, many: int) -> None:
        if gap and many:
            if gap not in open_gaps:
                open_gaps[gap] = []
                bisect.insort(sizes, gap)
            open_gaps[gap].append((first, many))

    def put(length: int, many: int, first: int, each: int, offset: int) -> None:
        placed.append((length, used[length], each, first, offset))
        used[length] += many * each
        left[length] -= many * each

    large = sorted(n for n in left if 3 * n > capacity)
    for n in reversed(large):
        while left[n]:
            fits = bisect.bisect_right(large, capacity - n)
            mate = next((m for m in reversed(large[:fits]) if left[m] > (m == n)), None)
            if mate is None:
                many = left[n]
                put(n, many, sequences, 1, 0)
                leave(capacity - n, sequences, many)
            elif mate == n:
                many = left[n] // 2
                put(n, many, sequences, 2, 0)
                leave(capacity - 2 * n, sequences, many)
            else:
                many = min(left[n], left[mate])
                put(n, many, sequences, 1, 0)
                put(mate, many, sequences, 1, n)
                leave(capacity - n - mate, sequences, many)
            sequences += many
    for n in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[n]:
            at = bisect.bisect_left(sizes, n)
            if at == len(sizes):
                many = -(-left[n] // (capacity // n))
                leave(capacity, sequences, many)
                sequences += many
                continue
            gap = sizes[at]
            first, many = open_gaps[gap].pop()
            if not open_gaps[gap]:
                del open_gaps[gap], sizes[at]
            each = min(gap // n, left[n])
            full = min(many, left[n] // each)
            put(n, full, first, each, capacity - gap)
            leave(gap - each * n, first, full)
            leave(gap, first + full, many - full)
    return np.array(sorted(placed), dtype=np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Add sequence_id and offset to ``pieces`` (doc_id, piece, length, anything else).

    Each sequence is filled from offset 0 without gaps and holds ``capacity``
    tokens at most.  Which of several equally long pieces takes which place is
    settled by doc_id and piece.  Rows that repeat are packed each time.
    ``pieces`` is read three times and should be a stored table.
    """
    counts = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}  # one row per length, capacity at most
    if any(n < 1 or n > capacity for n in counts):
        raise ValueError(f"pieces must have 1 to {capacity} tokens")
    plan = spark_broadcast(pieces, plan_placements(counts, capacity))
    groups = F.ceil(F.col("_of_length") / GROUP_ROWS)
    # From an Arrow table: from Python rows, Spark would start Python workers on the executors to read them.
    table = np.array(list(counts.items()) or [(0, 0)], np.int64)
    many = pieces.sparkSession.createDataFrame(pa.table({"length": table[:, 0], "_of_length": table[:, 1]}))
    rows = pieces.join(F.broadcast(many), "length").withColumn(
        "_group", F.pmod(F.xxhash64("doc_id", "piece"), groups).cast("long"))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("length", "_group").count().select(
        "length", "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    nth = F.row_number().over(Window.partitionBy("length", "_group").orderBy("doc_id", "piece")) - 1
    numbered = rows.withColumn("_nth", nth).join(starts, ["length", "_group"]).withColumn(
        "_nth", F.col("_nth") + F.col("_start"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        size, first, each, sequence, offset = plan.value.T
        n, k = length.to_numpy(np.int64), number.to_numpy(np.int64)
        # Piece numbers stay below 2**50, so one key orders by length and number.
        row = np.searchsorted((size << 50) + first, (n << 50) + k, side="right") - 1
        step = k - first[row]
        return pd.DataFrame({"sequence_id": sequence[row] + step // each[row],
                             "offset": offset[row] + step % each[row] * n})

    return numbered.withColumn("_at", place("length", "_nth")).select(
        *pieces.columns, F.col("_at.sequence_id").alias("sequence_id"), F.col("_at.offset").alias("offset"))


def packed_tokens(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Tokenize and pack: one row per piece with its ids and its place in a sequence."""
    return pack(settle(tokenized_pieces(docs, tokenizer_file, capacity, end_id), "token_pieces"), capacity)


@F.pandas_udf(LongType())
def _crc32(data: pd.Series) -> pd.Series:
    return data.map(zlib.crc32).astype("int64")


def document_packing(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place and checksum of every piece of every document, in sequences of at most 4096 tokens.

    ``tokenizer_dir`` holds the tokenizer file and defaults to the setting
    TOKENIZER_DIR.
    """
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = tokenized_pieces(read_table(spark, root, "documents"), file)
    stored = settle(pieces.withColumn("ids_crc32", _crc32("ids")).drop("ids"), "token_pieces")
    return pack(stored)
