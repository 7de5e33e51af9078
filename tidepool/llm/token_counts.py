"""Token counts for a unigram vocabulary, without building the tokens.

A unigram tokenizer splits each word into the pieces with the highest total
score.  Aho-Corasick finds every vocabulary piece that ends at each character;
dynamic programming over the characters carries only the best score and its
number of pieces.  Of equally good splits the one whose last piece starts first
wins, and runs of characters outside the vocabulary count as one unknown piece,
which are the tokenizer's own rules.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.shipping import ship_by_value
from tidepool.llm.common import in_small_batches, schema_with, slices, worker_state
from tidepool.sources.tables import read_table

ship_by_value(__name__)

SPACE = "▁"  # stands for the space before a word
UNKNOWN_PENALTY = 10.0
WORDS_KEPT, WORD_CHARS = 250_000, 64


class PieceCounts(dict):
    """Pieces per word, filled on demand."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        super().__init__()
        import ahocorasick
        self.matches = ahocorasick.Automaton()
        # Of repeated pieces the last counts.
        for piece, score in dict(vocabulary).items():
            if piece:
                self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY

    def count(self, word: str) -> int:
        n = len(word)
        ending: list[list[tuple[int, float]]] = [[] for _ in range(n)]
        for end, found in self.matches.iter(word):
            ending[end].append(found)
        single = [any(size == 1 for size, _ in found) for found in ending]
        # Per position: best score, pieces, and whether the last piece is unknown.
        score, pieces, unknown = [0.0] * (n + 1), [0] * (n + 1), [False] * (n + 1)
        for end in range(1, n + 1):
            best = None
            for size, gain in sorted(ending[end - 1], reverse=True):  # the longest piece starts first
                total = gain + score[end - size]
                if best is None or total > best:
                    best, pieces[end], unknown[end] = total, pieces[end - size] + 1, False
            if not single[end - 1]:
                total = self.unknown + score[end - 1]
                if best is None or total > best:
                    best, unknown[end] = total, True
                    pieces[end] = pieces[end - 1] + (not unknown[end - 1])
            score[end] = best
        return pieces[n]

    def __missing__(self, word: str) -> int:
        n = self.count(SPACE + word)
        if len(word) <= WORD_CHARS:
            if len(self) >= WORDS_KEPT:
                self.clear()
            self[word] = n
        return n

    def text(self, text: str) -> int:
        words = text.replace(SPACE, " ").split(" ")
        if not words[0]:  # a leading space is the first word's own
            del words[0]
        return sum(map(self.__getitem__, words))


def count_tokens(docs: DataFrame, vocabulary: list[tuple[str, float]]) -> DataFrame:
    """Add n_tokens to ``docs``: the pieces of each whole text, 0 for NULL and empty texts.

    ``vocabulary`` lists (piece, score).  A column n_tokens of ``docs`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    name = f"piece counts {hash(tuple(vocabulary))}"
    kept = in_small_batches(docs).drop("n_tokens")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = worker_state(name, lambda: PieceCounts(shared.value))
        for batch in slices(batches):
            n = [counts.text(t) if t else 0 for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(n, pa.int64())],
                                             [*batch.schema.names, "n_tokens"])

    return kept.mapInArrow(run, schema_with(kept, n_tokens="long"))


def read_vocabulary(file: str) -> list[tuple[str, float]]:
    """Pieces and scores of a sentencepiece model file."""
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=file)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())]


def document_token_counts(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document under the pieces and scores of a public vocabulary file.

    ``tokenizer_dir`` defaults to the setting TOKENIZER_DIR.
    """
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return count_tokens(docs, read_vocabulary(file)).select("doc_id", F.length("text").alias("n_chars"), "n_tokens")
