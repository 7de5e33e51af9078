"""Grouping spelling variants: each word's frequent neighbours at one changed letter.

The dictionary of all words is read as two tries, one of the words and one of
the words reversed, and the nodes of both are numbered.  A word cut at some place
is then a pair of numbers, its prefix node and its suffix node.  Two words that
differ in one replaced letter share the pair around that letter; a word with one
letter left out has the same pair as the shorter word has at a plain cut.
Equal pairs are thus exactly the neighbours, however long the words are.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.shipping import ship_by_value
from tidepool.llm.common import in_small_batches, settle, slices

ship_by_value(__name__)

# Letters are A-Z, a-z and U+00C0 to U+00FF; everything else separates words.  In Latin-1 each is one byte.
LETTERS = bytes(b if chr(b).isascii() and chr(b).isalpha() or b >= 0xC0 else 0x20 for b in range(256)).lower()
# Distinct words that a task counts before it passes them on, and letters of the dictionary that one task numbers.
WORDS_HELD, LETTERS_PER_TASK = 200_000, 500_000


def words_of(text: str) -> list[bytes]:
    """Runs of letters in UTF-8, A-Z in lower case."""
    return text.encode("latin-1", "replace").translate(LETTERS).decode("latin-1").encode().split()


def count_words(docs: DataFrame, shortest: int = 5, least: int = 3) -> DataFrame:
    """(word, n) for the words of ``shortest`` letters or more that occur ``least`` times or more in all texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def held() -> pa.RecordBatch:
            words = pa.array(list(counts), pa.binary()).cast(pa.string())
            batch = pa.RecordBatch.from_arrays([words, pa.array(list(counts.values()), pa.int64())], ["word", "n"])
            counts.clear()
            return batch.filter(pa.compute.greater_equal(pa.compute.utf8_length(words), shortest))

        for batch in slices(batches):
            for text in batch.column("text").to_pylist():
                counts.update(words_of(text or ""))
            if len(counts) > WORDS_HELD:
                yield held()
        yield held()

    return in_small_batches(docs).select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(
        F.sum("n").alias("n")).where(F.col("n") >= least)


def trie_paths(words: DataFrame, text: Column, name: str) -> DataFrame:
    """Numbers of the trie nodes on the way to each word of ``words``: those of its prefixes, the empty one first.

    ``text`` is the word as it is to be read.  Sorted words are numbered part by
    part.  Only prefixes of a part's first word can occur in several parts, so
    the nodes on the way to those words are numbered beforehand and known to all.
    """
    letters = words.agg(F.sum(F.length("word"))).first()[0] or 0
    parts = -(-letters // LETTERS_PER_TASK) or 1
    ranged = settle(words.select("word", text.alias("text")).repartitionByRange(parts, "text").withColumn(
        "part", F.spark_partition_id()), "sorted_words")
    shared: dict[tuple[int, str], int] = {}
    for part in ranged.groupBy("part").agg(F.min("text").alias("first")).collect():  # one word per part
        node = 0
        for letter in part["first"]:
            node = shared.setdefault((node, letter), len(shared) + 1)
    known = words.sparkSession.sparkContext.broadcast(shared)

    def number(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        borders, latest = known.value, (key[0].as_py() + 1) << 40
        table = table.sort_by("text")
        path, previous, paths = [0], "", []
        for word in table["text"].to_pylist():
            common = 0
            for a, b in zip(previous, word):
                if a != b:
                    break
                common += 1
            del path[common + 1:]
            for letter in word[common:]:
                node = borders.get((path[-1], letter))
                if node is None:
                    node = latest = latest + 1
                path.append(node)
            paths.append(path[:])
            previous = word
        return pa.table({"word": table["word"], name: pa.array(paths, pa.list_(pa.int64()))})

    return ranged.groupBy("part").applyInArrow(number, f"word string, {name} array<long>")


def _cuts(words: DataFrame) -> DataFrame:
    """Every pair (head, tail) of nodes that a word is cut into, plainly or with the letter between them left out.

    ``last`` is NULL for plain cuts.  For others it tells whether the letter
    differs from the next one: leaving out any letter of a run of equal ones gives
    the same word, and only the last counts.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 5000):
                part = batch.slice(start, 5000)
                if not part.num_rows:
                    continue
                sizes = pa.compute.list_value_length(part.column("heads")).to_numpy()
                heads, tails = (part.column(c).flatten().to_numpy() for c in ("heads", "tails"))
                ends = np.cumsum(sizes)
                owner = np.repeat(np.arange(len(sizes)), sizes)
                place = np.arange(len(heads))
                tails = tails[(2 * ends - sizes)[owner] - 1 - place]  # the suffix behind each place
                inner = np.delete(place, ends - 1)
                letters = np.frombuffer("\0".join([*part.column("word").to_pylist(), ""]).encode("utf-32-le"), np.uint32)
                last = letters[inner] != letters[inner + 1]
                rows = pa.array(np.concatenate([owner, owner[inner]]))
                yield pa.RecordBatch.from_arrays(
                    [part.column("word").take(rows), part.column("n").take(rows),
                     pa.array(np.concatenate([heads, heads[inner]])), pa.array(np.concatenate([tails, tails[inner + 1]])),
                     pa.concat_arrays([pa.nulls(len(place), pa.bool_()), pa.array(last)])],
                    ["word", "n", "head", "tail", "last"])

    return words.select("word", "n", "heads", "tails").mapInArrow(
        run, "word string, n long, head long, tail long, last boolean")


def nearest_words(words: DataFrame) -> DataFrame:
    """Per word of ``words`` (word, n) that has neighbours: n_near, how many, and near, the one of largest n.

    Neighbours differ by one inserted, deleted or replaced character; of equal n
    the smaller word counts first.  Words are distinct.  Words that share a pair
    of nodes are ranked, never paired up: there is one for each letter at most.
    """
    nodes = trie_paths(words, F.col("word"), "heads").join(trie_paths(words, F.reverse("word"), "tails"), "word")
    pairs = _cuts(nodes.join(words, "word")).withColumn("entry", F.struct((-F.col("n")).alias("less"), "word"))
    # A pair of nodes has one plain cut at most.
    pair = Window.partitionBy("head", "tail")
    ordered = pair.orderBy(F.col("last").isNull(), "entry")
    everywhere = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    skipped, plain = F.col("last").isNotNull(), F.col("last").isNull()
    met = pairs.select(
        "entry", "last", F.row_number().over(ordered).alias("place"),
        F.lead(F.when(skipped, F.col("entry"))).over(ordered).alias("next"),
        F.first(F.when(skipped, F.col("entry"))).over(everywhere).alias("top"),
        F.count_if(skipped).over(everywhere).alias("others"),
        F.min(F.when(plain, F.col("entry"))).over(everywhere).alias("whole"),
        F.min(F.when(F.col("last"), F.col("entry"))).over(everywhere).alias("longer"),
        F.count_if(F.col("last")).over(everywhere).alias("n_longer"))
    shorter = F.when(F.col("last"), F.col("whole"))
    near = met.select(
        "entry.word", F.when(plain, F.col("n_longer")).otherwise(
            F.col("others") - 1 + shorter.isNotNull().cast("long")).alias("n_near"),
        F.when(plain, F.col("longer")).otherwise(F.least(
            F.when(F.col("place") == 1, F.col("next")).otherwise(F.col("top")), shorter)).alias("near")).where("n_near > 0")
    return near.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("near").alias("near")).select(
        "word", "n_near", F.struct(F.col("near.word").alias("word"), (-F.col("near.less")).alias("n")).alias("near"))


def spelling_variants(docs: DataFrame, shortest: int = 5, least: int = 3, ratio: int = 2) -> DataFrame:
    """The frequent words of all texts, each with the more frequent word that it is probably a variant of.

    Words are runs of Latin letters with A-Z in lower case, of ``shortest``
    letters and ``least`` occurrences (n) at least.  A word's form is its
    neighbour of largest n if that is at least ``ratio`` (2 or more) times its
    own, else NULL; root is where its forms lead in the end, the word itself if it
    has none.  Texts may be NULL, empty or repeated, and no other column is read.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 or more, so that forms lead to an end")
    words = settle(count_words(docs, shortest, least), "words")
    near = words.join(nearest_words(words), "word", "left")
    taken = F.col("near.n") >= ratio * F.col("n")
    forms = settle(near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                               F.when(taken, F.col("near.word")).alias("form"),
                               F.when(taken, F.col("near.n")).alias("form_n")), "word_forms")
    # Every pass doubles the steps taken; n doubles with each step, so there are few.
    steps = settle(forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")), "word_roots")
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        further = settle(steps.join(onward, "root", "left").select(
            "word", F.coalesce("beyond", "root").alias("root"), F.col("beyond").isNotNull().alias("moved")), "word_roots")
        steps = further.drop("moved")
        if further.where("moved").isEmpty():
            break
    return forms.join(steps, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
