"""Exact Jaccard join of documents on word shingles, with PartEnum signatures.

Two sets whose similarity reaches the threshold differ in at most k shingles,
where k follows from their sizes.  Sizes fall into bands; a pair lies in one band
or two neighbouring ones.  For each band the space of shingle hashes is cut into
more than k ranges, so a similar pair agrees completely on some ranges, and the
subsets of ranges are enumerated: a signature is the content of one subset.  All
similar pairs therefore share a signature.

Signatures only propose.  Each set is first checked against two members of each
of its signature groups, which ties large families of near copies together
without listing their pairs.  Only groups that still hold separate components
are then compared member by member, behind an exact bound on how much two sets
differ.  Texts are moved only for pairs that pass this bound at the sets' own
scale.  Copies with the same set count as one node throughout.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.shipping import ship_by_value
from tidepool.llm.common import in_small_batches, return_memory, settle, slices, texts_as_bytes
from tidepool.llm.graph import components
from tidepool.llm.words import mixed, word_hashes
from tidepool.sources.tables import read_table

ship_by_value(__name__)

# Rows of documents whose signatures one task groups, on average.
GROUP_DOCS = 1500
SKETCH_WORDS = 16
# Size of the table that tells wanted documents from most others.
SLOTS = 1 << 24
STEPS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                  0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], np.uint64)


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles; a shorter text is one shingle, one without words has none."""
    words = word_hashes(text)
    if not len(words):
        return words
    used = min(width, len(words))
    total = np.full(len(words) - used + 1, used, np.uint64)
    for i in range(used):
        total = mixed(total + words[i:len(words) - used + 1 + i] * STEPS[i % len(STEPS)])
    return np.unique(total)


def bands(threshold: int, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """First size of each band, and how many shingles a pair may differ in if its smaller set lies there.

    ``threshold`` is a percentage.  The larger set of a pair is in the same or the next band.
    """
    starts = [1]
    while starts[-1] <= longest:
        starts.append(starts[-1] * 100 // threshold + 1)
    last = np.array(starts[1:]) - 1
    differ = (last + last * 100 // threshold) * (100 - threshold) // (100 + threshold)
    return np.array(starts), differ


def signatures(sets: list[np.ndarray], threshold: int) -> tuple[np.ndarray, np.ndarray]:
    """(signature, position of the set) for all sets, none of which is empty."""
    sizes = np.array([len(s) for s in sets])
    starts, differ = bands(threshold, int(sizes.max(initial=1)))
    band = np.searchsorted(starts, sizes, side="right") - 1
    everything, of_set = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    found = []
    for instance in (band, band - 1):
        may_differ = np.where(instance >= 0, differ[instance], 0)
        many = np.where(may_differ > 4, may_differ + 2 + may_differ // 8, may_differ + 2)
        use = may_differ > 0  # else only equal sets are similar enough
        chosen = use[of_set]
        values, owner = everything[chosen], of_set[chosen]
        if not len(values):
            continue
        # Hashes ascend within a set, so the shingles of a range stand together.
        place = ((values >> np.uint64(32)) * many[owner].astype(np.uint64)) >> np.uint64(32)
        begin = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (place[1:] != place[:-1])]))
        owner, place = owner[begin], place[begin].astype(np.int64)
        content = mixed(np.add.reduceat(mixed(values), begin) + place.astype(np.uint64) * STEPS[0]
                        + instance[owner].astype(np.uint64) * STEPS[1])
        occupied = np.bincount(owner, minlength=len(sets))
        single = may_differ[owner] > 4
        found.append((content[single], owner[single]))
        # Few ranges may differ: pairs of ranges hold more shingles than single ones.  Sets that leave too many
        # ranges empty could agree on empty ones alone, so those count for them too.
        bare = use & (occupied <= may_differ)
        slow = np.flatnonzero(use & ((may_differ <= 4) | bare))
        edges = np.searchsorted(owner, [slow, slow + 1])
        own_key = instance.astype(np.uint64) * STEPS[4]
        for i, a, b in zip(slow, *edges):
            held = dict(zip(place[a:b].tolist(), content[a:b].tolist()))
            if may_differ[i] > 4:
                keys = [(p, p) for p in range(many[i]) if p not in held]
            else:
                keys = [c for c in combinations(range(many[i]), 2) if bare[i] or c[0] in held or c[1] in held]
            rows = np.array([(held.get(p, p), held.get(q, q), p * 64 + q) for p, q in keys], np.uint64).reshape(-1, 3)
            extra = mixed(mixed(rows[:, 0] + STEPS[2]) + mixed(rows[:, 1] + STEPS[3]) + rows[:, 2] + own_key[i:i + 1])
            found.append((extra, np.full(len(extra), i)))
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _sketch(shingles: np.ndarray, words: int = SKETCH_WORDS) -> np.ndarray:
    """One bit per slot: whether an odd number of shingles fell there.  Each shingle changes one bit."""
    bits = np.bincount((mixed(shingles) % np.uint64(64 * words)).astype(np.int64), minlength=64 * words) % 2
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def fine_sketch(shingles: np.ndarray) -> bytes | None:
    """A sketch with a slot per shingle or more, for sets that fill the slots of the common one; else None."""
    if len(shingles) <= 64 * SKETCH_WORDS:
        return None
    return _sketch(shingles, 1 << ((len(shingles) - 1) // 64).bit_length()).tobytes()


def least_difference(a: bytes, b: bytes) -> int:
    """In how many shingles two sets differ at least, by their fine sketches."""
    x, y = (np.frombuffer(s, np.uint64) for s in (a, b))
    size = min(len(x), len(y))  # powers of two, so slots of the longer one fold onto those of the shorter
    x, y = (np.bitwise_xor.reduce(s.reshape(-1, size)) for s in (x, y))
    return int(np.bitwise_count(x ^ y).sum())


def _row_key() -> Column:
    """Tells documents apart that have no doc_id or share one."""
    return F.xxhash64(F.col("doc_id").cast("long"), F.col("text"))


def _summaries(docs: DataFrame, width: int) -> DataFrame:
    """Per document: doc_id, its row key, its set's id (a hash of the whole set) and size n, and its sketches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [shingle_set(t, width) for t in texts_as_bytes(batch)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row"), pa.array(_set_ids(sets)),
                 pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([_sketch(s).tolist() for s in sets], pa.list_(pa.int64())),
                 pa.array([fine_sketch(s) for s in sets], pa.binary())],
                ["doc_id", "row", "set_id", "n", "sketch", "fine"])

    return docs.withColumn("row", _row_key()).mapInArrow(
        run, "doc_id long, row long, set_id long, n long, sketch array<long>, fine binary")


def _set_ids(sets: list[np.ndarray]) -> np.ndarray:
    import xxhash
    return np.array([xxhash.xxh3_64_intdigest(s.tobytes()) for s in sets], np.uint64).astype(np.int64)


def _signature_blocks(docs: DataFrame, width: int, threshold: int, groups: int) -> DataFrame:
    """Signatures and their sets' ids as bytes, one row per block of documents and range of signatures.

    The range comes from the upper half of a signature, so only the lower half travels.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=2 << 20):
            sets = [s for s in (shingle_set(t, width) for t in texts_as_bytes(batch)) if len(s)]
            ids, once = np.unique(_set_ids(sets), return_index=True)
            if not len(once):
                continue
            keys, owner = signatures([sets[i] for i in once], threshold)
            order = np.argsort(keys)
            keys, owner = keys[order], ids[owner[order]]
            edges = np.searchsorted(((keys >> np.uint64(32)) * np.uint64(groups)) >> np.uint64(32),
                                    np.arange(groups + 1))
            keys = keys.astype(np.uint32)
            rows = [{"part": g, "signs": keys[a:b].tobytes(), "owners": owner[a:b].tobytes()}
                    for g, (a, b) in enumerate(zip(edges[:-1], edges[1:])) if a < b]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("part", pa.int32()), ("signs", pa.binary()), ("owners", pa.binary())]))

    return docs.mapInArrow(run, "part int, signs binary, owners binary")


def shared_signatures(key: tuple, table: pa.Table) -> pa.Table:
    """Members of all signatures that several sets have: sign, set_id, the sign's smallest and largest set, their number."""
    signs = np.frombuffer(b"".join(table["signs"].to_pylist()), np.uint32)
    owners = np.frombuffer(b"".join(table["owners"].to_pylist()), np.int64)
    order = np.lexsort((owners, signs))
    signs, owners = signs[order], owners[order]
    new = np.concatenate([[True], (signs[1:] != signs[:-1]) | (owners[1:] != owners[:-1])])
    signs, owners = signs[new], owners[new]
    first = np.flatnonzero(np.concatenate([[True], signs[1:] != signs[:-1]]))
    many = np.diff(np.append(first, len(signs)))
    several = np.repeat(many > 1, many)
    first, many = first[many > 1], many[many > 1]
    shared = pa.table({"sign": signs[several].astype(np.int64) + (key[0].as_py() << 32), "set_id": owners[several],
                       "low": np.repeat(owners[first], many), "high": np.repeat(owners[first + many - 1], many),
                       "many": np.repeat(many, many)})
    del signs, owners, order, new, several
    return_memory()
    return shared


def near_enough(pairs: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """``pairs`` of set ids (a, b) without those whose fine sketches show that they differ too much.

    Sets of thousands of shingles fill the common sketch, so it lets nearly any
    two of them pass.  Their number grows with the square of the table, and
    their texts are the longest.
    """
    large = sets.where("fine IS NOT NULL")
    a, b = (large.select(F.col("set_id").alias(k), F.col("n").alias(f"n_{k}"), F.col("fine").alias(f"fine_{k}"))
            for k in "ab")
    columns = pairs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = (batch.column(k).to_pylist() for k in ("n_a", "n_b", "fine_a", "fine_b"))
            keep = [x is None or y is None or least_difference(x, y) * (100 + threshold) <= (n + m) * (100 - threshold)
                    for n, m, x, y in zip(*both)]
            yield batch.select(columns).filter(pa.array(keep, pa.bool_()))

    return pairs.join(a, "a", "left").join(b, "b", "left").mapInArrow(run, pairs.schema)


def _verified(pairs: DataFrame, sets: DataFrame, docs: DataFrame, width: int, threshold: int) -> DataFrame:
    """The pairs (a, b) of set ids whose similarity reaches the threshold.

    ``pairs`` also names a document of each set by its row key (x, y).  Texts are
    moved rather than their sets, which take several times the space.
    """
    pairs = settle(near_enough(settle(pairs, "set_pairs"), sets, threshold), "set_pairs")
    wanted = pairs.select(F.explode(F.array("x", "y")).alias("row")).distinct()
    # A table of fixed size tells most other documents apart before any text is moved.
    slot = F.pmod("row", F.lit(SLOTS)).cast("int")
    marked = np.zeros(SLOTS, bool)
    marked[wanted.select(slot.alias("slot")).distinct().toPandas()["slot"].to_numpy()] = True
    table = docs.sparkSession.sparkContext.broadcast(np.packbits(marked))

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(table.value).astype(bool)
        for batch in slices(b.filter(pa.array(bits[b.column("slot").to_numpy()])) for b in batches):
            yield batch.select(["row", "text"])

    texts = settle(docs.withColumn("row", _row_key()).select("row", "text", slot.alias("slot")).mapInArrow(
        chosen, "row long, text string").join(wanted, "row", "left_semi").dropDuplicates(["row"]), "set_texts")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets: dict[int, np.ndarray] = {}
            keep = []
            for a, b, x, y in zip(*(batch.column(k).to_pylist() for k in "ab"),
                                  *(texts_as_bytes(batch, k) for k in ("text_x", "text_y"))):
                for k, text in ((a, x), (b, y)):
                    if k not in sets:
                        sets[k] = shingle_set(text, width)
                both = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                keep.append(100 * both >= threshold * (len(sets[a]) + len(sets[b]) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
            del batch, sets
            return_memory()

    x, y = (texts.select(F.col("row").alias(k), F.col("text").alias(f"text_{k}")) for k in "xy")
    return settle(pairs.join(x, "x").join(y, "y").select("a", "b", "text_x", "text_y").mapInArrow(
        compare, "a long, b long"), "set_links")


def _may_link(threshold: int) -> Column:
    """Bound for two rows p and q: sizes near enough, and sketches differ in no more bits than sets may."""
    bits = reduce(lambda s, i: s + F.bit_count(F.col("p.sketch")[i].bitwiseXOR(F.col("q.sketch")[i])),
                  range(SKETCH_WORDS), F.lit(0))
    small, large = F.least("p.n", "q.n"), F.greatest("p.n", "q.n")
    return (small * 100 >= large * threshold) & (
        bits * (100 + threshold) <= (F.col("p.n") + F.col("q.n")) * (100 - threshold))


def _groups(docs: DataFrame, width: int, threshold: int) -> DataFrame:
    """Per document: doc_id, row key, n, and the first document of its group (missing, doc_id, row)."""
    docs = in_small_batches(docs).select(F.col("doc_id").cast("long"), "text")
    per_doc = settle(_summaries(docs, width), "shingle_sets")
    first = settle(per_doc.where("n > 0").groupBy("set_id").agg(
        F.min(_as_first()).alias("first"), *(F.first(k).alias(k) for k in ("n", "sketch", "fine"))), "sets")
    groups = max(1, per_doc.count() // GROUP_DOCS)
    members = settle(_signature_blocks(docs, width, threshold, groups).groupBy("part").applyInArrow(
        shared_signatures, "sign long, set_id long, low long, high long, many long"), "signatures")

    near = settle(members.select(F.explode(F.array("low", "high")).alias("b"), "set_id").where("b != set_id").select(
        F.greatest("set_id", "b").alias("a"), F.least("set_id", "b").alias("b")).distinct(), "set_pairs")
    about = first.select("set_id", "n", "sketch", "first.row")
    p, q = (about.select(F.col("set_id").alias(k), F.struct("n", "sketch", "row").alias(v))
            for k, v in (("a", "p"), ("b", "q")))
    sets = first.select("set_id", "n", "fine")
    links = _verified(near.join(p, "a").join(q, "b").where(_may_link(threshold)).select(
        "a", "b", F.col("p.row").alias("x"), F.col("q.row").alias("y")), sets, docs, width, threshold)

    # Groups whose members are still apart are compared in full; up to three members were.
    group = components(links).withColumnRenamed("id", "set_id")
    placed = settle(members.where("many > 3").join(group, "set_id", "left").select(
        "sign", "set_id", F.coalesce("component", "set_id").alias("group")), "signature_groups")
    apart = placed.groupBy("sign").agg(F.min("group").alias("x"), F.max("group").alias("y"))
    rest = placed.join(apart.where("x < y").select("sign"), "sign").join(about, "set_id")
    pairs = rest.alias("p").join(rest.alias("q"), (F.col("p.sign") == F.col("q.sign"))
                                 & (F.col("p.group") < F.col("q.group")) & _may_link(threshold)).select(
        F.when(F.col("p.set_id") > F.col("q.set_id"), F.struct("p.set_id", "p.row", "q.set_id", "q.row")).otherwise(
            F.struct("q.set_id", "q.row", "p.set_id", "p.row")).cast("struct<a:long,x:long,b:long,y:long>").alias("pair"))
    more = _verified(pairs.select("pair.*").distinct().join(near, ["a", "b"], "left_anti"), sets, docs,
                     width, threshold)

    # A group's first document is the first one of all its sets.
    first = first.select("set_id", "first")
    linked = settle(components(links.unionByName(more)).withColumnRenamed("id", "set_id").join(first, "set_id"),
                    "linked_sets")
    heads = linked.groupBy("component").agg(F.min("first").alias("head"))
    joined = first.join(linked.join(heads, "component").select("set_id", "head"), "set_id", "left").select(
        "set_id", F.coalesce("head", "first").alias("head"))
    own = F.when(F.col("n") > 0, F.col("set_id"))  # documents without shingles match no set
    return per_doc.withColumn("set_id", own).join(joined, "set_id", "left").select(
        "doc_id", "row", "n", F.coalesce("head", _as_first()).alias("head"))


def _as_first() -> Column:
    """Orders the documents of a group: by doc_id, those without one last."""
    return F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "row")


def similar_documents(docs: DataFrame, width: int = 5, threshold: int = 80) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_shingles and component_id.

    Two documents link when their sets of ``width``-word shingles have a
    Jaccard similarity of ``threshold`` percent or more; component_id is the
    smallest doc_id reachable by links, NULL if no document of the group has one.
    NULL texts and those without words have no shingles and link with nothing.
    Rows that repeat are returned each time, and different texts that share a
    doc_id are documents of their own.
    """
    return _groups(docs, width, threshold).select(
        "doc_id", F.col("n").alias("n_shingles"), F.col("head.doc_id").alias("component_id"))


def drop_near_copies(docs: DataFrame, width: int = 5, threshold: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near copies, the one with the smallest doc_id.

    Documents without a doc_id are kept if their group has no other; different
    texts that share a doc_id are judged one by one.  Of rows with equal doc_id
    and text one is kept.
    """
    kept = _groups(docs, width, threshold).where("row = head.row").select(F.col("row").alias("__row")).distinct()
    return docs.withColumn("__row", _row_key()).join(kept, "__row", "left_semi").dropDuplicates(
        ["__row", "doc_id"]).select(*docs.columns)


def document_similarity(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near copies among all documents: five-word shingles, similarity from 0.8."""
    return similar_documents(read_table(spark, root, "documents"))
