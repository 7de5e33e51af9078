"""Rows that lack ids or labels, share ids, or hold very large numbers."""

from __future__ import annotations

import math
import random
from collections import Counter

from pyspark.sql import functions as F

from tidepool.llm.language import fit_languages, identify
from tidepool.llm.language_model import score_texts
from tidepool.llm.mixing import mix_sources
from tidepool.llm.near_vectors import deduplicate
from tidepool.llm.search import top_k

VECTORS = "vec_id long, embedding array<double>"


def test_search_is_exact_for_numbers_of_any_size(spark):
    big = 2 ** 60 + 1
    rows = [(0, [5e7, 1.0]), (20, [1.0, 1.0]), (1, [5e7, 0.0]), (2, [0.5, -3.0]), (big, [0.25, 0.0]), (big + 1, [0.5, 0.0]),
            (None, [9.0, 9.0]), (3, [1e300, 0.0]), (4, [-1e300, 0.0]), (5, [1.0]), (6, None)]
    found = top_k(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 20 == 0, k=4).orderBy("query_id", "rank").collect()
    whole = {i: [max(-2 ** 62, min(2 ** 62, math.floor(64 * x))) for x in v] for i, v in rows if i is not None and v and len(v) == 2}
    clip = lambda n: max(-2 ** 63, min(2 ** 63 - 1, n))
    for own in (0, 20):
        scores = sorted((-clip(sum(x * y for x, y in zip(whole[own], v))), i) for i, v in whole.items() if i != own)
        assert [(r["vec_id"], r["score"]) for r in found if r["query_id"] == own] == [(i, -s) for s, i in scores[:4]]


def test_near_vectors_with_missing_and_shared_ids(spark):
    rows = [(7, [1.0, 0.0]), (7, [0.0, 1.0]), (8, [0.01, 1.0]), (None, [1.0, 0.01]), (None, [-1.0, 0.0]), (9, [1.0, 0.0, 0.0]),
            (3, [2.0, 0.0, 0.0]), (4, [0.0, 0.0]), (5, None), (6, [float("nan"), 1.0])]
    got = deduplicate(spark.createDataFrame(rows, VECTORS)).collect()
    assert Counter(map(tuple, got)) == Counter([
        (7, 1, 7, True), (7, 1, 7, True), (8, 1, 7, False), (None, 1, 7, False), (None, 0, None, True), (9, 1, 3, False),
        (3, 1, 3, True), (4, 0, 4, True), (5, 0, 5, True), (6, 0, 6, True)])
    assert deduplicate(spark.createDataFrame([], VECTORS)).count() == 0


def test_groups_of_near_vectors_against_brute_force(spark):
    r = random.Random(5)
    centres = [[r.gauss(0, 1) for _ in range(6)] for _ in range(12)]
    rows = [(i, [x + r.gauss(0, 0.12) for x in r.choice(centres)]) for i in range(150)]
    cosine = lambda x, y: sum(a * b for a, b in zip(x, y)) / math.sqrt(sum(a * a for a in x) * sum(b * b for b in y))
    near = {i: {j for j, y in rows if i != j and cosine(x, y) >= 0.95} for i, x in rows}
    first = {i: i for i in near}
    for _ in near:
        first = {i: min([first[i], *(first[j] for j in near[i])]) for i in near}
    want = {(i, len(near[i]), first[i], first[i] == i) for i in near}
    assert set(map(tuple, deduplicate(spark.createDataFrame(rows, VECTORS)).collect())) == want


def test_texts_without_doc_id_are_scored_like_others(spark):
    texts = ["a b a", "b c", None, ""]
    docs = spark.createDataFrame([(2 ** 60 + 1, texts[0], True), (None, texts[1], True), (None, texts[2], False), (3, texts[3], True)],
                                 "doc_id long, text string, train boolean")
    rows = {r["n_tokens"]: r for r in score_texts(docs).collect() if r["n_tokens"] > 1}
    assert rows[4]["doc_id"] == 2 ** 60 + 1 and rows[3]["doc_id"] is None
    counts = Counter("a b a . b c . .".split())  # the end of a text is a token
    base = lambda words: sum(math.log10((counts[w] + 0.1) / (8 + 0.1 * 5)) for w in words)
    assert math.isclose(rows[4]["base_score"], base("aba."), rel_tol=1e-9)
    assert math.isclose(rows[3]["base_score"], base("bc."), rel_tol=1e-9)


def test_no_labels_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, None, "en")], "doc_id long, text string, lang string")
    assert fit_languages(docs) is None and fit_languages(docs.limit(0)) is None
    assert [tuple(r)[3:] for r in identify(docs, None).collect()] == [("und", 0.0, True)] * 2


def test_documents_without_doc_id_are_drawn_one_by_one(spark):
    rows = [(None if s == "a" else 1, s, f"{i} " + "w " * 9) for s in "ab" for i in range(300)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string"))
    taken = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    # 600 documents of 10 words, dealt 5 to 2.
    assert abs(taken["a"] - 600 * 5 / 7) <= 2 and abs(taken["b"] - 600 * 2 / 7) <= 2
