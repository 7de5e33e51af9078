"""Corpus operators against brute force, exact round trips and held-out accuracy.  All texts are made up."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tidepool.llm import (chat, graph, jaccard, language, language_model, mixing, near_vectors, packing, pii, search,
                          token_counts)

TEXT = "doc_id long, text string"


def word_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shuffled_words(random_source: random.Random, n: int, vocabulary: int = 40) -> str:
    return " ".join(f"w{random_source.randrange(vocabulary)}" for _ in range(n))


# --- search ---------------------------------------------------------------

def test_top_k_equals_brute_force_with_ties_and_odd_vectors(spark):
    r = np.random.default_rng(0)
    vectors = r.integers(-3, 4, (300, 6)) / 16  # few distinct values, many ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(900, None), (901, [float("nan")] * 6), (902, [None] * 6), (903, [])]
    got = search.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, 5)
    got = {(q.query_id, q["rank"]): (q.vec_id, q.score) for q in got.collect()}
    whole = np.floor(64 * vectors)
    for q in range(0, 300, 20):
        want = sorted((-int(whole[q] @ whole[i]), i) for i in range(300) if i != q)[:5]
        assert [got[q, k + 1] for k in range(5)] == [(i, -s) for s, i in want]
    assert len(got) == 15 * 5


def test_vectors_are_read_by_bound_until_no_other_can_win(spark):
    r = np.random.default_rng(2)
    vectors = r.normal(size=(1500, 8)) * 10  # cells are about 20 whole numbers wide
    found = search.top_k(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)],
                                               "vec_id long, embedding array<double>"), F.col("vec_id") % 100 == 0, 7)
    whole = np.floor(64 * vectors)
    want = {q: sorted((-int(whole[q] @ whole[i]), i) for i in range(1500) if i != q)[:7] for q in range(0, 1500, 100)}
    assert sorted((g.query_id, -g.score, g.vec_id) for g in found.collect()) == [(q, *x) for q in want for x in want[q]]

    class Counted:  # the exact vectors of a block, counting how many are read
        read = 0

        def __getitem__(self, rows):
            Counted.read += len(rows)
            return whole[rows]

    low = int(whole.min())
    width = (int(whole.max()) - low) // search.CELLS + 1
    cells = ((whole - low) // width).astype(np.uint8)
    list(search.best_of_block(whole[:1], np.arange(1), cells, low, width, Counted(), np.arange(1500), 7))
    assert Counted.read < 300


def test_top_k_of_few_and_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (1, [3.0])], "vec_id long, embedding array<float>")
    assert search.top_k(few, F.lit(True), 5).where("query_id = 0").count() == 2
    assert search.top_k(few, F.lit(True), 5).where("query_id = vec_id").count() == 0
    assert search.top_k(few.limit(0), F.lit(True), 5).count() == 0


# --- near vectors and components -----------------------------------------

def test_near_vectors_equal_brute_force(spark):
    r = np.random.default_rng(1)
    x = r.normal(size=(600, 16))
    x[200:500] = x[7] + r.normal(size=(300, 16)) * 0.15  # half of all vectors are near one another
    rows = [(i + 10, v.tolist()) for i, v in enumerate(x)] + [(1, None), (2, [0.0] * 16), (3, [float("inf")] * 16)]
    got = {g.vec_id: g for g in near_vectors.deduplicate(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (u @ u.T >= 0.95) & ~np.eye(600, dtype=bool)
    found = np.array([got[i + 10].n_links for i in range(600)])
    assert (found <= near.sum(axis=1)).all() and found.sum() >= 0.95 * near.sum()
    assert all(got[i].kept and got[i].n_links == 0 and got[i].component_id == i for i in (1, 2, 3))


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(100, i) for i in range(101, 140)] + [(5, 5)]
    got = {r.id: r.component for r in graph.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 10 for i in range(10, 61)}, **{i: 100 for i in range(100, 140)}}


# --- Jaccard join ---------------------------------------------------------

def test_similar_documents_equal_brute_force(spark):
    r = random.Random(2)
    texts: list = [None, "", " \n ", "one two", "One TWO", "one"]
    for size in (5, 6, 8, 11, 17, 30, 60, 150) * 3:
        words = shuffled_words(r, size).split()
        for _ in range(8):
            changed = words[:]
            for _ in range(r.randrange(3)):
                changed[r.choice([0, -1, r.randrange(size)])] = "x"
            texts.append(" ".join(changed))
    rows = list(enumerate(texts, 3))
    sets = {}
    for i, t in rows:
        w = (t or "").lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    first = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if a < b and first[a] != first[b] and sets[a] and sets[b] and \
                        100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    first[a] = first[b] = min(first[a], first[b])
                    changed = True
    got = {g.doc_id: (g.n_shingles, g.component_id)
           for g in jaccard.similar_documents(spark.createDataFrame(rows, TEXT)).collect()}
    assert got == {i: (len(sets[i]), first[i]) for i in sets}


def test_near_copies_without_or_with_shared_ids(spark):
    r = random.Random(5)
    a, b, c, d, e = (shuffled_words(r, 60, 1000) for _ in range(5))
    near = " more"  # one more word, so one more shingle
    rows = [(1, a), (5, a + near), (5, b), (7, b + near), (None, c), (None, c + near), (None, d), (None, d), (9, e),
            (None, e + near), (None, ""), (3, None)]
    docs = spark.createDataFrame(rows, TEXT)
    got = {(g.doc_id, g.n_shingles, g.component_id) for g in jaccard.similar_documents(docs).collect()}
    assert got == {(1, 56, 1), (5, 57, 1), (5, 56, 5), (7, 57, 5), (None, 56, None), (None, 57, None), (9, 56, 9),
                   (None, 57, 9), (None, 0, None), (3, 0, 3)}
    kept = [(k.doc_id, k.text) for k in jaccard.drop_near_copies(docs).collect()]
    assert len(kept) == 7 and len({(None, c), (None, c + near)} & set(kept)) == 1
    assert {(1, a), (5, b), (None, d), (9, e), (None, ""), (3, None)} <= set(kept)


def test_unrelated_long_texts_are_told_apart_before_their_texts_move(spark):
    r = np.random.default_rng(4)
    sets = {0: np.unique(r.integers(0, 2 ** 63, 4000).astype(np.uint64))}
    sets[1] = np.unique(np.concatenate([sets[0][:3700], r.integers(0, 2 ** 63, 500).astype(np.uint64)]))  # 82 %
    sets[2] = np.unique(r.integers(0, 2 ** 63, 4200).astype(np.uint64))
    sets[3] = sets[0][:900]
    for a, b in ((0, 1), (0, 2), (1, 2)):
        apart = len(np.setxor1d(sets[a], sets[b]))
        assert 0 < jaccard.least_difference(*(jaccard.fine_sketch(sets[k]) for k in (a, b))) <= apart
    rows = [(k, len(s), jaccard.fine_sketch(s)) for k, s in sets.items()]
    assert rows[3][2] is None
    pairs = spark.createDataFrame([(1, 0, 7), (2, 0, 8), (2, 1, 9), (3, 0, 10)], "a long, b long, x long")
    near = jaccard.near_enough(pairs, spark.createDataFrame(rows, "set_id long, n long, fine binary"), 80)
    assert {tuple(p) for p in near.collect()} == {(1, 0, 7), (3, 0, 10)}


# --- packing and token counts ---------------------------------------------

def test_pieces_are_the_tokenizers_ids_packed_without_gaps(spark):
    from tokenizers import Tokenizer
    r = random.Random(3)
    odd = ["a" * 3000, "İé\x1c x\x85y  z\x0bq", "don't stop.\n...", "<|endoftext|> |", "日本 語", None, ""]
    texts = odd + [shuffled_words(r, r.randrange(1, 120)) for _ in range(150)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(3, texts[3])], TEXT)
    rows = packing.packed_tokens(docs, word_file("word_bpe_49k.json"), capacity=64).collect()
    tokenizer = Tokenizer.from_file(word_file("word_bpe_49k.json"))
    ids = {}
    for p in sorted(rows, key=lambda p: (p.doc_id, p.piece)):
        if p.doc_id != 3:
            ids.setdefault(p.doc_id, []).extend(np.frombuffer(p.ids, "<u4").tolist())
    assert ids == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1]
                   for i, t in enumerate(texts) if i != 3}
    at: dict = {}
    for p in sorted(rows, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == at.get(p.sequence_id, 0)
        at[p.sequence_id] = p.offset + p.length
    assert max(at.values()) <= 64 and len(at) <= -(-sum(p.length for p in rows) // 64) + 2


def test_large_pieces_are_matched_in_pairs():
    plan = packing.plan_placements({60: 2, 40: 3, 35: 1, 5: 4}, 100)
    filled = {}
    for length, _, each, first, offset in plan.tolist():
        filled.setdefault(first, []).append((offset, length, each))
    assert sum(p[0] == 60 and p[4] == 0 for p in plan.tolist()) == 1  # both 60s open sequences
    assert all(length * each + offset <= 100 for places in filled.values() for offset, length, each in places)


def test_token_counts_equal_the_unigram_tokenizer(spark):
    from tokenizers import Tokenizer, models, pre_tokenizers
    vocabulary = token_counts.read_vocabulary(word_file("piece_bpe_32k.model"))
    exact = Tokenizer(models.Unigram(vocabulary, unk_id=0))
    exact.pre_tokenizer = pre_tokenizers.Metaspace(split=True)
    r = random.Random(4)
    texts = ["", " ", "  a  b", "▁x ▁", "日本語 тест ééé", "aaa" * 90]
    texts += ["".join(r.choice("ab tehr ▁日,xq\n") for _ in range(30)) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(999, None, 0)], TEXT + ", n_tokens int")
    got = {d.doc_id: d.n_tokens for d in token_counts.count_tokens(docs, vocabulary).collect()}
    assert got == {**{i: len(exact.encode(t, add_special_tokens=False).ids) for i, t in enumerate(texts)}, 999: 0}


# --- language, scoring ----------------------------------------------------

def test_languages_on_held_out_texts(spark):
    r = random.Random(5)
    parts = {"aa": ["the", "ing", "of", "and"], "bb": ["que", "eau", "les", "ez"], "cc": ["ung", "sch", "ich", "der"]}
    word = lambda lang: "".join(r.choice(parts[lang]) for _ in range(r.randrange(1, 4)))
    rows = [(i, " ".join(word(lang) for _ in range(r.randrange(3, 60))), lang) for i in range(400)
            for lang in [r.choice("abc") * 2]]
    docs = spark.createDataFrame(rows, TEXT + ", lang string")
    model = language.fit_languages(docs.where("doc_id < 300"))
    extra = spark.createDataFrame([(1000, None, None), (1001, "12 .. 3", None)], docs.schema)
    got = {d.doc_id: d for d in language.identify(docs.where("doc_id >= 300").union(extra), model).collect()}
    assert np.mean([got[i].lang_pred == lang for i, _, lang in rows[300:]]) > 0.97
    assert all(got[i].lang_pred == "und" and not got[i].lang_accepted for i in (1000, 1001))
    assert language.fit_languages(docs.where("lang IS NULL")) is None


def test_scores_rank_text_like_the_training_text_higher(spark):
    r = random.Random(6)

    def chain(n: int) -> str:
        first = r.randrange(50)
        return " ".join(f"w{k * 7 % 50}" for k in range(first, first + n))

    rows = [(i, chain(40), True) for i in range(200)] + [(300, chain(40), False), (301, shuffled_words(r, 40, 50), False),
                                                         (302, None, False), (303, "never seen", None)]
    got = {s.doc_id: s for s in language_model.score_texts(
        spark.createDataFrame(rows, TEXT + ", train boolean")).collect()}
    assert got[300].score > got[300].base_score and got[300].score > got[301].score + 10
    assert (got[302].n_tokens, got[302].n_known, got[303].n_known) == (1, 1, 1)
    assert got[300].train_tokens == 200 * 41 and len(got) == 204


# --- personal data, chat --------------------------------------------------

def test_patterns_equal_plain_regular_expressions():
    r = random.Random(7)
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    address = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    for _ in range(5000):
        text = "".join(r.choice("a@.-+ 1234 ()%") for _ in range(r.randrange(1, 40)))
        want = [("email", *m.span()) for m in email.finditer(text)]
        want += [("ip", *m.span()) for m in address.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
        assert [s for s in pii.pattern_spans(text) if s[0] in ("email", "ip")] == want


def test_random_field_finds_local_numbers_and_leaves_others(spark):
    model = pii.train(pii.example_table())
    right = wrong = 0
    for text, spans in pii.example_table(seed=9):
        found = {s[:3] for s in pii.add_spans([text], model)[0]}
        right += len(found & set(spans))
        wrong += len(found ^ set(spans))
    assert right > 100 and wrong < 0.05 * right
    docs = spark.createDataFrame([(1, "a x@y.com b"), (2, None), (3, ""), (4, "clean text of 2020")], TEXT)
    assert [d.text for d in pii.mask_personal_data(docs, model).orderBy("doc_id").collect()] == [
        "a [email] b", None, "", "clean text of 2020"]


def test_masking_and_packing_start_no_second_python_worker_for_a_task(spark):
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    docs = spark.range(3).selectExpr("id AS doc_id", "'a x@y.com b' AS text", "'s' AS source")
    masked = pii.mask_personal_data(docs)
    assert masked.columns == docs.columns and {tuple(d)[1:] for d in masked.collect()} == {("a [email] b", "s")}
    assert plan(masked).count("MapInArrow") == 1 and "EvalPython" not in plan(masked)
    packed = packing.pack(spark.range(3).selectExpr("id AS doc_id", "0 AS piece", "id + 1 AS length"), capacity=4)
    assert packed.count() == 3 and "ExistingRDD" not in plan(packed)  # rows that a Python worker would read


def test_conversations_read_back_exactly(spark):
    turns = [(1, 0, "user", "<|end|>\n|\\"), (1, 1, "assistant", "é|日\\|"), (1, 2, "assistant", ""), (2, 0, None, None),
             (2, 0, "a|>b", "x<"), (3, 5, "assistant", "y" * 5000)]
    got = {c.conv_id: c for c in chat.format_conversations(
        spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()}
    assert chat.read_turns(got[1].formatted) == [t[2:] for t in turns[:3]]
    assert chat.read_turns(got[2].formatted) == [("", ""), ("a|>b", "x<")]
    for c, said in ((1, ["é|日\\|", ""]), (2, []), (3, ["y" * 5000])):
        assert [chat.unescape(got[c].formatted[a:b]) for a, b in zip(got[c].loss_starts, got[c].loss_ends)] == said


# --- mixing ---------------------------------------------------------------

def test_mix_meets_targets_and_repeats_at_most_three_times(spark):
    r = random.Random(8)
    rows = [(i, shuffled_words(r, r.randrange(1, 30)), "a" if i % 3 else r.choice(["b", "c", None]), 1)
            for i in range(3000)] + [(9000, None, "a", 1), (9001, "", "empty", 1)]
    docs = spark.createDataFrame(rows, TEXT + ", source string, copies int")
    drawn = mixing.mix_sources(docs)
    assert drawn.columns == docs.columns and drawn.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 3
    sizes = {s: sum(len(t.split()) for _, t, q, _ in rows if t and q == s) for s in ("a", "b", "c", None)}
    total, weight = sum(sizes.values()), {"a": 5, "b": 2, "c": 1, None: 2}  # the source without words holds the fourth weight
    target, free = {}, set(sizes)
    while True:
        left = total - sum(target.values())
        over = {s for s in free if left * weight[s] / sum(weight[q] for q in free) > 3 * sizes[s]}
        if not over:
            target |= {s: left * weight[s] / sum(weight[q] for q in free) for s in free}
            break
        target |= {s: 3 * sizes[s] for s in over}
        free -= over
    taken = {d.source: d.n for d in drawn.groupBy("source").agg(F.sum(mixing.word_count(F.col("text"))).alias("n"))
             .collect()}
    assert all(abs(taken[s] - target[s]) <= 0.02 * target[s] + 30 for s in sizes), (taken, target)


def test_mix_draws_large_documents_as_often_as_others(spark):
    # Sources s0 to s6 are drawn in part only; every tenth document holds 8 % of its source's target.
    rows = [(i, "w " * (100 if i % 10 == 0 else 5), f"s{i % 7}") for i in range(7 * 300)]
    rows += [(10_000 + i, "w " * 10, "r") for i in range(4000)]
    docs, weights = spark.createDataFrame(rows, TEXT + ", source string"), (50, *[1] * 7)
    targets = {t.source: t for t in mixing.source_targets(mixing.document_sizes(docs), weights).collect()}
    drawn = mixing.mix_sources(docs, weights).where("source <> 'r'")
    taken = {d.source: d.n for d in drawn.groupBy("source").agg(F.sum(mixing.word_count(F.col("text"))).alias("n"))
             .collect()}
    assert all(targets[s].target - 100 <= n <= 1.01 * targets[s].target for s, n in taken.items()), (taken, targets)
    share = targets["s0"].target / targets["s0"].source_size
    assert len(taken) == 7 and drawn.where("doc_id % 10 = 0").count() > 0.7 * share * 210


def test_mix_passes_over_one_document_that_would_hold_up_its_source(spark):
    rows = [(i, "w " * 10, "a") for i in range(400)] + [(1000 + i, "w " * 10, "b") for i in range(50)]
    rows += [(2000, "w " * 3000, "b")]
    docs = spark.createDataFrame(rows, TEXT + ", source string")
    for seed in range(3):
        drawn = mixing.mix_sources(docs, weights=(20, 1), seed=seed).where("source = 'b'")
        assert drawn.where("doc_id = 2000").count() == 0
        assert 330 <= 10 * drawn.count() <= 370  # the target is 7500 / 21


def test_plain_words_skip_the_steps_before_the_model(monkeypatch):
    from tokenizers import Tokenizer, normalizers
    exact = Tokenizer.from_file(word_file("word_bpe_49k.json"))
    words = packing.WordIds(exact)
    given = [b"the", b"Zyxwvut", b"don't", b"a1b", "é́X".encode(), b"end.", b"..."]
    want = [np.array(exact.encode(w.decode(), add_special_tokens=False).ids, "<u4").tobytes() for w in given]
    monkeypatch.setattr(words, "of_any", lambda word: b"any")
    assert words[b"the"] == want[0] and words[b"Zyxwvut"] == want[1] and words[b"a1b"] == b"any"
    assert [packing.WordIds(exact)[w] for w in given] == want
    exact.normalizer = normalizers.Replace("e", "o")  # letters are changed, so no word may skip that
    assert packing.WordIds(exact)[b"the"] == np.array(exact.encode("tho").ids, "<u4").tobytes()


def test_signatures_travel_as_halves_and_name_the_ends_of_their_groups():
    block = lambda signs, owners: {"part": 3, "signs": np.array(signs, np.uint32).tobytes(),
                                   "owners": np.array(owners, np.int64).tobytes()}
    shared = jaccard.shared_signatures((pa.scalar(3),), pa.Table.from_pylist(
        [block([5, 7, 2 ** 32 - 1], [-4, 1, 9]), block([5, 5, 7, 2 ** 32 - 1], [8, 6, 1, 2])]))
    assert [tuple(r.values()) for r in shared.to_pylist()] == [
        *((5 + (3 << 32), s, -4, 8, 3) for s in (-4, 6, 8)), *((2 ** 32 - 1 + (3 << 32), s, 2, 9, 2) for s in (2, 9))]
