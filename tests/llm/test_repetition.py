"""Runs, repeated lines and spelling variants against brute force.  All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidepool.llm import lines, runs, spelling

TEXT = "doc_id long, text string"


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


# --- periodic runs --------------------------------------------------------

def all_runs(words: list[int], shortest: int) -> list[list[int]]:
    found = []
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            part = words[i:j + q]
            if j > i and len(part) >= max(shortest, 2 * q) and not any(part[p:] == part[:-p] for p in range(1, q)):
                found.append([i, len(part), q])
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_brute_force():
    r = random.Random(1)
    for _ in range(1500):
        words = [r.randrange(r.choice([1, 2, 3, 5])) for _ in range(r.randrange(60))]
        if words and r.random() < 0.4:
            a, p = r.randrange(len(words)), r.randrange(1, 8)
            words[a:] = (words[a:a + p] * len(words))[:len(words) - a]
        shortest = r.choice([2, 4, 12])
        assert runs.find_runs(np.array(words, np.int64), shortest).tolist() == all_runs(words, shortest)


def test_suffix_tree_orders_suffixes():
    text = [3, 1, 2, 1, 2, 1, 1, 0]
    leaves, partings = runs.suffix_tree(text)
    assert leaves.tolist() == sorted(range(8), key=lambda i: text[i:])
    assert partings.tolist() == [0, 1, 1, 3, 0, 2, 0]


def test_collapsed_texts_and_odd_rows(spark):
    rows = [(1, "x A b\nA  b A b A b A b A b y", 0), (1, "x A b\nA  b A b A b A b A b y", 0), (2, None, 0), (3, "", 0),
            (None, "ha " * 50_000, 0), (4, "ha " * 11, 0), (5, "a a b " * 4 + "a c", 0)]
    docs = spark.createDataFrame(rows, TEXT + ", runs int")
    got = [(g.doc_id, g.n_words, [tuple(r) for r in g.runs], g.text) for g in runs.collapse_runs(docs).collect()]
    assert got == [(1, 14, [(1, 12, 2)], "x A b y")] * 2 + [
        (2, 0, [], ""), (3, 0, [], ""), (None, 50_000, [(0, 50_000, 1)], "ha"), (4, 11, [], " ".join(["ha"] * 11)),
        (5, 14, [(0, 13, 3)], "a a b c")]
    first = runs.run_digests(docs.where("doc_id = 5")).first()
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (1, 0, 13, 3, 4333)
    assert runs.run_digests(docs.limit(0)).count() == 0


def test_the_longest_run_is_reported_with_its_checksum(spark):
    import hashlib
    docs = spark.createDataFrame([(1, "a b " * 6 + "x " + "c d " * 6 + "y " + "e " * 11)], TEXT)
    got = runs.run_digests(docs).first()
    assert (got.n_runs, got.start, got.length, got.period) == (2, 0, 12, 2)
    assert got.runs_sha256 == hashlib.sha256(b"0,12,2\n13,12,2\n").hexdigest()
    assert got.collapsed_sha256 == hashlib.sha256(b"a b x c d y" + b" e" * 11).hexdigest()


# --- repeated lines -------------------------------------------------------

@pytest.mark.parametrize("most_sent", [lines.MOST_SENT, 0])
def test_lines_stay_in_their_first_document(spark, monkeypatch, most_sent):
    monkeypatch.setattr(lines, "MOST_SENT", most_sent)
    r = random.Random(2)
    pool = [f"Line number {i} is here" for i in range(40)] + ["short", "", "  LINE number 3 is here\t", "é" * 10, "é" * 9]
    rows = [(i, "\n".join(r.choice(pool) for _ in range(r.randrange(8)))) for i in range(80)]
    rows += [(i, f"only document {i} says this\n{pool[0]}") for i in range(100, 400)]
    rows += [(None, pool[1] + "\nonly nameless ones say this"), (None, "only nameless ones say this"), (5, pool[2]),
             (500, None), (501, ""), (502, "twice in one text\ntwice in one text"), (502, "twice in one text")]
    last = 1000
    key = lambda line: lower(line.strip(" \t\n\v\f\r"))
    first: dict = {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            first[key(line)] = min(first.get(key(line), last), last if i is None else i)
    want = []
    for i, text in rows:
        held = (text or "").split("\n")
        kept = [s for s in held if len(key(s)) < 10 or first[key(s)] == (last if i is None else i)]
        want.append((i, len(held), len(held) - len(kept), "\n".join(kept)))
    docs = spark.createDataFrame(rows, TEXT).withColumns({"row": F.lit(1), "a": F.lit("x"), "lost": F.lit(0)})
    got = [tuple(g) for g in lines.drop_repeated_lines(docs).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert lines.drop_repeated_lines(docs.limit(0)).count() == 0


def test_crowded_filters_change_no_result(spark, monkeypatch):
    monkeypatch.setattr(lines, "PART_BITS", 64)
    monkeypatch.setattr(lines, "LARGEST_FILTER", 256)
    docs = spark.createDataFrame([(i, f"line of document {i}\nline of pair {i // 2}") for i in range(600)], TEXT)
    got = {g.doc_id: g.text for g in lines.drop_repeated_lines(docs).collect()}
    assert got == {i: f"line of document {i}" + (f"\nline of pair {i // 2}" if i % 2 == 0 else "") for i in range(600)}


# --- spelling variants ----------------------------------------------------

def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_variants_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(spelling, "LETTERS_PER_TASK", 100)  # prefixes cross many parts
    monkeypatch.setattr(spelling, "WORDS_HELD", 50)
    r = random.Random(3)
    known = ["".join(r.choice("abÀ") for _ in range(r.randrange(4, 8))) for _ in range(150)]
    rows = [(i, " ".join(known[int(150 * r.random() ** 3)] for _ in range(r.randrange(80)))) for i in range(60)]
    rows += [(None, None), (3, ""), (3, "ÀaBcD, ÀabcD×日ÀABCD no-one_abcde"), (3, ("z" * 3001 + " ") * 8 + ("z" * 3000 + " ") * 3)]
    texts = [t for _, t in rows if t]
    counts = Counter(lower(w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    form, n_near = {}, {}
    for w, n in counts.items():
        others = [(-counts[v], v) for v in counts if v != w and near(v, w)]
        best = min(others, default=(0, None))
        form[w], n_near[w] = best[1] if -best[0] >= 2 * n else None, len(others)
    docs = spark.createDataFrame(rows, TEXT).withColumns({"word": F.lit("x"), "n": F.lit(0)})
    got = {g.word: g for g in spelling.spelling_variants(docs).collect()}
    assert got.keys() == counts.keys() and sum(f is not None for f in form.values()) > 10
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        assert tuple(got[w]) == (w, form[w], root, n, n_near[w], counts.get(form[w]))


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([(1, None), (2, "a b")], TEXT)).count() == 0
    with pytest.raises(ValueError):
        spelling.spelling_variants(spark.createDataFrame([(1, "a")], TEXT), ratio=1)
