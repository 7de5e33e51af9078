"""All stages in a row over a small made-up corpus."""

from __future__ import annotations

import os
import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    r = random.Random(3)
    parts = {"aa": ["the", "ing", "of", "and"], "bb": ["que", "eau", "les", "ez"]}
    word = lambda lang: "".join(r.choice(parts[lang]) for _ in range(r.randrange(1, 5)))
    rows = [(i, " ".join(word(lang) for _ in range(100)), lang, "web", 0) for i in range(200) for lang in [r.choice(["aa", "bb"])]]
    rows += [(300, rows[0][1] + " more", rows[0][2], "web", 0), (301, rows[0][1], None, "web", 0), (302, "12 .. 3", None, "web", 0),
             (303, None, None, "web", 0), (304, " ".join(word("aa") for _ in range(50)) + " jo@example.com", "aa", "web", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    # Copies of document 0 go, as do texts without a language.  One source is its own target, so all others are drawn.
    assert sorted({p["doc_id"] for p in packed}) == [*range(200), 304]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found = {p["doc_id"]: bytes(p["ids"]) for p in packed}
    ids = lambda text: np.array(tokenizer.encode(text, add_special_tokens=False).ids + [1], "<u4").tobytes()
    assert all(found[i] == ids(text) for i, text, *_ in rows[:200])
    masked = tokenizer.decode(np.frombuffer(found[304], "<u4")[:-1].tolist())
    assert "jo@" not in masked and "example" not in masked
    ends = {}
    for p in sorted(packed, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == ends.get(p["sequence_id"], 0)
        ends[p["sequence_id"]] = p["offset"] + p["length"]
    assert max(ends.values()) <= 4096
