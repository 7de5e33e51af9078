"""Personal data in texts: fixed patterns plus a linear-chain conditional random field.

Patterns find e-mail addresses, IP addresses, card numbers and international
phone numbers.  The random field adds what they miss, such as local phone
numbers.  It labels words by their shape and neighbours and is trained from a
small labelled table.  Only words with a digit or an at sign can be personal
data; all others are fixed as outside, which splits the chain exactly there.
What remains are short runs of words, decoded together by Viterbi in numpy.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.shipping import ship_by_value
from tidepool.llm.common import in_small_batches, schema_with, slices
from tidepool.sources.tables import read_table

ship_by_value(__name__)

KINDS = ("email", "ip", "card", "phone")
LABELS = ("O", *(f"{edge}-{kind}" for kind in KINDS for edge in "BI"))
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
HIT = re.compile(r"[0-9@][^\x20\x09-\x0D]*")
BLANK = "\x20\x09\x0a\x0b\x0c\x0d"
NOT_DIGIT = re.compile(r"[^0-9]")

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        n = int(c) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns by kind, then start."""
    found: list[Span] = []
    end = 0
    at = text.find("@")
    while at >= 0:
        # The address begins where the run of permitted characters before the at sign does.
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (m := DOMAIN.match(text, at)):
            found.append(("email", start, end := m.end()))
        at = text.find("@", max(at + 1, end))
    if not HIT.search(text):
        return found
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = NOT_DIGIT.sub("", m[0]) if m.end() - m.start() < 40 else ""
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 8 <= len(NOT_DIGIT.sub("", m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


def runs(text: str) -> list[list[tuple[int, int]]]:
    """Runs of neighbouring words that hold a digit or an at sign, as word spans."""
    found: list[list[tuple[int, int]]] = []
    last = 0
    for m in HIT.finditer(text):
        start = m.start()
        while start > last and text[start - 1] not in BLANK:
            start -= 1
        if found and start - last <= 3 and not text[last:start].strip(BLANK):
            found[-1].append((start, m.end()))
        else:
            found.append([(start, m.end())])
        last = m.end()
    return found


def shape(word: str) -> str:
    """Character classes: A, a, digits one by one, other characters as they are; letters shortened."""
    kept = re.sub(r"[^\W\d_]+", lambda m: "A" if m[0].isupper() else "a", word[:40].strip(".,;:!?#$%&*\"'"))
    return re.sub(r"[0-9]", "9", kept)


def features(text: str, run: list[tuple[int, int]]) -> list[list[str]]:
    """Features of each word of a run."""
    before = re.findall(r"[^\W\d_]+", text[max(0, run[0][0] - 24):run[0][0]])
    context = before[-1].lower() if before else ""
    shapes = [shape(text[a:b]) for a, b in run]
    out = []
    for i, (a, b) in enumerate(run):
        digits = sum(map(str.isdigit, text[a:min(b, a + 60)]))
        out.append([
            "bias", f"shape {shapes[i]}", f"outline {re.sub('9+', '9', shapes[i])}", f"digits {min(digits, 20)}",
            f"previous {shapes[i - 1] if i else '^'}", f"next {shapes[i + 1] if i + 1 < len(run) else '$'}",
            f"word {context}" if i == 0 else "inside", f"sign {'@' in text[a:b]} {text[a] in '+('}"])
    return out


@dataclass
class ChainModel:
    """Feature weights per label (row 0 for unseen features) and transition weights with a start and end row."""

    index: dict[str, int]
    emit: np.ndarray
    step: np.ndarray

    def rows(self, words: list[list[str]]) -> np.ndarray:
        return np.array([[self.index.get(f, 0) for f in w] for w in words], np.int64)


def by_length(sequences: list[np.ndarray]) -> Iterator[np.ndarray]:
    """Positions of equally long sequences."""
    lengths = np.array([len(s) for s in sequences])
    for n in np.unique(lengths):
        yield np.flatnonzero(lengths == n)


def decode(model: ChainModel, sequences: list[np.ndarray]) -> list[np.ndarray]:
    """Best label path of every sequence, all of one length at a time."""
    out: list[np.ndarray] = [np.zeros(0, np.int64)] * len(sequences)
    labels = len(LABELS)
    for group in by_length(sequences):
        emit = model.emit[np.stack([sequences[i] for i in group])].sum(axis=2)
        score, back = model.step[labels, :labels] + emit[:, 0], []
        for t in range(1, emit.shape[1]):
            ways = score[:, :, None] + model.step[:labels, :labels]
            back.append(ways.argmax(axis=1))
            score = ways.max(axis=1) + emit[:, t]
        path = [(score + model.step[:labels, labels]).argmax(axis=1)]
        for b in reversed(back):
            path.append(b[np.arange(len(group)), path[-1]])
        for i, p in zip(group, np.stack(path[::-1], axis=1)):
            out[i] = p
    return out


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


def train(examples: list[tuple[str, list[Span]]], passes: int = 150, rate: float = 0.1,
          penalty: float = 1e-3) -> ChainModel:
    """Fit by gradient ascent on the log-likelihood, with forward and backward sums per run length."""
    words, truth = [], []
    for text, spans in examples:
        for run in runs(text):
            words.append(features(text, run))
            tags, open_span = [], None
            for a, b in run:
                span = next((s for s in spans if s[1] < b and a < s[2]), None)
                tags.append(0 if span is None else LABELS.index(f"{'I' if span == open_span else 'B'}-{span[0]}"))
                open_span = span
            truth.append(np.array(tags))
    names = sorted({f for w in words for x in w for f in x})
    labels = len(LABELS)
    model = ChainModel({f: i + 1 for i, f in enumerate(names)}, np.zeros((len(names) + 1, labels)),
                       np.zeros((labels + 1, labels + 1)))
    groups = []
    sequences = [model.rows(w) for w in words]
    for group in by_length(sequences):
        groups.append((np.stack([sequences[i] for i in group]), np.stack([truth[i] for i in group])))
    squares = [np.full_like(model.emit, 1e-6), np.full_like(model.step, 1e-6)]
    for _ in range(passes):
        to_emit, to_step = -penalty * model.emit, -penalty * model.step
        step = model.step[:labels, :labels]
        for rows, tags in groups:
            emit = model.emit[rows].sum(axis=2)
            length = emit.shape[1]
            ahead, behind = [model.step[labels, :labels] + emit[:, 0]], [np.tile(model.step[:labels, labels],
                                                                               (len(rows), 1))]
            for t in range(1, length):
                ahead.append(log_sum(ahead[-1][:, :, None] + step, 1) + emit[:, t])
                behind.append(log_sum(step + (emit[:, length - t] + behind[-1])[:, None, :], 2))
            behind.reverse()
            total = log_sum(ahead[-1] + model.step[:labels, labels], 1)
            for t in range(length):
                gap = np.eye(labels)[tags[:, t]] - np.exp(ahead[t] + behind[t] - total[:, None])
                np.add.at(to_emit, rows[:, t], gap[:, None, :])
                if t == 0:
                    to_step[labels, :labels] += gap.sum(axis=0)
                if t == length - 1:
                    to_step[:labels, labels] += gap.sum(axis=0)
                else:
                    pair = np.exp(ahead[t][:, :, None] + step + (emit[:, t + 1] + behind[t + 1])[:, None, :]
                                  - total[:, None, None])
                    to_step[:labels, :labels] -= pair.sum(axis=0)
                    np.add.at(to_step, (tags[:, t], tags[:, t + 1]), 1.0)
        for weights, gradient, square in zip((model.emit, model.step), (to_emit, to_step), squares):
            square += gradient ** 2
            weights += rate * gradient / np.sqrt(square)
    return model


def example_table(seed: int = 0) -> list[tuple[str, list[Span]]]:
    """A small labelled table.  All numbers, names and sentences are invented from a rule.

    ``{kind:form}`` marks personal data; 9 stands for any digit, x for a name.
    """
    forms = (
        "call {phone:(999) 999-9999} today", "phone {phone:999-999-9999} or", "tel {phone:099 9999 9999}",
        "mobile {phone:099 999 9999}", "call {phone:+99 999 999 999} now", "fax {phone:(099) 9999-9999}",
        "{phone:+9 (999) 999-9999}", "number {phone:+9 999-999-9999}", "ring {phone:999.999.9999} soon",
        "write to {email:x.99@x9.x.x}", "mail {email:x@x.x}", "contact {email:x_x9@x-x.x} please", "{email:x9@x.x}",
        "from {ip:99.999.99.999} came", "host {ip:999.999.99.9}", "address {ip:99.9.99.99}",
        "card {card:9999 9999 9999 9999} expires", "card {card:9999-9999-9999-9999}", "pay {card:9999.9999.9999.9999}",
        "order 99999999 was sent", "in 9999 there were 99 of them", "on 9999-99-99 at 99:99", "costs 99.99 or 999.99",
        "version 9.9.9 of 9999", "9. first 9. second", "page 99, line 999.", "id 9999999999999999 of the row",
        "number 9999999999999999", "key = 9x99x9999x999x99", "token \"99x9x99999x99x9\"", "9.9.", "99.", "A99A9A",
        "see @x and @x9", "from 99 to 999 in 9999", "9 9 9 9 9", "999 999 999 items", "table 9 99 999 9999",
        "code 999-99 and 99/99", "isbn 999-9-999-99999-9", "9,999,999 people", "99% of 99", "step 9) then 99)",
        "9999999999", "ratio 9:99", "99999 99999", "was 999999999999 once", "room 999 999 9999 9999 99", "x99x 9x9 x9",
    )
    random = np.random.default_rng(seed)
    name = lambda: "".join(random.choice(list("aeinorstl"), random.integers(2, 8)))
    table = []
    for form in forms * 8:
        text, spans, kind = name() + " ", [], None
        for part in re.split(r"(\{\w+:|\})", form):
            if part.endswith(":") and part.startswith("{"):
                kind, start = part[1:-1], len(text)
            elif part == "}":
                spans.append((kind, start, len(text)))
            else:
                text += "".join(str(random.integers(10)) if c == "9" else c for c in
                                re.sub(r"\bx|x\b|(?<=\d)x(?=\d)", lambda m: name(), part))
        table.append((f"{text} {name()}", spans))
    return table


def add_spans(texts: list[str], model: ChainModel) -> list[list[tuple[str, int, int, bool]]]:
    """All spans of each text by kind, then start; the last field tells the fixed patterns' own."""
    found = [[(*s, True) for s in pattern_spans(t)] for t in texts]
    places, sequences = [], []
    for i, text in enumerate(texts):
        for run in runs(text):
            places.append((i, run))
            sequences.append(model.rows(features(text, run)))
    for (i, run), path in zip(places, decode(model, sequences)):
        if not path.any():
            continue
        groups: list[list] = []
        last = 0
        for (a, b), label in zip(run, path):
            if label and (label % 2 or not groups or groups[-1][0] != (label - 1) // 2 or groups[-1][3] != last):
                groups.append([(label - 1) // 2, a, b, b])
            elif label:
                groups[-1][2:] = [b, b]
            last = b
        for kind, a, b, _ in groups:
            while a < b and not (texts[i][a].isalnum() or texts[i][a] in "(+"):
                a += 1
            while b > a and not texts[i][b - 1].isalnum():
                b -= 1
            if a < b and not any(a < e and s < b for _, s, e, own in found[i] if own):
                found[i].append((KINDS[kind], a, b, False))
    return [sorted(f, key=lambda s: (KINDS.index(s[0]), s[1])) for f in found]


SPANS = "array<struct<kind:string,start:int,stop:int,by_pattern:boolean>>"


def find_personal_data(docs: DataFrame, model: ChainModel | None = None, name: str = "pii") -> DataFrame:
    """Add a column ``name`` to ``docs``: all spans of each whole text by kind, then start (characters, end exclusive).

    NULL and empty texts have none.  A column of that name is replaced.
    Without a model one is trained from ``example_table``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model or train(example_table()))
    kept = in_small_batches(docs).drop(name)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32()),
                               ("by_pattern", pa.bool_())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = add_spans([t or "" for t in batch.column("text").to_pylist()], shared.value)
            rows = [[dict(zip(("kind", "start", "stop", "by_pattern"), s)) for s in f] for f in found]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rows, kind)], [*batch.schema.names, name])

    return kept.mapInArrow(run, schema_with(kept, **{name: SPANS}))


def _masked(text: str | None, found: list[tuple]) -> str | None:
    """``text`` with each of its spans (kind, start, stop, ...) replaced; of overlapping ones the first and longest."""
    if not text or not found:
        return text
    parts, at = [], 0
    for kind, start, stop, *_ in sorted(found, key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, stop)
    return "".join(parts) + text[at:]


def mask_personal_data(docs: DataFrame, model: ChainModel | None = None) -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind in brackets, such as ``[email]``.

    Spans are found and replaced in one pass, so a task keeps one Python worker.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model or train(example_table()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text").to_pylist()
            found = add_spans([t or "" for t in texts], shared.value)
            at = batch.schema.get_field_index("text")
            field = batch.schema.field(at)
            yield batch.set_column(at, field, pa.array(map(_masked, texts, found), field.type))

    return in_small_batches(docs).mapInArrow(run, docs.schema)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Per document: pattern matches per kind, their fingerprint, and all spans in text form."""
    found = find_personal_data(read_table(spark, root, "documents").select("doc_id", "text"))
    base = F.filter("pii", lambda s: s["by_pattern"])
    kinds = F.transform(base, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(_joined(base), 256).alias("base_sha256"),
                        _joined(F.col("pii")).alias("spans"))
