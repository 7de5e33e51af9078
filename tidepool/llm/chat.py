r"""Chat formatting by columnar byte assembly.

A turn becomes ``<|role|>text<|end|>`` and a line feed.  Every ``|`` and
backslash inside a role or text gets a backslash before it, so a control string
in a text stays text, and reading the format back restores it exactly.

A whole batch of turns is formatted at once.  Segment lengths and their running
sum say where each header, text and end mark begins; texts are copied byte by
byte to computed positions of one preallocated buffer, which then is the output
column.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.functions.shipping import ship_by_value
from tidepool.llm.common import slices

ship_by_value(__name__)

OPEN, CLOSE, END = b"<|", b"|>", b"<|end|>\n"
TURN = re.compile(r"<\|([^\\|]*(?:\\.[^\\|]*)*)\|>([^\\|]*(?:\\.[^\\|]*)*)<\|end\|>\n", re.S)


def escaped(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all strings, with a backslash before each control character, and the offsets of each."""
    strings = pa.compute.fill_null(strings.cast(pa.large_binary()), b"")
    _, offsets, data = strings.buffers()
    at = np.frombuffer(offsets, np.int64)[strings.offset:strings.offset + len(strings) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data and at[-1] > at[0] else np.zeros(0, np.uint8)
    at = at - at[0]
    before = np.concatenate([[0], np.cumsum((raw == ord("|")) | (raw == ord("\\")))])
    out = np.full(len(raw) + before[-1], ord("\\"), np.uint8)
    out[np.arange(len(raw)) + before[1:]] = raw
    return out, at + before[at]


def assemble(conversation: np.ndarray, roles: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    """Format turns that stand in order; ``conversation`` has the id of each turn's conversation."""
    role, role_at = escaped(roles)
    text, text_at = escaped(texts)
    turns = len(conversation)
    lengths = np.empty((turns, 5), np.int64)
    lengths[:, 0], lengths[:, 2], lengths[:, 4] = len(OPEN), len(CLOSE), len(END)
    lengths[:, 1], lengths[:, 3] = np.diff(role_at), np.diff(text_at)
    ends = np.cumsum(lengths).reshape(turns, 5)
    begins = ends - lengths
    out = np.empty(int(ends[-1, -1]), np.uint8)
    for column, mark in ((0, OPEN), (2, CLOSE), (4, END)):
        out[begins[:, column][:, None] + np.arange(len(mark))] = np.frombuffer(mark, np.uint8)
    for column, data, at in ((1, role, role_at), (3, text, text_at)):
        out[np.repeat(begins[:, column] - at[:-1], lengths[:, column]) + np.arange(len(data))] = data
    first = np.flatnonzero(np.concatenate([[True], conversation[1:] != conversation[:-1]]))
    offsets = np.append(begins[first, 0], len(out))
    formatted = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets), pa.py_buffer(out)).cast(pa.string())
    # The mask counts characters: bytes that do not continue one.
    characters = np.concatenate([[0], np.cumsum((out & 0xC0) != 0x80)])
    owner = np.repeat(np.arange(len(first)), np.diff(np.append(first, turns)))
    answers = np.flatnonzero(np.array(pa.compute.equal(roles, "assistant").fill_null(False).to_pylist(), bool))
    origin = characters[begins[first[owner[answers]], 0]]
    held = np.searchsorted(answers, np.append(first, turns)).astype(np.int32)
    spans = [pa.ListArray.from_arrays(held, characters[edge[answers, 3]] - origin) for edge in (begins, ends)]
    return pa.RecordBatch.from_arrays([pa.array(conversation[first]), formatted, *spans],
                                      ["conv_id", "formatted", "loss_starts", "loss_ends"])


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, formatted, and the spans to learn from.

    ``turns`` has conv_id, turn, role and text.  Turns are ordered by turn, then
    role and text, NULL first.  NULL roles and texts count as empty; rows that
    repeat are formatted each time; rows without conv_id are left out.
    ``loss_starts`` and ``loss_ends`` (characters, end exclusive) cover the
    text of each assistant turn and nothing else.  A conversation is one value
    and must fit in a task's memory; conversations are spread by conv_id.
    """
    keys = ["conv_id", "turn", "role", "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []  # the last conversation may go on in the next batch
        for batch in slices(batches):
            ids = batch.column("conv_id").to_numpy()
            last = int(np.searchsorted(ids, ids[-1]))
            if last or waiting and waiting[-1].column("conv_id")[-1].as_py() != ids[0]:
                ready = pa.Table.from_batches([*waiting, batch.slice(0, last)]).combine_chunks()
                waiting = []
                yield from flush(ready)
            waiting.append(batch.slice(last))
        if waiting:
            yield from flush(pa.Table.from_batches(waiting).combine_chunks())

    def flush(table: pa.Table) -> Iterator[pa.RecordBatch]:
        for batch in table.to_batches():
            if batch.num_rows:
                yield assemble(batch.column("conv_id").to_numpy(), batch.column("role"), batch.column("text"))

    rows = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), "turn", "role", "text")
    return rows.repartition("conv_id").sortWithinPartitions(*keys).select("conv_id", "role", "text").mapInArrow(
        run, "conv_id long, formatted string, loss_starts array<long>, loss_ends array<long>")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S) if "\\" in text else text


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation."""
    return [(unescape(m[1]), unescape(m[2])) for m in TURN.finditer(formatted)]


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and fingerprint what reads back from the formatted text and its mask."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                back = read_turns(r["formatted"])
                learnt = unescape("".join(r["formatted"][a:b] for a, b in zip(r["loss_starts"], r["loss_ends"])))
                rows.append({
                    "conv_id": r["conv_id"], "n_turns": len(back),
                    "turns_sha256": hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in back).encode()).hexdigest(),
                    "loss_chars": len(learnt), "loss_sha256": hashlib.sha256(learnt.encode()).hexdigest(),
                    "formatted_chars": len(r["formatted"])})
            yield pa.RecordBatch.from_pylist(rows)

    return format_conversations(turns).mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
             "formatted_chars long")
