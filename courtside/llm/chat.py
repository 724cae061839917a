"""Conversations as training windows of a token budget, cut at turns.

Every window opens with the conversation's system turn, repeats a little
history and then goes on where the last one ended. Only assistant texts that
no earlier window held are under the loss mask.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.bpe import PATTERN, read_ranks

BUDGET = 1024
"""Tokens of a window. A turn that is longer by itself is a window over budget, never cut."""
HISTORY = 256
"""Most tokens of earlier turns that a window repeats."""

_TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.S)


def escape(text: str) -> str:
    r"""No ``<|`` stays: ``<|`` becomes ``<\|``, ``<\|`` becomes ``<\\|`` and so on."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _unrole(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(text))


def format_turn(role: str, text: str) -> str:
    return f"<|im_start|>{_role(role)}\n{escape(text)}<|im_end|>\n"


def read_turns(window: str) -> list[tuple[str, str]]:
    return [(_unrole(role), unescape(text)) for role, text in _TURN.findall(window)]


class _Windows:
    """Windows of one conversation, from its turns in order; holds no more than a window and its history."""

    def __init__(self, budget: int, history: int):
        self.budget, self.history = budget, history
        self.number = 0
        self.system: tuple[str, str, int] | None = None
        self.past: list[tuple[str, str, int]] = []
        self.turns: list[tuple[str, str, int]] = []
        self.sums = [0]  # prefix sums of the fresh turns' tokens

    def _repeated(self) -> list[tuple[str, str, int]]:
        """The system turn and as many last turns before the window as ``history`` allows."""
        fixed = [self.system] if self.system and self.number else []
        sums = np.cumsum([t[2] for t in reversed(self.past)])
        count = int(np.searchsorted(sums, self.history, side="right"))
        return fixed + self.past[len(self.past) - count :]

    def add(self, role: str, text: str, tokens: int) -> Iterator[dict]:
        turn = (role, text, tokens)
        if self.turns and sum(t[2] for t in self._repeated()) + self.sums[-1] + tokens > self.budget:
            yield self.close()
        self.turns.append(turn)
        self.sums.append(self.sums[-1] + tokens)

    def close(self) -> dict:
        repeated = self._repeated()
        # History gives way when a long fresh turn needs the room.
        while len(repeated) > bool(self.system and self.number) and sum(t[2] for t in repeated) + self.sums[-1] > self.budget:
            repeated.pop(bool(self.system and self.number))
        parts, loss, at = [], [], 0
        for k, (role, text, _) in enumerate([*repeated, *self.turns]):
            part = format_turn(role, text)
            if role == "assistant" and k >= len(repeated):
                loss.append({"start": at + len(part) - len(escape(text)) - len("<|im_end|>\n"), "stop": at + len(part) - len("<|im_end|>\n")})
            parts.append(part)
            at += len(part)
        window = {"window": self.number, "repeated": len(repeated), "tokens": sum(t[2] for t in repeated) + self.sums[-1],
                  "text": "".join(parts), "loss": loss}
        if not self.number and self.turns[0][0] == "system":
            self.system = self.turns[0]
        self.past = [t for t in [*self.past, *self.turns] if t is not self.system]
        sums = np.cumsum([t[2] for t in reversed(self.past)])
        self.past = self.past[len(self.past) - int(np.searchsorted(sums, self.history, side="right")) :]
        self.turns, self.sums, self.number = [], [0], self.number + 1
        return window


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
_WINDOW = [("conv", pa.int64()), ("window", pa.int64()), ("repeated", pa.int32()), ("tokens", pa.int64()), ("text", pa.string()), ("loss", _SPANS)]


def chat_windows(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
                 budget: int = BUDGET, history: int = HISTORY, ranks: dict[bytes, int] | None = None) -> DataFrame:
    """(conversation, window, repeated, tokens, text, loss): formatted windows of every conversation.

    Turns follow ``turn``; ties follow role and text, and repeated rows are
    turns of their own. Null roles and texts are empty, and null turns come
    first. ``repeated`` counts the turns at a window's start that an earlier
    window held; ``loss`` marks target texts in code points. Control strings
    within texts are escaped, see ``escape``.

    A task streams its conversations in order, so one of any length needs no
    more memory than a window.
    """
    shared = turns.sparkSession.sparkContext.broadcast(ranks or read_ranks())

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tiktoken.Encoding("chat", pat_str=PATTERN, mergeable_ranks=shared.value, special_tokens={})
        last: tuple | None = None
        now = _Windows(budget, history)
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if last != (row["conv"],):
                    if last:
                        out.append({"conv": last[0], **now.close()})
                    last, now = (row["conv"],), _Windows(budget, history)
                tokens = len(encoder.encode_ordinary(format_turn(row["role"], row["text"])))
                out += [{"conv": row["conv"], **w} for w in now.add(row["role"], row["text"], tokens)]
            yield pa.RecordBatch.from_pylist(out, pa.schema(_WINDOW))
        if last:
            yield pa.RecordBatch.from_pylist([{"conv": last[0], **now.close()}], pa.schema(_WINDOW))

    ordered = (
        turns.select(F.col(conv_col).cast("long").alias("conv"), F.col(turn_col).alias("turn"),
                     *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(a) for c, a in ((role_col, "role"), (text_col, "text"))))
        .repartition("conv").sortWithinPartitions("conv", "turn", "role", "text").select("conv", "role", "text"))
    return ordered.mapInArrow(
        windows, "conv long, window long, repeated int, tokens long, text string, loss array<struct<start: long, stop: long>>"
    ).withColumnRenamed("conv", conv_col)


_REPORT = [("conv", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()),
           ("formatted_chars", pa.int64()), ("n_windows", pa.int64()), ("most_tokens", pa.int64())]


def read_back(windows: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """Per conversation what its windows hold: turns, targets and sizes, with digests of both texts."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: tuple | None = None
        counts, turns, loss = [0] * 5, hashlib.sha256(), hashlib.sha256()

        def report() -> dict:
            return dict(zip([n for n, _ in _REPORT], [last[0], counts[0], turns.hexdigest(), counts[1], loss.hexdigest(), *counts[2:]], strict=True))

        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if last != (row["conv"],):
                    if last:
                        out.append(report())
                    last, counts, turns, loss = (row["conv"],), [0] * 5, hashlib.sha256(), hashlib.sha256()
                for role, text in read_turns(row["text"])[row["repeated"] :]:
                    counts[0] += 1
                    turns.update(f"{role}\n{text}\n".encode())
                for span in row["loss"]:
                    target = unescape(row["text"][span["start"] : span["stop"]])
                    counts[1] += len(target)
                    loss.update(target.encode())
                counts[2] += len(row["text"])
                counts[3] += 1
                counts[4] = max(counts[4], row["tokens"])
            yield pa.RecordBatch.from_pylist(out, pa.schema(_REPORT))
        if last:
            yield pa.RecordBatch.from_pylist([report()], pa.schema(_REPORT))

    ordered = windows.withColumnRenamed(conv_col, "conv").repartition("conv").sortWithinPartitions("conv", "window")
    names = {pa.int64(): "long", pa.string(): "string"}
    return ordered.mapInArrow(read, ", ".join(f"{n} {names[k]}" for n, k in _REPORT)).withColumnRenamed("conv", conv_col)
