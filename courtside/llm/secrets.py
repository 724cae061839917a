"""Credentials left in texts, found by one automaton over all rules."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm import buffers
from courtside.llm.automaton import Automaton, compile_rules


@dataclass(frozen=True)
class Rule:
    """``scan`` finds where a secret may be; ``exact`` and ``holds`` settle its span."""

    kind: str
    scan: str
    exact: re.Pattern[bytes]
    holds: Callable[[re.Match[bytes]], bool] = lambda m: True
    fold: bool = False


_KEY = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
RULES = (
    Rule("assign", _KEY + r"[A-Za-z0-9+/_.=-]{12}", re.compile((_KEY + r"([A-Za-z0-9+/_.=-]+)").encode(), re.I),
         lambda m: len(m[2]) >= 12, fold=True),
    Rule("access", r"AKIA[A-Z0-9]{14}", re.compile(rb"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 18),
    Rule("hex", r"[0-9a-f]{16}", re.compile(rb"[0-9a-f]+"), lambda m: len(m[0]) >= 16),
    Rule("private_key", r"-----BEGIN [A-Z\x20]*PRIVATE KEY-----", re.compile(rb"-----BEGIN [A-Z\x20]*PRIVATE KEY-----")),
    Rule("forge_token", r"gh[oprsu]_[A-Za-z0-9]", re.compile(rb"gh[oprsu]_[A-Za-z0-9]+"), lambda m: len(m[0]) >= 24),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]", re.compile(rb"xox[abprs]-[A-Za-z0-9-]{10,}")),
)
"""Kinds in the order in which spans with the same start are listed."""


def find_spans(data: np.ndarray, offsets: np.ndarray, automaton: Automaton, rules=RULES) -> list[list[tuple[int, int, int]]]:
    """Per document (start, rule number, end) in code points, ascending."""
    found: list[list[tuple[int, int, int]]] = [[] for _ in range(len(offsets) - 1)]
    # A line feed after each document keeps matches inside it.
    joined = np.insert(data, offsets[1:], 10)
    offsets = offsets + np.arange(len(offsets))
    ends, bits = automaton.scan(joined)
    if not len(ends):
        return found
    resets = np.flatnonzero(automaton.resets[joined])
    run = np.searchsorted(resets, ends)  # runs between reset bytes; none follows the last line feed
    points = np.r_[0, np.cumsum((joined & 0xC0) != 0x80)]  # code points before each byte
    runs, first = np.unique(run, return_index=True)
    for k, which in zip(runs.tolist(), np.bitwise_or.reduceat(bits, first).tolist(), strict=True):
        begin, end = int(resets[k - 1]) + 1 if k else 0, int(resets[k])
        doc = int(np.searchsorted(offsets, begin, side="right")) - 1
        text, before = joined[begin:end].tobytes(), int(points[offsets[doc]])
        for r, rule in enumerate(rules):
            if which >> r & 1:
                found[doc] += [(int(points[begin + m.start()]) - before, r, int(points[begin + m.end()]) - before)
                               for m in rule.exact.finditer(text) if rule.holds(m)]
    return [sorted(spans) for spans in found]


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, spans) of every document; spans hold kind, start and stop in code points, by start.

    Matches are leftmost and don't overlap within a kind; kinds may overlap.
    Null and empty texts have no spans, and every row is answered, repeated
    ids and null ids too.
    """
    shared = docs.sparkSession.sparkContext.broadcast(compile_rules([(r.scan, r.fold) for r in RULES]))
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in buffers.pieces(batch.column(1)):
                spans = [[{"kind": RULES[r].kind, "start": a, "stop": b} for a, r, b in found]
                         for found in find_spans(data, offsets, shared.value)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, end - row), pa.array(spans, kind)], ["id", "spans"])

    return (
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
        .mapInArrow(scan, "id long, spans array<struct<kind: string, start: long, stop: long>>")
        .withColumnRenamed("id", id_col)
    )
