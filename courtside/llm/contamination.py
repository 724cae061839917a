"""Benchmark passages in training documents, found with one Aho-Corasick automaton."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 10
BLOCK_BYTES = 32 << 20
"""Most item text compiled into one automaton; a larger benchmark is scanned in several blocks."""

_FOLD = bytes(32 if c < 0x30 or 0x3A <= c <= 0x40 or 0x5B <= c <= 0x60 or 0x7B <= c <= 0x7F else c + 32 if 0x41 <= c <= 0x5A else c
              for c in range(256))
"""A-Z to lower case, other ASCII than letters and digits to a space; bytes of other characters stay."""
_WORD = re.compile(rb"[^\x20]+")


def normalised_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_FOLD).split()


def build_automaton(items: list[tuple[object, str | None]], window: int = WINDOW) -> ahocorasick.Automaton:
    """Patterns are ``window`` neighbouring words, or a shorter item's words; values are (words, item ids)."""
    patterns: dict[str, set] = defaultdict(set)
    length: dict[str, int] = {}
    for item, text in items:
        words = normalised_words(text)
        for k in range(max(1, len(words) - window + 1) if words else 0):
            part = words[k : k + window]
            key = f" {b' '.join(part).decode('latin-1')} "
            patterns[key].add(item)
            length[key] = len(part)
    automaton = ahocorasick.Automaton()
    for key, owners in patterns.items():
        automaton.add_word(key, (length[key], tuple(owners)))
    if patterns:
        automaton.make_automaton()
    return automaton


def scan(text: str | None, automaton: ahocorasick.Automaton) -> tuple[int, list[tuple[int, int]], set]:
    """Words in the text, merged ranges of hit words (end exclusive), and items with a hit."""
    words = normalised_words(text)
    ranges: list[tuple[int, int]] = []
    items: set = set()
    if words and len(automaton):
        joined = f" {b' '.join(words).decode('latin-1')} "
        at, seen = 0, -1  # ``seen``: spaces before position ``at``, less one, is a word's number
        for end, (n, owners) in automaton.iter(joined):
            seen += joined.count(" ", at, end + 1)
            at = end + 1
            ranges.append((seen - n, seen))
            items.update(owners)
    merged: list[tuple[int, int]] = []
    for a, b in sorted(ranges):
        if merged and a <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(b, merged[-1][1]))
        else:
            merged.append((a, b))
    return len(words), merged, items


def text_spans(text: str, ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ranges of words as code-point offsets of the original text."""
    data = text.encode("utf-8", "replace")
    found = [m.span() for m in _WORD.finditer(data.translate(_FOLD))]
    starts = np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
    return [(int(starts[found[a][0]]) - 1, int(starts[found[b - 1][1] - 1])) for a, b in ranges]


_SCHEMA = ("id long, digest long, n_words long, hits array<struct<first: long, last: long>>, "
           "spans array<struct<start: long, stop: long>>, items array<string>")


def _scanner(shared):
    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.list_(pa.struct([(a, pa.int64()), (b, pa.int64())])) for a, b in (("first", "last"), ("start", "stop"))]
        for batch in batches:
            counts, hits, spans, items = [], [], [], []
            for text in batch.column(2):
                text = text.as_py()
                n, ranges, found = scan(text, shared.value)
                counts.append(n)
                hits.append([{"first": a, "last": b} for a, b in ranges])
                spans.append([{"start": a, "stop": b} for a, b in text_spans(text, ranges)] if ranges else [])
                items.append(sorted(map(str, found)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counts, pa.int64()), pa.array(hits, kinds[0]), pa.array(spans, kinds[1]),
                 pa.array(items, pa.list_(pa.string()))], ["id", "digest", "n_words", "hits", "spans", "items"])
    return scan_batches


def _merged(parts: F.Column) -> F.Column:
    """Ranges of words with their spans, those that touch or overlap joined into one."""
    def add(done: F.Column, part: F.Column) -> F.Column:
        last = F.try_element_at(done, F.lit(-1))
        joined = F.struct(
            F.struct(last["hits"]["first"].alias("first"), F.greatest(last["hits"]["last"], part["hits"]["last"]).alias("last")).alias("hits"),
            F.struct(last["spans"]["start"].alias("start"), F.greatest(last["spans"]["stop"], part["spans"]["stop"]).alias("stop")).alias("spans"))
        apart = last.isNull() | (part["hits"]["first"] > last["hits"]["last"])
        return F.when(apart, F.array_append(done, part)).otherwise(F.array_append(F.slice(done, 1, F.size(done) - 1), joined))

    return F.aggregate(F.array_sort(parts), F.slice(parts, 1, 0), add)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """Per document: n_words, ranges of hit words, their spans in the original text, and the items hit.

    Words are runs of letters, digits and non-ASCII characters, A-Z
    lower-cased. A window is ``window`` neighbouring words of an item, or a
    shorter item whole; every word inside an occurrence is hit. Null and empty
    texts have no words, items without words never match, and repeated items
    are reported once. Items are compiled in blocks of at most ``BLOCK_BYTES``,
    so neither the driver nor a task holds a benchmark of unbounded size.
    """
    text = F.col(text_col).cast("string")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text).alias("digest"), text.alias("text"))
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text).cast("string").alias("text")).where("item is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    found = None
    for block in range(blocks):
        part = items if blocks == 1 else items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        shared = docs.sparkSession.sparkContext.broadcast(build_automaton([tuple(r) for r in part.collect()], window))
        hits = texts.mapInArrow(_scanner(shared), _SCHEMA)
        found = hits if found is None else found.unionByName(hits)
    if blocks > 1:
        # Rows equal in id and text have equal hits; each comes once per block and gets a row of its own again.
        found = found.groupBy("id", "digest").agg(
            F.max("n_words").alias("n_words"),
            _merged(F.flatten(F.collect_set(F.arrays_zip("hits", "spans")))).alias("merged"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
            (F.count(F.lit(1)) / blocks).cast("int").alias("rows"),
        ).select("id", "digest", "n_words", "merged.hits", "merged.spans", "items", F.explode(F.sequence(F.lit(1), "rows"))).drop("col")
    return found.drop("digest").withColumnRenamed("id", id_col)


def hit_words() -> F.Column:
    """How many words the ranges in ``hits`` cover."""
    start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("end"))
    return F.aggregate("hits", start, lambda s, h: F.struct(
        (s["words"] + F.greatest(F.lit(0).cast("long"), h["last"] - F.greatest(h["first"], s["end"]))).alias("words"),
        F.greatest(s["end"], h["last"]).alias("end")))["words"]
