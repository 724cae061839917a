"""Quality rules: word statistics, and a conditional random field that labels lines.

A linear-chain conditional random field marks every line as content or
boilerplate from its shape and its neighbours; the share of words in content
lines decides whether a document that passes the fixed rules is kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm import buffers
from courtside.llm.samples import labelled_texts

MIN_WORDS = 20
REPEAT_WINDOW = 8
REPEAT_PERCENT = 30
CONTENT_SHARE = 0.5
TRAIN_DOCS = 2000
"""Labelled documents that the line model is fitted on, those with the smallest hashes of their ids."""

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_DIGITS = np.isin(np.arange(256), list(b"0123456789"))
_MARKS = np.isin(np.arange(256), list(b"!?;:_=~^@{}[]()/\\+\"'"))
_STOPS = np.isin(np.arange(256), list(b".,"))
_UPPER = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))
FEATURES = 13


@dataclass
class Measures:
    """Per document: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words; and its lines' features."""

    counts: np.ndarray
    features: np.ndarray
    line_words: np.ndarray
    cuts: np.ndarray


def measure(data: np.ndarray, offsets: np.ndarray) -> Measures:
    docs = len(offsets) - 1
    starts, ends, owner = buffers.words(data, offsets)
    hasher = buffers.Hasher(data)
    hashed = hasher(starts, ends)

    def running(flags: np.ndarray) -> np.ndarray:
        return np.r_[0, np.cumsum(flags)]

    chars = running((data & 0xC0) != 0x80)
    symbols = running(_SYMBOLS[data])
    in_word = chars[ends] - chars[starts]

    # Windows of words that occur twice or more in their document; the document is part of the hash.
    same = owner[: max(0, len(owner) - REPEAT_WINDOW + 1)] == owner[REPEAT_WINDOW - 1 :]
    at = np.flatnonzero(same)
    keys = buffers.mix(buffers.windows(hashed, REPEAT_WINDOW)[at] ^ buffers.mix(owner[at].astype(np.uint64)))
    _, inverse, times = np.unique(keys, return_inverse=True, return_counts=True)
    repeated = at[times[inverse] > 1]
    cover = np.zeros(len(owner) + 1, np.int64)
    np.add.at(cover, repeated, 1)
    np.add.at(cover, repeated + REPEAT_WINDOW, -1)
    covered = np.cumsum(cover[:-1]) > 0

    begin, stop, holder = buffers.lines(data, offsets)
    first, last = np.searchsorted(starts, begin), np.searchsorted(starts, stop)
    n_words = last - first
    full = np.flatnonzero(n_words > 0)
    line_keys = buffers.mix(hasher(begin[full], stop[full]) ^ buffers.mix(holder[full].astype(np.uint64)))
    again = np.ones(len(full), bool)
    again[np.unique(line_keys, return_index=True)[1]] = False
    twice = np.zeros(len(begin), bool)
    twice[full[again]] = True

    counts = np.stack([
        np.bincount(owner, minlength=docs), np.bincount(owner, in_word, minlength=docs).astype(np.int64),
        symbols[offsets[1:]] - symbols[offsets[:-1]], np.bincount(holder, twice, minlength=docs).astype(np.int64),
        np.bincount(owner, covered, minlength=docs).astype(np.int64)], axis=1)

    def per(values: np.ndarray, total: np.ndarray) -> np.ndarray:
        return values / np.maximum(total, 1)

    def share(table: np.ndarray) -> np.ndarray:
        sums = running(table[data])
        return per(sums[stop] - sums[begin], stop - begin)

    stutter = running(np.r_[False, hashed[1:] == hashed[:-1]])
    repeats = running(covered)
    features = np.stack([
        np.ones(len(begin)), n_words == 0, np.minimum(n_words, 40) / 40, n_words < 4,
        np.minimum(per(chars[stop] - chars[begin], n_words), 20) / 20,
        np.minimum(8 * share(_SYMBOLS), 1), np.minimum(8 * share(_MARKS), 1), np.minimum(4 * share(_DIGITS), 1), share(_UPPER),
        np.minimum(8 * share(_STOPS), 1), twice, per(stutter[last] - stutter[first], n_words), per(repeats[last] - repeats[first], n_words),
    ], axis=1).astype(np.float32)
    return Measures(counts, features, n_words, np.searchsorted(holder, np.arange(docs + 1)))


@dataclass
class LineModel:
    """Weights of a line's features for boilerplate (0) and content (1), and of neighbouring labels."""

    weights: np.ndarray
    change: np.ndarray


def _steps(cuts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each line number, the sequences that reach it and the rows of their lines."""
    length = np.diff(cuts)
    order = np.argsort(-length, kind="stable")
    longest = int(length.max()) if len(length) else 0
    active = np.searchsorted(-length[order], -np.arange(longest), side="left")
    for t, n in enumerate(active.tolist()):
        yield order[:n], cuts[order[:n]] + t


def viterbi(features: np.ndarray, cuts: np.ndarray, model: LineModel) -> np.ndarray:
    """The likeliest labels of all lines; ``cuts`` parts them into documents."""
    unary = features @ model.weights.T
    best = np.zeros((len(cuts) - 1, 2))
    back = np.zeros((len(features), 2), np.int8)
    steps = list(_steps(cuts))
    for t, (docs, rows) in enumerate(steps):
        if t:
            ways = best[docs][:, :, None] + model.change
            back[rows] = ways.argmax(1)
            best[docs] = ways.max(1) + unary[rows]
        else:
            best[docs] = unary[rows]
    labels = np.zeros(len(features), np.int8)
    now = best.argmax(1)
    for docs, rows in reversed(steps):
        ended = cuts[docs + 1] - 1 == rows
        now[docs] = np.where(ended, best[docs].argmax(1), now[docs])
        labels[rows] = now[docs]
        now[docs] = back[rows, now[docs]]
    return labels


def fit_lines(features: np.ndarray, cuts: np.ndarray, labels: np.ndarray, rounds: int = 150, rate: float = 0.1) -> LineModel:
    """Maximum likelihood by forward and backward sums, with weight decay (Adam steps)."""
    theta = np.zeros(2 * FEATURES + 4)
    moment, square = np.zeros_like(theta), np.zeros_like(theta)
    steps = list(_steps(cuts))
    inner = np.ones(len(features), bool)
    inner[cuts[:-1][np.diff(cuts) > 0]] = False
    follows = np.flatnonzero(inner)
    seen = np.zeros((2, 2))
    np.add.at(seen, (labels[follows - 1], labels[follows]), 1)
    own = np.stack([features[labels == c].sum(0) for c in (0, 1)])
    for k in range(1, rounds + 1):
        weights, change = theta[:-4].reshape(2, -1), theta[-4:].reshape(2, 2)
        unary = features @ weights.T
        ahead, behind = np.zeros_like(unary), np.zeros_like(unary)
        for t, (_, rows) in enumerate(steps):
            ahead[rows] = unary[rows] + (np.logaddexp.reduce(ahead[rows - 1][:, :, None] + change, axis=1) if t else 0)
        for t in range(len(steps) - 2, -1, -1):
            rows = steps[t + 1][1]
            behind[rows - 1] = np.logaddexp.reduce(change + (unary[rows] + behind[rows])[:, None, :], axis=2)
        both = ahead + behind
        total = np.logaddexp.reduce(both, axis=1)
        chance = np.exp(both - total[:, None])
        pairs = ahead[follows - 1][:, :, None] + change + (unary[follows] + behind[follows])[:, None, :]
        expected = np.exp(pairs - total[follows][:, None, None]).sum(0)
        slope = np.r_[(own - chance.T @ features).reshape(-1), (seen - expected).reshape(-1)] / max(len(features), 1) - 1e-4 * theta
        moment, square = 0.9 * moment + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        theta += rate * moment / (1 - 0.9**k) / (np.sqrt(square / (1 - 0.99**k)) + 1e-8)
    return LineModel(theta[:-4].reshape(2, -1), theta[-4:].reshape(2, 2))


def _line_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, offsets in buffers.pieces(batch.column(1)):
            found = measure(data, offsets)
            lines = [found.features[a:b].tobytes() for a, b in zip(found.cuts[:-1], found.cuts[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, end - row), pa.array(lines, pa.binary())], ["label", "lines"])


def train_line_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     label_col: str = "quality") -> LineModel | None:
    """Fit the line model on all lines of at most ``TRAIN_DOCS`` labelled documents; None without both labels.

    Only documents are labelled. Lines of good ones count as content. Lines of
    poor ones count as boilerplate unless a first model, fitted on the
    documents' labels alone, finds them closer to those of good documents.
    """
    rows = labelled_texts(docs, labels, label_col, TRAIN_DOCS, id_col, text_col).mapInArrow(
        _line_features, "label int, lines binary").collect()
    rows.sort(key=lambda r: (r["label"], r["lines"]))
    if len({r["label"] for r in rows}) < 2:
        return None
    lines = [np.frombuffer(r["lines"], np.float32).reshape(-1, FEATURES) for r in rows]
    cuts = np.r_[0, np.cumsum([len(x) for x in lines])]
    features = np.concatenate(lines)
    good = np.repeat([r["label"] for r in rows], np.diff(cuts))
    alone = fit_lines(features, np.arange(len(features) + 1), good)
    alone.change[:] = 0
    looks = viterbi(features, np.arange(len(features) + 1), alone)
    return fit_lines(features, cuts, np.where(good == 1, 1, looks))


_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def judge_documents(docs: DataFrame, model: LineModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its statistics, ``base_failed``, ``content_share`` and ``kept``.

    Words are runs other than ASCII white space. A document fails the fixed
    rules with fewer than ``MIN_WORDS`` words or more than ``REPEAT_PERCENT``
    per cent of them in repeated windows of ``REPEAT_WINDOW`` words. Null and
    empty texts have no words and fail. Without a model the rules decide.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in buffers.pieces(batch.column(1)):
                found = measure(data, offsets)
                words, repeats = found.counts[:, 0], found.counts[:, 4]
                failed = (words < MIN_WORDS) | (100 * repeats > REPEAT_PERCENT * words)
                share = np.ones(len(words))
                if shared.value is not None:
                    content = np.r_[0, np.cumsum(found.line_words * viterbi(found.features, found.cuts, shared.value))]
                    share = (content[found.cuts[1:]] - content[found.cuts[:-1]]) / np.maximum(words, 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, end - row), *(pa.array(c) for c in found.counts.T), pa.array(failed), pa.array(share),
                     pa.array(~failed & (share >= CONTENT_SHARE))], ["id", *_COUNTS, "base_failed", "content_share", "kept"])

    return (
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
        .mapInArrow(judge, f"id long, {', '.join(f'{c} long' for c in _COUNTS)}, base_failed boolean, content_share double, kept boolean")
        .withColumnRenamed("id", id_col))
