"""Toxicity scores from a bidirectional gated recurrent network with attention pooling.

The network reads windows of words. Each word comes with what is known of it
and of its characters: how much likelier toxic documents are to hold the word,
or its runs of four bytes. A document's score is that of its worst window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.llm import buffers
from courtside.llm.samples import labelled_texts

TRAIN_DOCS = 4000
"""Labelled documents that the network is fitted on, those with the smallest hashes of their ids."""
TRAIN_BYTES = 1 << 24
"""Bytes of all these documents together. Their texts are read whole; where they are long, fewer documents are taken."""
WINDOW = 32
STRIDE = 24
HIDDEN = 8
INPUTS = 4
_GRAMS = 1 << 16
_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


@dataclass
class Words:
    """The words of some documents: hash, first and last byte, owner; and a group for each run of four bytes."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    owner: np.ndarray
    grams: np.ndarray


def read_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    starts, ends, owner = buffers.spans(_LETTERS[data], offsets)
    low = np.r_[_LOWER[data], np.zeros(3, np.uint8)].astype(np.uint32)
    runs = low[:-3] | low[1:-2] << 8 | low[2:-1] << 16 | low[3:] << 24
    return Words(buffers.Hasher(data, fold_case=True)(starts, ends), starts, ends, owner, ((runs * np.uint32(2654435761)) >> 16).astype(np.uint16))


@dataclass
class Evidence:
    """Log ratios of toxic documents among those with a word, or a run of bytes, to those among all."""

    words: np.ndarray
    ratios: np.ndarray
    grams: np.ndarray

    def inputs(self, words: Words) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.words, words.hashes), max(0, len(self.words) - 1))
        known = np.where(self.words[at] == words.hashes, self.ratios[at], 0) if len(self.words) else np.zeros(len(at))
        size = words.ends - words.starts
        sums = np.r_[0, np.cumsum(self.grams[words.grams])]
        # Runs that start in the word and end with it at the latest; a short word has one.
        last = np.maximum(words.starts + 1, words.ends - 3)
        mean = (sums[last] - sums[words.starts]) / (last - words.starts)
        first = self.grams[words.grams[words.starts]] if len(at) else mean
        return np.stack([known, mean, first, np.minimum(size, 16) / 16], axis=1).astype(np.float32)


def _ratios(keys: np.ndarray, toxic: np.ndarray, share: float, least: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of at least ``least`` documents, and their log ratios, drawn towards 0."""
    found, inverse, times = np.unique(keys, return_inverse=True, return_counts=True)
    bad = np.bincount(inverse, toxic, minlength=len(found))
    keep = times >= least
    return found[keep], np.log((bad + 3 * share) / ((times + 3) * share))[keep]


def gather_evidence(words: Words, labels: np.ndarray, chosen: np.ndarray) -> Evidence:
    """Counts each word and run of bytes once per chosen document."""
    share = max(labels[chosen].mean() if chosen.any() else 0.5, 1e-3)
    mine = chosen[words.owner]
    hashes, owner = words.hashes[mine], words.owner[mine]
    once = np.unique(buffers.mix(hashes ^ buffers.mix(owner.astype(np.uint64))), return_index=True)[1]
    known, ratios = _ratios(hashes[once], labels[owner[once]], share)
    last = np.maximum(words.starts + 1, words.ends - 3)[mine]
    count = last - words.starts[mine]
    at = np.repeat(words.starts[mine] - (np.cumsum(count) - count), count) + np.arange(int(count.sum()))
    each = np.unique(np.repeat(words.owner[mine], count) * _GRAMS + words.grams[at])
    grams = np.zeros(_GRAMS)
    found, values = _ratios(each % _GRAMS, labels[each // _GRAMS], share)
    grams[found] = values
    return Evidence(known, ratios, grams)


def window_starts(owner: np.ndarray, docs: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, number of words and document of overlapping windows that cover every word."""
    cuts = np.searchsorted(owner, np.arange(docs + 1))
    count = np.diff(cuts)
    each = np.where(count > 0, 1 + np.maximum(0, -(-(count - WINDOW) // STRIDE)), 0)
    doc = np.repeat(np.arange(docs), each)
    turn = np.arange(len(doc)) - np.repeat(np.cumsum(each) - each, each)
    start = np.minimum(turn * STRIDE, np.maximum(0, count[doc] - WINDOW))
    return cuts[doc] + start, np.minimum(count[doc], WINDOW), doc


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """Two gated recurrent layers, one per direction, pooled by attention into one logit."""

    def __init__(self, seed: int = 7):
        draw = np.random.default_rng(seed)
        h = HIDDEN
        self.p = {f"{k}{d}": (draw.standard_normal(s) * 0.3).astype(np.float32) for d in (0, 1)
                  for k, s in (("x", (INPUTS, 3 * h)), ("h", (h, 3 * h)), ("b", (3 * h,)))}
        self.p |= {"look": (draw.standard_normal(2 * h) * 0.3).astype(np.float32), "out": (draw.standard_normal(2 * h) * 0.3).astype(np.float32),
                   "bias": np.full(1, -1, np.float32)}
        self.moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.p.items()}
        self.steps = 0

    def forward(self, x: np.ndarray, size: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Logits of windows: ``x`` is (word, window, input), ``size`` their words. ``keep`` gets what learning needs."""
        length, n, _ = x.shape
        h = HIDDEN
        states = np.zeros((length, n, 2 * h), np.float32)
        full = bool((size == length).all())
        for d in (0, 1):
            into, over = x @ self.p[f"x{d}"] + self.p[f"b{d}"], self.p[f"h{d}"]
            state = np.zeros((n, h), np.float32)
            for t in range(length) if d == 0 else range(length - 1, -1, -1):
                own = state @ over
                gates = _sigmoid(into[t, :, : 2 * h] + own[:, : 2 * h])
                new = np.tanh(into[t, :, 2 * h :] + gates[:, h:] * own[:, 2 * h :])
                after = new + gates[:, :h] * (state - new)
                if not full:
                    after = np.where((t < size)[:, None], after, state)
                if keep is not None:
                    keep.append((d, t, state, gates, new, own[:, 2 * h :]))
                states[t, :, d * h : (d + 1) * h] = state = after
        look = states @ self.p["look"]
        if not full:
            look = np.where(np.arange(length)[:, None] < size, look, -1e9)
        share = np.exp(look - look.max(0))
        share /= share.sum(0)
        pooled = (share[:, :, None] * states).sum(0)
        if keep is not None:
            keep.append((states, share, pooled))
        return pooled @ self.p["out"] + self.p["bias"][0]

    def learn(self, x: np.ndarray, size: np.ndarray, label: np.ndarray, rate: float = 0.01) -> None:
        """One Adam step on the windows' log loss, by back-propagation through time."""
        keep: list = []
        error = ((_sigmoid(self.forward(x, size, keep)) - label) / len(label)).astype(np.float32)
        states, share, pooled = keep.pop()
        h = HIDDEN
        slope = {k: np.zeros_like(v) for k, v in self.p.items()}
        slope["out"], slope["bias"] = error @ pooled, error.sum(keepdims=True)
        into = error[:, None] * self.p["out"]
        weigh = (states * into).sum(2)
        weigh = share * (weigh - (share * weigh).sum(0))
        slope["look"] = np.einsum("tn,tnh->h", weigh, states)
        down = share[:, :, None] * into + weigh[:, :, None] * self.p["look"]
        later, direction = np.zeros((len(label), h), np.float32), None
        for d, t, state, gates, new, own in reversed(keep):
            if d != direction:
                later, direction = np.zeros_like(later), d
            later = later + down[t, :, d * h : (d + 1) * h]
            held = (t < size)[:, None]
            now, past = np.where(held, later, 0), np.where(held, 0, later)
            update, reset = gates[:, :h], gates[:, h:]
            d_new = now * (1 - update) * (1 - new**2)
            d_update = now * (state - new) * update * (1 - update)
            d_reset = d_new * own * reset * (1 - reset)
            outer = np.concatenate([d_update, d_reset, d_new], axis=1)
            inner = np.concatenate([d_update, d_reset, d_new * reset], axis=1)
            slope[f"x{d}"] += x[t].T @ outer
            slope[f"b{d}"] += outer.sum(0)
            slope[f"h{d}"] += state.T @ inner
            later = past + now * update + inner @ self.p[f"h{d}"].T
        self.steps += 1
        for k, g in slope.items():
            a, b = self.moments[k]
            a += 0.1 * (g - a)
            b += 0.001 * (g * g - b)
            self.p[k] = (self.p[k] - rate * (a / (1 - 0.9**self.steps)) / (np.sqrt(b / (1 - 0.999**self.steps)) + 1e-8)).astype(np.float32)


@dataclass
class Scorer:
    evidence: Evidence
    network: Network
    share: float

    def logits(self, inputs: np.ndarray, start: np.ndarray, size: np.ndarray, batch: int = 2048) -> np.ndarray:
        out = np.zeros(len(start), np.float32)
        # Short windows go together, so that the others need no mask.
        order = np.argsort(size, kind="stable")
        short = int(np.searchsorted(size[order], WINDOW))
        for part in [order[a : a + batch] for low, high in ((0, short), (short, len(order))) for a in range(low, high, batch) if a < high]:
            part = part if len(part) == 0 or size[part[0]] == WINDOW else part[size[part] < WINDOW]
            out[part] = self.network.forward(_take(inputs, start[part], size[part]), size[part])
        return out

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """One score per document; without words it is the share of toxic documents in training."""
        docs = len(offsets) - 1
        words = read_words(data, offsets)
        start, size, doc = window_starts(words.owner, docs)
        best = np.full(docs, np.log(self.share / (1 - self.share)))
        if len(doc):
            first = np.flatnonzero(np.r_[True, doc[1:] != doc[:-1]])
            best[doc[first]] = np.maximum.reduceat(self.logits(self.evidence.inputs(words), start, size), first)
        return _sigmoid(best)


def _take(inputs: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    return inputs[np.minimum(start + np.arange(WINDOW)[:, None], start + size - 1)]


def fit_scorer(texts: list[str | None], labels: np.ndarray, rounds: int = 4, batch: int = 128) -> Scorer:
    """Evidence and network from labelled texts. Only whole texts are labelled, so a
    round trains on the window of each that scores highest by then. Evidence comes
    from the other half of the texts, since a text's own words would give it away."""
    data, offsets = buffers.text_arrays(pa.array(texts, pa.string()))
    words = read_words(data, offsets)
    start, size, doc = window_starts(words.owner, len(texts))
    half = np.arange(len(texts)) % 2 == 0
    inputs = np.where(half[words.owner][:, None], gather_evidence(words, labels, ~half).inputs(words), gather_evidence(words, labels, half).inputs(words))
    scorer = Scorer(gather_evidence(words, labels, np.ones(len(texts), bool)), Network(), float(np.clip(labels.mean(), 0.01, 0.49)))
    if not len(doc):
        return scorer
    first = np.flatnonzero(np.r_[True, doc[1:] != doc[:-1]])
    level = inputs[_take(np.arange(len(inputs))[:, None], start, size)[:, :, 0]][:, :, :3].clip(0).sum((0, 2))
    draw = np.random.default_rng(11)
    for _ in range(rounds):
        order = np.lexsort((-level, doc))
        best = draw.permutation(order[first])
        for a in range(0, len(best), batch):
            part = best[a : a + batch]
            scorer.network.learn(_take(inputs, start[part], size[part]), size[part], labels[doc[part]])
        level = scorer.logits(inputs, start, size)
    return scorer


def train_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> Scorer | None:
    """Fit on the whole texts of at most ``TRAIN_DOCS`` rows of ``labels`` and ``TRAIN_BYTES`` bytes; None without any."""
    rows = labelled_texts(docs, labels, label_col, TRAIN_DOCS, id_col, text_col)
    # One task orders the few chosen rows.
    so_far = Window.partitionBy(F.lit(0)).orderBy(F.xxhash64("text"), "label").rowsBetween(Window.unboundedPreceding, 0)
    taken = F.sum(F.coalesce(F.octet_length("text"), F.lit(0))).over(so_far)
    rows = rows.withColumn("taken", taken).where(F.col("taken") <= TRAIN_BYTES).select("label", "text").collect()
    if not rows:
        return None
    rows.sort(key=lambda r: (r["text"] or "", r["label"]))
    return fit_scorer([r["text"] for r in rows], np.array([r["label"] for r in rows], np.float32))


def score_toxicity(docs: DataFrame, scorer: Scorer | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) of every document, from 0 to 1; all windows of the whole text are scored.

    Null and empty texts get the share of toxic documents in training. Without
    a scorer every score is 0. Repeated and null ids are answered row by row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(scorer)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in buffers.pieces(batch.column(1)):
                scores = shared.value.scores(data, offsets) if shared.value else np.zeros(end - row)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, end - row), pa.array(scores.astype(float))], ["id", "score"])

    return (
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
        .mapInArrow(score, "id long, score double").withColumnRenamed("id", id_col))
