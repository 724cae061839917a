"""Personal data in texts: weak labelers vote, and a classifier learns from their weighed votes.

Candidates come from patterns. Labelers (format, gazetteer, surroundings) vote
for or against each one or abstain. Expectation-maximisation over all votes
estimates how reliable every labeler is; the resulting labels train a logistic
classifier on the candidates' own features. Addresses, numbers and cards that
satisfy their format stay in any case; the classifier decides about the rest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.session import cut_lineage

KINDS = ("email", "ip", "card", "phone", "iban", "national_id", "person", "hidden_email")
"""The first four have a fixed definition; the order lists spans of different kinds."""
SURE = 4

_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Titles before a person's name in English, German, French and Spanish.
_TITLES = "Mr Mrs Ms Dr Prof Herr Frau Monsieur Madame Señor Señora Don Doña".split()
_LOOSE = (
    ("iban", re.compile(r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b")),
    ("national_id", re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")),
    ("person", re.compile(rf"\b(?:{'|'.join(_TITLES)})\b\.?\x20[^\W\d_][\w'-]+(?:\x20[^\W\d_][\w'-]+)?")),
)
_SPELLED_AT = re.compile(r"[\[(]\x20?at\x20?[\])]\x20?[\w-]+(?:\x20?[\[(.]\x20?(?:dot\x20?[\])]\x20?)?[\w-]+)+")
# Common given names in the corpus languages, two-letter codes of countries that issue IBANs, and frequent top-level domains.
_NAMES = frozenset("James John Mary Anna Maria Peter Paul Thomas Michael Sarah Laura Julia Hans Klaus Pierre Marie Jean Claire José Juan Carmen Luis".split())
_COUNTRIES = frozenset("AT BE CH CZ DE DK ES FI FR GB GR HU IE IT LU NL NO PL PT SE".split())
_DOMAINS = frozenset("com org net edu gov de fr es uk eu io".split())
_CUES = re.compile(r"\b(?:name|call|phone|tel|mail|contact|iban|account|konto|ssn|social|security|id|signed|von|nom|nombre|cuenta)\b", re.I)
_AGAINST = re.compile(r"\b(?:version|order|serial|isbn|part|item|sku|page|figure|table|model)\b", re.I)
AROUND = 40
"""Characters before a candidate in which the surroundings are read."""


def passes_luhn(digits: str) -> bool:
    total = sum(int(c) for c in digits[-1::-2]) + sum(sum(divmod(2 * int(c), 10)) for c in digits[-2::-2])
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of addresses and numbers that satisfy their format, by kind and start."""
    found = []
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        host = _HOST.match(text, at + 1) if start < at else None
        if host:
            found.append((0, start, host.end()))
        done = host.end() if host else at + 1
        at = text.find("@", done)
    found += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m[0].split("."))]
    found += [(2, *m.span()) for m in _CARD.finditer(text) if m.end() - m.start() >= 13 and 13 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d)]
    found += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


def hidden_addresses(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of addresses with a spelt-out at sign. The name is read backwards from it, so long dotted texts take one pass."""
    found, done = [], 0
    for m in _SPELLED_AT.finditer(text):
        end = m.start() - text.startswith(" ", max(done, m.start() - 1), m.start())
        start = end
        while start > done and (text[start - 1].isalnum() or text[start - 1] in "_.+-"):
            start -= 1
        start += len(text[start:end]) - len(text[start:end].lstrip(".+-"))
        if start < end:
            found.append((KINDS.index("hidden_email"), start, m.end()))
            done = m.end()
    return found


def _format(kind: str, text: str) -> int:
    """1 for, 0 against, 2 abstains."""
    if kind == "iban":
        moved = text.replace(" ", "")
        return int(int("".join(str(int(c, 36)) for c in moved[4:] + moved[:4])) % 97 == 1)
    if kind == "national_id":
        return int(text[:3] not in ("000", "666") and text[0] != "9" and text[4:6] != "00" and text[7:] != "0000")
    if kind == "person":
        return int(all(w[0].isupper() for w in text.split()[1:]))
    return 1 if kind != "hidden_email" else 2


def _gazetteer(kind: str, text: str) -> int:
    if kind in ("email", "hidden_email"):
        return 1 if re.split(r"[^A-Za-z]+", text.rstrip(")]"))[-1].lower() in _DOMAINS else 2
    if kind == "iban":
        return int(text[:2] in _COUNTRIES)
    if kind == "person":
        return 1 if _NAMES & set(text.split()) else 2
    return 2


def candidates(text: str) -> list[dict]:
    """All candidate spans with their votes (base 3, a digit per labeler) and feature cell."""
    spans = fixed_spans(text) + hidden_addresses(text)
    for kind, pattern in _LOOSE:
        spans += [(KINDS.index(kind), *m.span()) for m in pattern.finditer(text)]
    found = []
    for k, start, end in spans:
        before, part = text[max(0, start - AROUND) : start], text[start:end]
        cue, against = bool(_CUES.search(before)), bool(_AGAINST.search(before))
        votes = (_format(KINDS[k], part), _gazetteer(KINDS[k], part), 1 if cue else 2, 0 if against else 2)
        share = sum(c.isdigit() for c in part) / len(part)
        upper = sum(c.isupper() for c in part) / len(part)
        cell = [k, min(3, (end - start) // 10), int(share * 3.99), int(upper * 3.99), int(votes[0] == 1), int(cue), int(against)]
        found.append({"kind": k, "start": start, "stop": end,
                      "votes": sum(v * 3**i for i, v in enumerate(votes)),
                      "cell": int(np.ravel_multi_index(cell, CELLS))})
    return found


LABELERS = 4
CELLS = (len(KINDS), 4, 4, 4, 2, 2, 2)
"""Values of each feature: kind, length, shares of digits and capitals, format, cue before, counter-cue before."""


def reliabilities(votes: np.ndarray, weight: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over vote patterns: P(personal) per pattern, and P(vote | class) per labeler."""
    digits = votes[:, None] // 3 ** np.arange(LABELERS) % 3
    chance = np.where((digits == 1).sum(1) >= (digits == 0).sum(1), 0.9, 0.1)
    table = np.zeros((LABELERS, 2, 3))
    for _ in range(rounds):
        classes = np.stack([1 - chance, chance]) * weight
        for j in range(LABELERS):
            for v in range(3):
                # Half-counts that favour right votes keep the classes from changing places.
                table[j, :, v] = classes[:, digits[:, j] == v].sum(1) + ([2, 0.5] if v == 0 else [0.5, 2] if v == 1 else [1, 1])
        table /= table.sum(2, keepdims=True)
        prior = (classes.sum(1) + 1) / (weight.sum() + 2)
        score = np.log(prior)[:, None] + sum(np.log(table[j][:, digits[:, j]]) for j in range(LABELERS))
        chance = 1 / (1 + np.exp(np.clip(score[0] - score[1], -50, 50)))
    return chance, table


def _features(cells: np.ndarray) -> np.ndarray:
    values = np.unravel_index(cells, CELLS)
    return np.concatenate([np.eye(n)[v] for v, n in zip(values, CELLS, strict=True)] + [np.ones((len(cells), 1))], axis=1)


def personal_cells(cells: np.ndarray, votes: np.ndarray, weight: np.ndarray, rounds: int = 300) -> list[int]:
    """Feature cells that the classifier takes as personal data, trained on the weighed votes."""
    if not len(cells):
        return []
    target, _ = reliabilities(votes, weight)
    x, w = _features(cells), weight / weight.sum()
    theta = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-x @ theta))
        curve = (x * (w * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(len(theta))
        step = np.linalg.solve(curve, x.T @ (w * (target - p)) - 1e-3 * theta)
        theta += step
        if np.abs(step).max() < 1e-6:
            break
    every = np.unique(cells)
    return every[_features(every) @ theta >= 0].tolist()


_SPAN = "struct<kind: int, start: long, stop: long, votes: int, cell: int>"


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("stop", pa.int64()), ("votes", pa.int32()), ("cell", pa.int32())]))
    for batch in batches:
        found = [candidates(t.as_py() or "") for t in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["id", "spans"])


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, spans) of every document; spans hold kind, start and stop in code points, by kind and start.

    Null and empty texts have no spans; every row is answered, repeated and
    null ids too. Votes and features are counted over all candidates before
    the model is fitted; there are at most 3**LABELERS times the product of
    CELLS different ones, whatever the size of the corpus.
    """
    found = cut_lineage(
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
        .mapInArrow(_scan, f"id long, spans array<{_SPAN}>"))
    counts = found.select(F.explode("spans").alias("s")).groupBy("s.cell", "s.votes").count().toPandas()
    taken = personal_cells(*(counts[c].to_numpy() for c in ("cell", "votes", "count")))
    names = F.array(*(F.lit(k) for k in KINDS))
    kept = F.filter("spans", lambda s: (s["kind"] < SURE) | s["cell"].isin(taken or [-1]))
    return found.select(F.col("id").alias(id_col), F.transform(F.array_sort(kept), lambda s: F.struct(
        F.element_at(names, s["kind"] + 1).alias("kind"), s["start"].alias("start"), s["stop"].alias("stop"))).alias("spans"))
