"""Whitening, vector codes and fingerprints against plain versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtside.llm import codes, jobs
from courtside.llm.fingerprints import SAMPLES, as_text, fingerprints, likeness
from courtside.llm.vectors import STEPS
from courtside.llm.whitening import eigen, whitened_components


@pytest.fixture(scope="module")
def rows():
    """Vectors that lean one way, a third of them alike, some without a sound vector; labels may be null."""
    rng = np.random.default_rng(8)
    made = rng.standard_normal((240, 32)) @ rng.standard_normal((32, 32)) / 40 + 0.3
    made[::3] = made[0]
    found = [(k, [float(c) for c in v.astype(np.float32)], None if k % 7 == 0 else k % 3) for k, v in enumerate(made)]
    odd = [None, [], [0.5] * 31, [math.nan] * 32, [*[0.1] * 31, math.inf], [*[0.1] * 31, None]]
    return found + [(500 + k, v, 1) for k, v in enumerate(odd)]


@pytest.fixture(scope="module")
def table(spark, rows):
    """With a column that the operators use themselves."""
    return spark.createDataFrame([(*r, r[0]) for r in rows], "vec_id long, embedding array<float>, label int, x long").cache()


def grid(rows):
    return np.array([[math.floor(STEPS * c) for c in v] for k, v, _ in rows if k < 500])


def test_whitened_components_match_the_exact_covariance(table, rows):
    x = grid(rows)
    fit = np.unique(x, axis=0)
    n, centred = len(fit), fit - fit.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    got = whitened_components(table).collect()
    assert len(got) == 4 * len(x)
    for r in got:
        k = r["component"]
        deviation = sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[r["vec_id"]], fit.sum(0), strict=True))
        place = (x[r["vec_id"]] - fit.mean(0)) @ vectors[:, -k] / np.sqrt(values[-k])
        assert (r["n"], int(r["deviation"])) == (n, deviation) and abs(abs(r["whitened"]) - abs(place)) < 1e-9
        assert abs(r["explained"] - values[-k] / values.sum()) < 1e-12 and r["identity_error"] < 1e-9


def test_eigenvectors_of_equal_and_nearly_equal_eigenvalues():
    rng = np.random.default_rng(1)
    for values in ([3, 3 - 1e-9, 3 - 2e-9, 1, 1, 1, 0.5, 0.5 - 1e-12, 0, 0], [1e6, 1, 1 - 1e-13, 1e-3], [2.0], [0, 0]):
        turn = np.linalg.qr(rng.standard_normal((len(values),) * 2))[0]
        a = (turn * values) @ turn.T
        a = (a + a.T) / 2
        found, vectors = eigen(a)
        size = max(values[0], 1)
        assert np.abs(found - values).max() < 1e-14 * size and np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-14
        assert np.abs(a @ vectors - vectors * found).max() < 1e-14 * size


def plain_codes(x):
    """Every distance to every entry, no sums."""
    parts = x.reshape(len(x), 16, -1).tolist()
    books = [[parts[k][p] for k in range(min(64, len(x)))] for p in range(16)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry, strict=True)), e) for e, entry in enumerate(book))

    for _ in range(2):
        for p, book in enumerate(books):
            found = [nearest(row[p], book)[1] for row in parts]
            for e in set(found):
                own = [row[p] for row, f in zip(parts, found, strict=True) if f == e]
                book[e] = [sum(c) // len(own) for c in zip(*own, strict=True)]
    best = [[nearest(row[p], books[p]) for p in range(16)] for row in parts]
    digest = hashlib.sha256(",".join(str(c) for book in books for entry in book for c in entry).encode()).hexdigest()
    return ["".join(f"{e:02x}" for _, e in row) for row in best], [sum(d for d, _ in row) for row in best], digest


def test_codes_match_a_search_of_all_entries(spark, table, rows, tmp_path):
    want, errors, digest = plain_codes(grid(rows))
    by_label = Counter()
    for (_, _, label), error in zip(rows, errors, strict=False):
        by_label[label] += error
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    got = {r["vec_id"]: r for r in jobs.embedding_codes(spark, str(tmp_path)).collect()}
    assert len(got) == len(want)
    for k, (code, error) in enumerate(zip(want, errors, strict=True)):
        r = got[k]
        assert (r["code"], r["error"], r["label_error"], r["codebooks_sha256"]) == (code, error, by_label[rows[k][2]], digest)


def test_codes_read_back_as_near_vectors(table, rows):
    coded, books = codes.vector_codes(table)
    x = grid(rows)
    for r in codes.decoded_vectors(coded, books, STEPS).collect():
        assert round(((np.array(r["vector"]) * STEPS - x[r["vec_id"]]) ** 2).sum()) == r["error"]


def test_vector_operators_without_vectors_or_variance(spark):
    schema = "vec_id long, embedding array<float>"
    empty = spark.createDataFrame([(1, None)], schema)
    assert whitened_components(empty).count() == 0 and codes.vector_codes(empty)[0].count() == 0
    same = spark.createDataFrame([(1, [0.5] * 16), (1, [0.5] * 16), (None, [0.5] * 16)], schema)
    assert {(r["n"], r["deviation"], r["whitened"], r["explained"]) for r in whitened_components(same).collect()} == {(1, 0, None, 0.0)}
    assert [r["error"] for r in codes.vector_codes(same)[0].collect()] == [0, 0, 0]


def test_fingerprints_agree_as_often_as_texts_are_alike(spark):
    """Pairs of made-up texts with words of several weights; the mean over many pairs must meet the generalised Jaccard similarity."""
    rng = np.random.default_rng(6)
    rows, true = [], []
    for k in range(300):
        a = rng.choice(3000, 120) ** 2 // 9000
        b = np.where(rng.random(120) < 0.3, rng.choice(3000, 120) + 1000, a)
        ca, cb = Counter(a.tolist()), Counter(b.tolist())
        true.append(sum((ca & cb).values()) / sum((ca | cb).values()))
        rows.append((k, *(" ".join(f"{k}w{w}" for w in t) for t in (a, b))))
    docs = spark.createDataFrame(rows, "id long, one string, other string")
    pairs = fingerprints(docs, ["id"], {"one": "f", "other": "g"}).withColumn("near", likeness(F.col("f"), F.col("g")))
    off = [r["near"] - true[r["id"]] for r in pairs.collect()]
    assert len(off) == 300 and abs(np.mean(off)) < 0.02 and np.std(off) < 0.09


def test_fingerprints_of_odd_texts(spark):
    long = "a long text " * 200_000
    texts = [None, "", " \n", "word", "word word", "Word", " word\t", long, "x" * 100_000]
    docs = spark.createDataFrame(list(enumerate([*texts, long])), "id long, text string")
    got = {r["id"]: r for r in fingerprints(docs, ["id"], {"text": "f"}).withColumn("t", as_text(F.col("f"))).collect()}
    assert len(got) == len(texts) + 1 and all(len(r["f"]) == SAMPLES and len(r["t"]) == 4 * SAMPLES for r in got.values())
    assert {sum(got[k]["f"]) for k in range(3)} == {0}
    assert got[3]["f"] == got[6]["f"] != got[5]["f"] and got[7]["f"] == got[9]["f"]
    empty = spark.createDataFrame([], "id long, text string")
    assert fingerprints(empty, ["id"], {"text": "f"}).count() == 0
