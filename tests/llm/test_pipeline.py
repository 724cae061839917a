"""The stages from documents to token ids, over small tables that the test builds."""

from __future__ import annotations

import random

import corpus_pipeline
from courtside.llm.graph import components


def prose(seed: int, words: int = 80) -> str:
    draw = random.Random(seed)
    made = ("".join(draw.choice("abcdefghijklmnoprstuvw") for _ in range(draw.randint(2, 9))) for _ in range(words))
    return " ".join(made).capitalize() + "."


def test_every_decision_takes_effect(spark, tmp_path):
    """Junk, a near copy, a repeated row, a benchmark passage, another text under its id, and rows without id or text."""
    shared = "This sentence stands in the footer of very many of these pages."
    item = prose(99, 14)
    rows = [(k, f"{prose(k)}\n{shared}", k) for k in range(8)]
    rows += [(20, prose(20), 0), (20, prose(20), 0), (21, prose(20) + " more", None), (22, f"{prose(22)} {item}", 0),
             (23, "spam " * 60, 0), (24, None, 0), (25, "", 0), (22, prose(27), 0),
             (None, f"{prose(26)}\n{shared}", 0), (None, prose(28), 0), (None, prose(3), 0), (None, "spam " * 60, 0)]
    spark.createDataFrame(rows, "doc_id long, text string, n_words int").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("q", item), (None, "x"), ("n", None)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    stages = dict(corpus_pipeline.STAGES)
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = {}
    for name, stage in list(stages.items())[:-1]:
        after = stage(spark, docs, str(tmp_path))
        assert after.columns == docs.columns
        after.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        kept[name] = sorted((r["doc_id"] for r in docs.select("doc_id").collect()), key=lambda k: (k is None, k))
    assert kept["quality rules"] == [*range(8), 20, 20, 21, 22, 22, None, None, None]
    assert kept["line dedup"] == kept["quality rules"]
    assert kept["near copies"] == [*range(8), 20, 22, 22, None, None]
    assert kept["benchmark decontamination"] == [*range(8), 20, 22, None, None]
    assert sorted(r["text"] for r in docs.where("doc_id is null").collect()) == sorted([prose(26), prose(28)])
    texts = {r["doc_id"]: r["text"] for r in docs.where("doc_id is not null").collect()}
    assert texts[22] == prose(27)
    assert [k for k, t in texts.items() if shared in t] == [7]
    assert all(texts[k] == prose(k) for k in range(7))


def test_components_of_chains_stars_and_rings(spark):
    chain = [(k + 1, k) for k in range(100, 140)]
    star = [(7, k) for k in range(200, 260)] + [(260, 259), (7, 7), (None, 7), (5, None)]
    ring = [(300 + k, 300 + (k + 1) % 9) for k in range(9)]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(chain + star + ring, "a long, b long")).collect()}
    want = dict.fromkeys(range(100, 141), 100) | dict.fromkeys([7, *range(200, 261)], 7) | dict.fromkeys(range(300, 309), 300)
    assert got == want
