"""Season profiles against pandas, and suggested player names against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtside.operators.lookups import name_candidates
from courtside.plans import profiles
from courtside.sources.tables import read_table


def figures(rows):
    return {(r["SEASON_ID"], r["column_name"]): r for r in rows.collect()}


def test_profiles_match_pandas_whatever_the_order_of_seasons(spark, root, tmp_path):
    logs = read_table(spark, root, "game_logs")
    got = figures(profiles.season_profile_store(spark, root, str(tmp_path / "once")))
    seasons = [r[0] for r in logs.select("SEASON_ID").distinct().collect()]
    random.Random(5).shuffle(seasons)
    stale = logs.where(F.col("SEASON_ID") == seasons[0]).limit(3)
    profiles.update_profile(stale, str(tmp_path / "steps"))
    for season in seasons:
        profiles.update_profile(logs.where(F.col("SEASON_ID") == season), str(tmp_path / "steps"))
    steps = figures(profiles.stored_profile(spark, str(tmp_path / "steps")))
    table = logs.toPandas()
    assert set(got) == set(steps) == {(s, c) for s in [*seasons, "all"] for c in logs.columns}
    for (season, column), r in got.items():
        rows = table if season == "all" else table[table["SEASON_ID"] == season]
        values = rows[column].dropna()
        assert (r["dataset_rows"], r["missing"]) == (len(rows), len(rows) - len(values))
        if values.dtype.kind not in "if" or not len(values):
            assert all(r[k] is None for k in ("min", "max", "mean", "std", "q25", "q50", "q75"))
            continue
        values = values.astype(float)
        assert [r["min"], r["max"], r["mean"]] == pytest.approx([values.min(), values.max(), values.mean()])
        assert r["std"] == (pytest.approx(values.std(), abs=1e-9) if len(values) > 1 else None)
        assert [steps[season, column][k] for k in ("missing", "min", "mean", "std")] == [r["missing"], r["min"], pytest.approx(r["mean"]), r["std"] and pytest.approx(r["std"], abs=1e-9)]
        for p, q in ((0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])):
            assert (values == q).any() and (values < q).mean() <= p + 0.01 and (values <= q).mean() >= p - 0.01


def edits(a, b):
    """Edit distance, row by row."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        new = [i + 1]
        for j, y in enumerate(b):
            new.append(min(row[j] + (x != y), row[j + 1] + 1, new[j] + 1))
        row = new
    return row[-1]


def test_suggested_names_match_a_comparison_of_all_pairs(spark):
    """Made-up names with slips of up to four letters, accents, odd spacing and very short ones."""
    rng = random.Random(2)
    full = ["José  Núñez", "jose nunez", " Al Bo", "Al Bo", "Xi", "", "Maximilian von Hohenstein", "Anna Karlsson", "Ana Carlson"]
    full += ["".join(rng.choice("abc ") for _ in range(rng.randint(1, 9))) for _ in range(120)]
    slips = []
    for name in full:
        for n in range(5):
            text = list(name)
            for _ in range(n):
                at = rng.randrange(len(text) + 1)
                text[at : at + rng.randint(0, 1)] = rng.choice(["", "a", "é"])
            slips.append("".join(text))
    players = spark.createDataFrame(list(enumerate(full)), "id long, full_name string")
    got = name_candidates(spark.createDataFrame([(s,) for s in [*slips, None]], "name string"), players).collect()

    def plain(name):
        return " ".join(name.split()).lower()

    want = []
    for name in {plain(s) for s in slips} - {plain(f) for f in full}:
        near = sorted((d, k) for k, f in enumerate(full) if (d := edits(name, plain(f))) <= 2)
        want += [(name, k, full[k], d, i + 1) for i, (d, k) in enumerate(near)] or [(name, None, None, None, None)]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str) and np.mean([w[1] is None for w in want]) < 0.5
