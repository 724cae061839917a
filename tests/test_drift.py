"""Monthly drift equals a plain comparison of cumulative shares at every value."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from courtside.operators.drift import monthly_drift
from courtside.plans.quality import drift_monitor
from conftest import data_dir


def test_drift_is_the_largest_gap_between_cumulative_shares(spark):
    rng = np.random.default_rng(5)
    rows = [("train", dt.date(2023, 1, 5), float(v), None) for v in rng.integers(0, 9, 80)]
    rows += [("test", dt.date(2023, 2, 1 + i % 20), float(v), 1.0) for i, v in enumerate(rng.integers(4, 14, 50))]
    rows += [("validation", dt.date(2023, 1, 20), float(v), None) for v in rng.integers(0, 9, 30)]
    rows += [("test", dt.date(2023, 2, 3), None, 1.0), ("test", dt.date(2023, 2, 4), float("nan"), 1.0)]
    got = {(r.series, r.month.month): r for r in monthly_drift(
        spark.createDataFrame(rows, "split string, game_date date, a double, b double"), ["a", "b"]).collect()}
    assert set(got) == {("a", 1), ("a", 2), ("b", 1), ("b", 2)}
    train = np.array([v for s, _, v, _ in rows if s == "train"])
    for month in (1, 2):
        later = np.array([v for s, d, v, _ in rows if s != "train" and d.month == month and v is not None and v == v])
        want = max(abs((later <= x).mean() - (train <= x).mean()) for x in range(-1, 15))
        assert got["a", month].drift == pytest.approx(want)
        assert got["a", month].drifted == (want > 1.36 * (1 / len(later) + 1 / len(train)) ** 0.5)
    assert (got["a", 2].games, got["a", 2].missing_pct) == (52, pytest.approx(100 * 2 / 52))
    assert (got["b", 2].drift, got["b", 2].drifted, got["b", 2].train_missing_pct) == (None, None, 100)


def test_drifted_series_are_written_as_alerts(spark, tmp_path):
    report = drift_monitor(spark, data_dir("sf0.01"), str(tmp_path / "alerts"))
    assert report.where("drift < 0 or drift > 1 or games < 1").isEmpty()
    assert sorted(spark.read.parquet(str(tmp_path / "alerts")).collect()) == sorted(report.where("drifted").collect())
