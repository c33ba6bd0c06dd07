"""Exact percentiles by narrowing against numpy on made-up values, including
heavy repeats and extreme outliers, with a band small enough to force several
narrowing rounds."""

import numpy as np
import pytest

from fareline.operators import quantiles


@pytest.fixture
def small_band(monkeypatch):
    monkeypatch.setattr(quantiles, "SMALL_BAND", 50)
    monkeypatch.setattr(quantiles, "ACCURACY", 100)


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_numpy_linear(spark, small_band, seed):
    rng = np.random.default_rng(seed)
    values = np.concatenate([
        rng.lognormal(1.0, 1.5, 4000),
        np.full(3000, 2.5),
        rng.uniform(-5, 5, 500),
        [1e9, -1e9, 3e12],
    ]).round(3)
    rng.shuffle(values)
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "x double").repartition(7)
    probs = [0.0, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = quantiles.exact_percentiles(df, "x", probs)
    want = np.percentile(values, [p * 100 for p in probs], method="linear")
    assert got == pytest.approx(list(want), rel=1e-12, abs=1e-12)


def test_empty_and_single(spark):
    empty = spark.createDataFrame([], "x double")
    assert quantiles.exact_percentiles(empty, "x", [0.5]) == [None]
    one = spark.createDataFrame([(4.0,)], "x double")
    assert quantiles.exact_percentiles(one, "x", [0.25, 0.75]) == [4.0, 4.0]


def test_heavy_copies_resolve_by_counting(spark, small_band):
    # Two values repeated thousands of times: the brackets cannot shrink.
    values = [1.0] * 3000 + [2.0] * 2000 + [5.0]
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(5)
    got = quantiles.exact_percentiles(df, "x", [0.1, 0.5, 0.6, 0.99, 1.0])
    want = np.percentile(values, [10, 50, 60, 99, 100], method="linear")
    assert got == pytest.approx(list(want))


def test_grouped_mean_and_median_match_numpy(spark):
    rng = np.random.default_rng(3)
    groups = {"a": rng.integers(0, 50, 1001).astype(float), "b": rng.normal(0, 5, 400).round(2),
              "c": np.array([7.0] * 900 + [1.0, 2.0]), "d": np.array([4.5])}
    rows = [(g, float(v)) for g, vs in groups.items() for v in vs] + [("a", None), ("e", None)]
    df = spark.createDataFrame(rows, "g string, x double").repartition(5)
    got = {r.g: r for r in quantiles.grouped_count_mean_median(df, ["g"], "x").collect()}
    assert set(got) == set(groups)
    for g, vs in groups.items():
        assert got[g]["count"] == len(vs)
        assert got[g]["mean"] == pytest.approx(float(np.mean(vs)), rel=1e-12, abs=1e-12)
        assert got[g]["median"] == pytest.approx(float(np.median(vs)), rel=1e-12, abs=1e-12)
