"""Distributed numbering and exact quantiles against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest

from dealflow.operators.ranking import exact_quantiles, number_rows


def test_number_rows_matches_sorted_order(spark):
    rng = random.Random(7)
    keys = [(rng.randint(1, 3), rng.randint(0, 10_000_000)) for _ in range(3000)]
    keys = list(dict.fromkeys(keys))
    df = spark.createDataFrame(keys, "g int, k long").repartition(13)
    got = {(r.g, r.k): r.seq for r in number_rows(df, ["g", "k"], name="seq").collect()}
    want = {key: i + 1 for i, key in enumerate(sorted(keys))}
    assert got == want


@pytest.mark.parametrize("n", [0, 1, 2, 4, 5, 1000])
def test_exact_quantiles_interpolate(spark, n):
    rng = random.Random(n)
    values = [float(rng.randint(0, 50)) for _ in range(n)] + [None, None]
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(5)
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = {r.p: r.value for r in exact_quantiles(df, "v", probs).collect()}
    present = [v for v in values if v is not None]
    for p in probs:
        if not present:
            assert got[p] is None
        else:
            assert got[p] == pytest.approx(float(np.quantile(present, p)))


def test_quantile_example(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "v double")
    assert exact_quantiles(df, "v", [0.75]).first().value == pytest.approx(3.25)
