"""Exact two-sided binomial p-values against independently computed values."""

from __future__ import annotations

import math
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bookingpulse.functions.binomial import binomial_two_sided_p, summed_p, tails_p

# (k, n, baseline, expected p), computed from the definition in 60-digit arithmetic.
KNOWN = [
    (15, 100, 0.15, 1.0),
    (0, 100, 0.15, 1.437439784e-07),
    (0, 200, 0.15, 1.339518289e-14),
    (30, 200, 0.15, 1.0),
    (3, 10, 0.5, 0.34375),
    (7, 10, 0.5, 0.34375),
    (8, 100, 0.15, 0.04961774853),
    (0, 60, 0.05, 0.07576390094),
    (25, 100, 0.15, 0.007633060765),
    (1, 1, 0.15, 0.15),
    (2, 502, 0.102, 9.987941133e-21),
    (590, 5364, 0.155, 1.927345814e-21),
]


def _p_values(spark, cases):
    df = spark.createDataFrame([(k, n, q) for k, n, q in cases], "k long, n long, q double")
    return [r.p for r in df.select(binomial_two_sided_p("k", "n", "q").alias("p")).collect()]


def test_known_values(spark):
    got = _p_values(spark, [c[:3] for c in KNOWN])
    for (k, n, q, expected), p in zip(KNOWN, got):
        assert p == pytest.approx(expected, rel=1e-9), (k, n, q)


def test_verdicts_at_the_threshold(spark):
    """Which side of 0.05 the p-value falls on, for cases at and far from the baseline."""
    at_baseline, far_below, zero_of_200, thirty_of_200 = _p_values(
        spark, [(15, 100, 0.15), (0, 100, 0.15), (0, 200, 0.15), (30, 200, 0.15)])
    assert at_baseline > 0.05
    assert far_below < 0.05
    assert zero_of_200 < 0.05
    assert not thirty_of_200 < 0.05


def test_degenerate_and_missing(spark):
    rows = spark.createDataFrame(
        [(0, 50, 0.0), (1, 50, 0.0), (50, 50, 1.0), (49, 50, 1.0), (0, 0, 0.5), (3, 10, None), (None, 10, 0.5)],
        "k long, n long, q double")
    got = [r.p for r in rows.select(binomial_two_sided_p("k", "n", "q").alias("p")).collect()]
    assert got == [1.0, 0.0, 1.0, 0.0, None, None, None]


def _brute_force(k, n, q):
    pmf = [math.comb(n, i) * q ** i * (1 - q) ** (n - i) for i in range(n + 1)]
    bound = pmf[k] * (1 + 1e-7)
    return min(1.0, sum(p for p in pmf if p <= bound))


@settings(max_examples=25, deadline=None)
@given(st.integers(min_value=1, max_value=150), st.data())
def test_laws_against_brute_force(spark, n, data):
    k = data.draw(st.integers(min_value=0, max_value=n))
    q = data.draw(st.floats(min_value=0.01, max_value=0.99))
    p, mirrored = _p_values(spark, [(k, n, q), (n - k, n, 1 - q)])
    assert 0.0 <= p <= 1.0
    assert p == pytest.approx(mirrored, rel=1e-9, abs=1e-300)
    assert p == pytest.approx(_brute_force(k, n, q), rel=1e-8, abs=1e-300)


def test_tails_equal_the_sum(spark):
    """Both ways of adding up agree on segments either could take, however far out or near the mode the count is."""
    cases = [(int(n * q + d * math.sqrt(n * q * (1 - q))), n, q) for n, q in ((70_000, 0.2), (300_000, 0.5), (2_000_000, 0.99), (900_000, 0.0137))
             for d in (-30, -8, -2.5, -0.7, -0.01, 0, 0.02, 1.1, 3, 12, 36)] + [(0, 70_000, 0.2), (70_000, 70_000, 0.2)]
    columns = [F.col(c).cast("double") for c in ("k", "n", "q")]
    for r in spark.createDataFrame(cases, "k long, n long, q double").select(
            "k", "n", "q", summed_p(*columns).alias("summed"), tails_p(*columns).alias("tails")).collect():
        assert r.tails == pytest.approx(r.summed, rel=1e-8, abs=1e-290), r


def test_ten_billion_bookings_take_no_longer(spark):
    n, sd = 10 ** 10, 50_000
    started = time.perf_counter()
    found = _p_values(spark, [(n // 2 - 3 * sd, n, 0.5)] * 500)
    assert time.perf_counter() - started < 20  # adding up four million terms for each would take an hour
    assert found == [pytest.approx(math.erfc((3 * sd - 0.5) / sd / math.sqrt(2)), rel=1e-6)] * 500
