"""Exact two-sided binomial test as a native Spark expression.

The p-value of ``k`` successes in ``n`` trials at success rate ``q`` is the sum
of ``pmf(i; n, q)`` over every ``i`` in ``0..n`` whose probability is at most
``pmf(k) * (1 + 1e-7)``, capped at 1. Spark SQL has no log-gamma or binomial
function, so the probabilities come from the saddle-point form of Loader,
"Fast and Accurate Computation of Binomial Probabilities" (2000):

    log pmf(i) = e(n) - e(i) - e(n-i) - d(i, n q) - d(n-i, n (1-q))
                 + ln(n / (2 pi i (n-i))) / 2
    d(x, m)    = x ln(x/m) + m - x          (deviance term)
    e(x)       = ln(x!) - (x + 1/2) ln x + x - ln(2 pi) / 2   (Stirling error)

Small segments add these terms up over a window of ``40`` standard deviations plus 200
around the mode; every term outside it is below the smallest positive double.

Segments with a variance above ``SUMMED_VARIANCE`` take the same time whatever their size.
The outcomes that count are two tails, whose ends are found by bisection, as the
probabilities fall away from the mode. A tail is an incomplete beta function, which is an
integral over the success rate:

    P(X >= b; n, q) = integral from 0 to q of  b / t * pmf(b; n, t) dt

The integrand falls at least as fast as a normal density below q, so Gauss-Legendre points on
the stretch that holds all but ``exp(-40)`` of it give the tail to about 12 digits.

No shuffle and no Python on the executors.
"""

from __future__ import annotations

import json
import math
from decimal import Decimal, getcontext

import numpy as np

from pyspark.sql import Column
from pyspark.sql import functions as F

# Relative tolerance that lets equal probabilities count as ties.
TIE_TOLERANCE = 1e-7

# Half-width of the summation window, in standard deviations, plus a margin.
WINDOW_SDS = 40.0
WINDOW_MARGIN = 200.0

# Above this variance the tails are integrated; below, all terms are summed.
SUMMED_VARIANCE = 10_000.0
# The integral covers the stretch on which the integrand falls by exp(-40), at so many points.
TAIL_DEPTH = 40.0
TAIL_POINTS = 48


def _stirling_error_table(upto: int = 15) -> list[float]:
    """e(x) for x = 1..upto, evaluated in 50-digit decimal arithmetic."""
    getcontext().prec = 50
    two_pi = Decimal(2) * Decimal("3.14159265358979323846264338327950288419716939937510")
    half_log_2pi = two_pi.ln() / 2
    values = []
    log_fact = Decimal(0)
    for x in range(1, upto + 1):
        log_fact += Decimal(x).ln()
        dx = Decimal(x)
        values.append(float(log_fact - (dx + Decimal("0.5")) * dx.ln() + dx - half_log_2pi))
    return values


_STIRLING_TABLE = _stirling_error_table()


def _stirling_error(x: Column) -> Column:
    """e(x) for x >= 1: a table up to 15, the asymptotic series beyond."""
    table = F.from_json(F.lit(json.dumps(_STIRLING_TABLE)), F.lit("array<double>"))  # one constant of the plan
    idx = F.least(F.greatest(x, F.lit(1.0)), F.lit(float(len(_STIRLING_TABLE)))).cast("int")
    x2 = x * x
    # 1/(12x) - 1/(360x^3) + 1/(1260x^5) - 1/(1680x^7) + 1/(1188x^9)
    series = (
        F.lit(1.0 / 12.0)
        - (F.lit(1.0 / 360.0) - (F.lit(1.0 / 1260.0) - (F.lit(1.0 / 1680.0) - F.lit(1.0 / 1188.0) / x2) / x2) / x2) / x2
    ) / x
    return F.when(x <= F.lit(float(len(_STIRLING_TABLE))), F.element_at(table, idx)).otherwise(series)


def _deviance(x: Column, m: Column) -> Column:
    """d(x, m) = x ln(x/m) + m - x, written to keep precision when x is near m."""
    return x * F.log1p((x - m) / m) - (x - m)


def binomial_log_pmf(i: Column, n: Column, q: Column) -> Column:
    """Natural log of the binomial probability of ``i`` successes, as doubles.

    Valid for 0 < q < 1 and 0 <= i <= n; outside ``0..n`` it is minus infinity.
    """
    i = i.cast("double")
    n = n.cast("double")
    q = q.cast("double")
    n_minus_i = n - i
    interior = (
        _stirling_error(n)
        - _stirling_error(i)
        - _stirling_error(n_minus_i)
        - _deviance(i, n * q)
        - _deviance(n_minus_i, n * (F.lit(1.0) - q))
        + F.lit(0.5) * F.log(n / (F.lit(2.0 * math.pi) * i * n_minus_i))
    )
    return (
        F.when((i < 0) | (i > n), F.lit(float("-inf")))
        .when(i == 0, n * F.log1p(-q))
        .when(i == n, n * F.log(q))
        .otherwise(interior)
    )


def binomial_two_sided_p(k, n, q) -> Column:
    """Exact two-sided binomial p-value of ``k`` successes in ``n`` trials at rate ``q``.

    NULL when ``n`` is 0 or NULL or ``q`` is NULL. A rate of 0 or 1 puts all
    probability on one outcome, so p is 1 for that outcome and 0 otherwise.
    """
    k = (F.col(k) if isinstance(k, str) else k).cast("double")
    n = (F.col(n) if isinstance(n, str) else n).cast("double")
    q = (F.col(q) if isinstance(q, str) else q).cast("double")
    degenerate = F.when(k == F.when(q == 0, F.lit(0.0)).otherwise(n), F.lit(1.0)).otherwise(F.lit(0.0))
    return (
        F.when(n.isNull() | (n <= 0) | q.isNull() | k.isNull(), F.lit(None).cast("double"))
        .when((q <= 0) | (q >= 1), degenerate)
        .when(n * q * (1 - q) > SUMMED_VARIANCE, F.least(tails_p(k, n, q), F.lit(1.0)))
        .otherwise(F.least(summed_p(k, n, q), F.lit(1.0)))
    )


def _upper_tail(b: Column, n: Column, q: Column) -> Column:
    """P(X >= b) for ``b`` at or above the mode, by quadrature; 0 beyond ``n``."""
    spread = q * (1 - q)
    slope = F.greatest((b - n * q) / spread, F.lit(0.0))
    width = F.least(q, 2 * TAIL_DEPTH / (slope + F.sqrt(slope * slope + 2 * TAIL_DEPTH * n / spread)))
    points, weights = np.polynomial.legendre.leggauss(TAIL_POINTS)
    nodes = F.from_json(F.lit(json.dumps([{"x": (1 - x) / 2, "w": w / 2} for x, w in zip(points.tolist(), weights.tolist())])),
                        F.lit("array<struct<x:double,w:double>>"))

    def add(total: Column, node: Column) -> Column:
        t = q - width * node["x"]
        return total + node["w"] * b / t * F.exp(binomial_log_pmf(b, n, t))

    return F.when(b > n, F.lit(0.0)).otherwise(width * F.aggregate(nodes, F.lit(0.0), add))


def tails_p(k: Column, n: Column, q: Column) -> Column:
    """The two tails of outcomes at most as likely as ``k``; for large variances. May exceed 1 by rounding."""
    threshold = binomial_log_pmf(k, n, q) + F.lit(math.log1p(TIE_TOLERANCE))
    mode = F.floor((n + 1) * q).cast("double")
    halvings = F.sequence(F.lit(1), F.ceil(F.log2(n)).cast("int") + 2)

    def halve(found: Column, _: Column) -> Column:
        middle = F.floor((found["inside"] + found["outside"]) / 2).cast("double")
        counts = binomial_log_pmf(middle, n, q) <= threshold
        return F.struct(F.when(counts, found["inside"]).otherwise(middle).alias("inside"),
                        F.when(counts, middle).otherwise(found["outside"]).alias("outside"))

    def tail(side: Column) -> Column:
        """The outcome nearest to the mode that counts, as successes of the rate that makes it an upper tail."""
        end = F.aggregate(halvings, F.struct(mode.alias("inside"), side["outside"].alias("outside")), halve, lambda found: found["outside"])
        return F.struct(F.abs(side["from"] - end).alias("b"), side["rate"].alias("rate"))

    # beyond the last possible outcome on either side nothing has a probability
    sides = F.array(F.struct((n + 1).alias("outside"), F.lit(0.0).alias("from"), q.alias("rate")),
                    F.struct(F.lit(-1.0).alias("outside"), n.alias("from"), (1 - q).alias("rate")))
    both = F.aggregate(F.transform(sides, tail), F.lit(0.0), lambda total, t: total + _upper_tail(t["b"], n, t["rate"]))
    return F.when(binomial_log_pmf(mode, n, q) <= threshold, F.lit(1.0)).otherwise(both)


def summed_p(k: Column, n: Column, q: Column) -> Column:
    """The sum of all outcomes at most as likely as ``k``. May exceed 1 by rounding."""
    mean = n * q
    half_width = F.ceil(F.lit(WINDOW_SDS) * F.sqrt(mean * (F.lit(1.0) - q)) + F.lit(WINDOW_MARGIN))
    centre = F.floor(mean)
    lo = F.greatest(F.lit(0).cast("bigint"), (centre - half_width).cast("bigint"))
    hi = F.least(n.cast("bigint"), (centre + half_width).cast("bigint"))
    threshold = binomial_log_pmf(k, n, q) + F.lit(math.log1p(TIE_TOLERANCE))

    log_pmfs = F.transform(F.sequence(lo, hi), lambda i: binomial_log_pmf(i, n, q))
    return F.aggregate(
        log_pmfs,
        F.lit(0.0),
        lambda acc, lp: acc + F.when(lp <= threshold, F.exp(lp)).otherwise(F.lit(0.0)),
    )
