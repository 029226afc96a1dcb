"""Repeatable random numbers as Spark column expressions.

A draw is a pure function of its key: ``md5`` of ``seed:purpose:epoch:key...``
joined by colons; the first eight hex digits ``h`` give the uniform
``(h + 0.5) / 2**32`` in (0, 1). The same seed and key give the same value on
any partitioning and in any engine that has md5, which partition-dependent
generators such as ``rand(seed)`` do not. Normals come from Box-Muller over two
independent uniforms.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def _key_string(seed, purpose: str, *parts) -> Column:
    cols = [F.lit(str(seed)), F.lit(purpose)]
    for p in parts:
        cols.append(p.cast("string") if isinstance(p, Column) else F.lit(str(p)))
    return F.concat_ws(":", *cols)


def keyed_hash32(seed, purpose: str, *parts) -> Column:
    """Unsigned 32-bit hash (as a long) of the key, from md5's first 8 hex digits."""
    return F.conv(F.substring(F.md5(_key_string(seed, purpose, *parts)), 1, 8), 16, 10).cast("long")


def keyed_uniform(seed, purpose: str, *parts) -> Column:
    """Uniform draw in (0, 1) keyed by ``seed``, ``purpose`` and ``parts``."""
    return (keyed_hash32(seed, purpose, *parts).cast("double") + F.lit(0.5)) / F.lit(TWO_POW_32)


def keyed_normal(seed, purpose: str, *parts) -> Column:
    """Standard normal draw by Box-Muller over two keyed uniforms."""
    u1 = keyed_uniform(seed, purpose + "#u1", *parts)
    u2 = keyed_uniform(seed, purpose + "#u2", *parts)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def keyed_permutation(position: Column, n: int, seed: int, epoch: Column, rounds: int = 32) -> Column:
    """Where a random permutation of 0..n-1 puts ``position``, without sorting or even seeing the others.

    A swap-or-not shuffle: each round pairs every position with another one,
    and a keyed coin that both share decides whether the two change places.
    """

    def swap(x: Column, r: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(F.lit(seed), epoch, r), F.lit(n)) - x, F.lit(n))
        coin = F.xxhash64(F.greatest(x, other), r, epoch, F.lit(seed)).bitwiseAND(F.lit(1))
        return F.when(coin == 1, other).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), position.cast("long"), swap)


# Rational approximation of the standard normal quantile function
# (P. J. Acklam): coefficients of the central region (a over b) and of the
# tails (c over d), highest power first. Measured against the exact inverse,
# the relative error is below 1.2e-9 for 0.02425 <= p <= 0.97575 and below
# 1e-5 in the tails, ample for drawing initial weights.
_QA = (-3.969683028665376e01, 2.209460984245205e02, -2.759285104469687e02, 1.383577518672690e02, -3.066479806614716e01, 2.506628277459239e00)
_QB = (-5.447609879822406e01, 1.615858368580409e02, -1.556989798598866e02, 6.680131188771972e01, -1.328068155288572e01, 1.0)
_QC = (-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e00, -2.549671010229583e00, 4.374664141464968e00, 2.938163982698783e00)
_QD = (7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e00, 3.754408661907416e00, 1.0)
_Q_TAIL = 0.02425


def _poly(coeffs, x: Column) -> Column:
    out = F.lit(coeffs[0])
    for c in coeffs[1:]:
        out = out * x + F.lit(c)
    return out


def normal_quantile(p: Column) -> Column:
    """Standard normal quantile of a probability in (0, 1), as a column expression."""
    q = p - F.lit(0.5)
    r = q * q
    central = _poly(_QA, r) * q / _poly(_QB, r)
    lo = F.sqrt(F.lit(-2.0) * F.log(p))
    hi = F.sqrt(F.lit(-2.0) * F.log(F.lit(1.0) - p))
    return (
        F.when(p < F.lit(_Q_TAIL), _poly(_QC, lo) / _poly(_QD, lo))
        .when(p > F.lit(1.0 - _Q_TAIL), -_poly(_QC, hi) / _poly(_QD, hi))
        .otherwise(central)
    )


def keyed_truncated_normal(seed, purpose: str, bound: float, *parts) -> Column:
    """Standard normal draw conditioned on |z| < ``bound``, by inverse CDF of one keyed uniform."""
    from statistics import NormalDist

    lo = NormalDist().cdf(-bound)
    span = NormalDist().cdf(bound) - lo
    return normal_quantile(F.lit(lo) + keyed_uniform(seed, purpose, *parts) * F.lit(span))


def truncated_normal_std(bound: float) -> float:
    """Standard deviation of a standard normal truncated to (-bound, bound)."""
    from statistics import NormalDist

    mass = NormalDist().cdf(bound) - NormalDist().cdf(-bound)
    return math.sqrt(1.0 - 2.0 * bound * NormalDist().pdf(bound) / mass)
