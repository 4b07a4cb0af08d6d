"""Floating-point helpers built from plain double arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Veltkamp's splitting constant for doubles: 2^27 + 1.
_SPLITTER = 134217729.0


def _split(x: Column) -> tuple[Column, Column]:
    """``x`` as a high and a low half whose products with another half are exact."""
    t = F.lit(_SPLITTER) * x
    high = t - (t - x)
    return high, x - high


def fused_multiply_add(a: Column, b: Column, c: Column) -> Column:
    """``a * b + c`` with the product kept exact before the sum, as a hardware fused multiply-add gives.

    The product is split into its rounded value and its exact error (Dekker),
    the sum into its rounded value and its error (Knuth's two-sum), and the
    errors are added last. Interpolating SQL engines commonly compile their
    ``lo * (1 - d) + hi * d`` this way, so the result agrees with theirs to the
    last bit, which decides ties when a figure is rounded afterwards.
    """
    p = a * b
    a_hi, a_lo = _split(a)
    b_hi, b_lo = _split(b)
    err = ((a_hi * b_hi - p) + a_hi * b_lo + a_lo * b_hi) + a_lo * b_lo
    s = p + c
    back = s - p
    sum_err = (p - (s - back)) + (c - back)
    return s + (sum_err + err)


def interpolate(lo: Column, hi: Column, fraction: Column) -> Column:
    """``lo * (1 - fraction) + hi * fraction``, the first term fused; ``lo`` itself when ``fraction`` is 0."""
    return F.when(fraction == F.lit(0.0), lo).otherwise(
        fused_multiply_add(lo, F.lit(1.0) - fraction, hi * fraction))
