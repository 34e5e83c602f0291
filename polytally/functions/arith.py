"""Whole-percentage expressions.

Two ways to turn a count ``n`` out of ``total`` into an integer percentage:

* :func:`pct_exact` divides in 64-bit integers and truncates, so ``29`` of
  ``100`` is ``29`` and a single group is ``100``.
* :func:`pct_float32` reproduces a report that computes ``n * 100f / total``
  in 32-bit floating point and truncates toward zero. It agrees with the exact
  form for every total below 262,147; above that it can be off by one
  (217,582 of 262,147 gives 83, 671,089 of 671,089 gives 99).

Spark has no float32 division (``/`` always yields double), so each step is
computed in double and rounded back to float. Because a double carries more
than twice the bits of a float, rounding the exact double result to float gives
the same value as a native float operation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pct_exact(n: Column | str, total: Column | str) -> Column:
    """``floor(n * 100 / total)`` in integers, as ``int``; null when total is 0."""
    n, total = _col(n), _col(total)
    return F.when(total != 0, F.call_function("div", (n * 100).cast("long"), total)).cast("int")


def pct_float32(n: Column | str, total: Column | str) -> Column:
    """``(int)(float(n) * 100f / float(total))`` with every step rounded to float32."""
    n, total = _col(n), _col(total)
    scaled = (n.cast("float") * F.lit(100.0).cast("float")).cast("float")
    quotient = (scaled / total.cast("float")).cast("float")
    return F.when(total != 0, quotient.cast("int"))
