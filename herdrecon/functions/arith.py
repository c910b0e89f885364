"""Exact integer arithmetic for rates and hours.

Rates are rounded half up on whole numbers, never through doubles: 23 of 40
is 57.5 per cent and must print as 58.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_div(a: Column, b: Column) -> Column:
    """Floor of ``a / b`` for non-negative longs and positive ``b``, exactly.

    ``a - pmod(a, b)`` is a multiple of ``b``, so the division is exact and
    the result is a whole number for any value below 2**53.
    """
    return ((a - F.pmod(a, b)) / b).cast("long")


def rounded_percent(num: Column, den: Column) -> Column:
    """``round(100 * num / den)`` half up, as an int; NULL when ``den`` is not positive."""
    n, d = num.cast("long"), den.cast("long")
    return F.when(d > 0, int_div(F.lit(200) * n + d, F.lit(2) * d)).cast("int")


def hours_for_animals(n: Column, minutes_each: int = 10) -> Column:
    """``ceil(minutes_each * n / 60)`` whole hours."""
    total = n.cast("long") * F.lit(minutes_each)
    return int_div(total + F.lit(59), F.lit(60)).cast("int")
