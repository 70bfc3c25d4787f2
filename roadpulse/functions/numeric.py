"""Rounding helpers.

Two rounding rules appear in the warehouse:

* Measures derived per reading are rounded half to even on the scaled double
  (``rint(x * 10^d) / 10^d``), the way NumPy rounds.
* Reported averages and shares are rounded half away from zero from the
  *exact* value. Spark's ``avg`` on decimals keeps only four extra digits, so
  an average is rounded from its exact sum and count with integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT = "decimal(38,0)"


def round_half_even(x: Column, places: int) -> Column:
    """Round a double half to even at ``places`` decimals, on the scaled value."""
    scale = float(10 ** places)
    return F.rint(x.cast("double") * F.lit(scale)) / F.lit(scale)


def round_half_up(x: Column, places: int) -> Column:
    """Round a double or decimal half away from zero, returned as a double."""
    return F.round(x, places).cast("double")


def _big(value: int) -> Column:
    return F.lit(value).cast(_INT)


def exact_ratio_rounded(num: Column, den: Column, places: int) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals, exactly.

    ``num`` and ``den`` are integral values; null when ``den`` is 0 or null.
    """
    n = num.cast(_INT)
    d = den.cast(_INT)
    # floor((2*|n|*10^p + d) / (2*d)) is |n|/d rounded half up at p decimals.
    q = F.call_function("div", F.abs(n) * _big(2 * 10 ** places) + d, d * _big(2))
    signed = F.when(n < 0, -q).otherwise(q)
    return F.when(d > 0, signed.cast("double") / F.lit(float(10 ** places)))


def exact_mean_rounded(decimal_sum: Column, count: Column, scale: int, places: int) -> Column:
    """Mean of decimal values with ``scale`` decimals, from their sum and count,
    rounded half away from zero to ``places`` decimals from the exact value."""
    units = (decimal_sum * F.lit(10 ** scale)).cast(_INT)
    return exact_ratio_rounded(units, count.cast(_INT) * _big(10 ** scale), places)


def exact_mean(total: Column, count: Column) -> Column:
    """Unrounded mean as a double: the exact sum divided by the count."""
    return F.when(count > 0, total.cast("double") / count.cast("double"))


def percent_rounded(part: Column, whole: Column, places: int) -> Column:
    """``100 * part / whole`` rounded half away from zero to ``places`` decimals."""
    return exact_ratio_rounded(part.cast(_INT) * _big(100), whole, places)
