"""Numeric expressions: NaN handling, clipping, rounding and vector math."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(col: Column) -> Column:
    """NaN becomes NULL; other values pass through."""
    return F.nanvl(col, F.lit(None).cast("double"))


def clip_unit(col: Column) -> Column:
    """Clip to [0, 1] keeping NULL (least/greatest would turn NULL into a bound)."""
    return F.when(col < 0, F.lit(0.0)).when(col > 1, F.lit(1.0)).otherwise(col)


def round_half_even(col: Column, places: int) -> Column:
    """Half-to-even rounding of a double to a number of decimal places."""
    return F.bround(col, places)


def exact_ratio(num: Column, den: Column, places: int) -> Column:
    """num / den of whole numbers, den positive, rounded once, half-to-even; NULL
    when den is 0. Rounding looks at the remainder, not at a quotient that has been
    rounded before."""
    n = num.cast("decimal(38,0)") * F.lit(10**places)
    d = F.when(den != 0, den.cast("decimal(38,0)"))
    rest = F.pmod(n, d)
    low = F.bround((n - rest) / d, 0).cast("long")
    up = (2 * rest > d) | ((2 * rest == d) & (F.pmod(low, F.lit(2)) == 1))
    return (low + up.cast("long")) / F.lit(float(10**places))


def score_units(score: Column) -> Column:
    """A 4-place score as a whole number of ten-thousandths."""
    return F.bround(score * F.lit(10000.0), 0).cast("long")


def units_to_score(units: Column) -> Column:
    """Whole or half ten-thousandths back to a 4-place score, half-to-even."""
    return (F.bround(units.cast("decimal(38,6)"), 0) / F.lit(10000)).cast("double")


def dot(a: Sequence[Column], b: Sequence[Column]) -> Column:
    """Unrolled dot product; keeps whole-stage code generation."""
    return reduce(add, [x * y for x, y in zip(a, b, strict=True)])


def norm(a: Sequence[Column]) -> Column:
    """Euclidean length of a vector held in columns."""
    return F.sqrt(dot(a, a))


def unit(a: Sequence[Column]) -> list[Column]:
    """The vector divided by its length; the zero vector stays zero."""
    n = norm(a)
    return [F.when(n > 0, x / n).otherwise(F.lit(0.0)) for x in a]


def squared_distance(a: Sequence[Column], b: Sequence[Column]) -> Column:
    """Squared Euclidean distance between two vectors held in columns."""
    return reduce(add, [(x - y) * (x - y) for x, y in zip(a, b, strict=True)])
