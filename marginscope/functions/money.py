"""Money, percentage and date expressions shared by the analyses.

Money stays DECIMAL so that sums are exact and do not depend on row order or
partitioning; ratios and scores are taken in DOUBLE from those exact sums.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Result type of money sums.
AMOUNT = DecimalType(38, 2)
# Common type for comparing amounts of different scales (net amounts carry
# six decimals).  Spark compares DECIMAL(38,2) with DECIMAL(38,6) at two
# decimals, so mixed comparisons cast both sides to this first.
EXACT = DecimalType(38, 6)

HUNDRED = Decimal("100.00")
ONE_PERCENT = Decimal("0.01")


def to_cents(amount: str | Column) -> Column:
    """A DECIMAL(18,2) amount as a whole number of cents (exact)."""
    return ((F.col(amount) if isinstance(amount, str) else amount) * F.lit(100)).cast("long")


def from_cents(cents: str | Column) -> Column:
    """Whole cents back to DECIMAL(38,2) (exact)."""
    c = F.col(cents) if isinstance(cents, str) else cents
    return (c.cast("decimal(38,0)") * F.lit(ONE_PERCENT)).cast(AMOUNT)


def cents_total(cents: str | Column) -> Column:
    """Sum of whole cents, returned as DECIMAL(38,2); null when every term is null.

    Line-level money is carried as 64-bit cents: Spark keeps decimals wider
    than 18 digits as objects, so summing cents as longs is about twice as
    fast on the largest table.  ANSI mode turns an overflow into an error,
    and 2^63 cents is far beyond any revenue total.
    """
    return from_cents(F.sum(cents))


def line_cents(quantity: str | Column, price: str | Column) -> Column:
    """quantity x price in whole cents; null when either factor is null."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    return q.cast("long") * to_cents(price)


def amount_sum(column: str | Column) -> Column:
    """Exact sum of money, null when every term is null."""
    return F.sum(column).cast(AMOUNT)


def amount_sum_or_zero(column: str | Column) -> Column:
    """Exact sum of the non-null amounts, 0 when there are none."""
    return F.coalesce(F.sum(column), F.lit(0)).cast(AMOUNT)


def zero_if_null(column: str | Column, dtype=AMOUNT) -> Column:
    col = F.col(column) if isinstance(column, str) else column
    return F.coalesce(col, F.lit(0).cast(dtype)).cast(dtype)


def net_amount(gross: str | Column, discount_percent: str | Column) -> Column:
    """gross x (1 - discount / 100), kept exact as a DECIMAL.

    A null discount is not zero: it makes the result null.  Discounts outside
    0-100 are applied as they are.
    """
    g = F.col(gross) if isinstance(gross, str) else gross
    d = F.col(discount_percent) if isinstance(discount_percent, str) else discount_percent
    return g * (F.lit(HUNDRED) - d) * F.lit(ONE_PERCENT)


def discount_amount(gross: str | Column, discount_percent: str | Column) -> Column:
    """gross x discount / 100, exact; null when either is null."""
    g = F.col(gross) if isinstance(gross, str) else gross
    d = F.col(discount_percent) if isinstance(discount_percent, str) else discount_percent
    return g * d * F.lit(ONE_PERCENT)


def as_double(column: str | Column) -> Column:
    return (F.col(column) if isinstance(column, str) else column).cast("double")


def percent_of(part: str | Column, whole: str | Column) -> Column:
    """part x 100 / whole as DOUBLE, unrounded; null when whole is 0 or null."""
    return F.try_divide(as_double(part) * F.lit(100.0), as_double(whole))


def rounded_percent_of(part: str | Column, whole: str | Column, places: int = 2) -> Column:
    """part x 100 / whole rounded half away from zero, as DOUBLE.

    The division is done in DECIMAL with 14 fractional digits so that rounding
    sees the exact decimal value, not a binary approximation of it.  Null when
    whole is 0 or null.
    """
    p = F.col(part) if isinstance(part, str) else part
    w = F.col(whole) if isinstance(whole, str) else whole
    ratio = F.try_divide(p.cast("decimal(38,16)") * F.lit(100), w)
    return F.round(ratio, places).cast("double")


def month_start(date: str | Column) -> Column:
    """First day of the date's calendar month."""
    return F.trunc(F.col(date) if isinstance(date, str) else date, "month")


def days_between(later: str | Column, earlier: str | Column) -> Column:
    """Whole days from ``earlier`` to ``later`` (negative when later is before)."""
    return F.datediff(later, earlier)
