"""Display strings for dashboard tiles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def currency_text(amount: str | Column) -> Column:
    """'$' then the amount rounded to whole units, halves to even, with a sign
    when negative and commas between thousands, e.g. '$1,447,849,638' or
    '$-1,205'.  Null stays null."""
    return F.concat(F.lit("$"), F.format_number(amount, 0))


def percent_text(value: str | Column) -> Column:
    """A value with at most two decimals printed as its shortest decimal with at
    least one fractional digit, then '%', e.g. '25.93%' or '26.0%'."""
    v = F.col(value) if isinstance(value, str) else value
    fixed = v.cast("decimal(38,2)").cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(fixed, "0+$", ""), r"\.$", ".0")
    return F.concat(trimmed, F.lit("%"))
