"""Number cleaning and formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column) -> Column:
    """NaN readings count as missing; Spark would order NaN above every number."""
    return F.when(~F.isnan(c), c)


def finite_or_null(c: Column) -> Column:
    """Only finite readings survive; NaN and infinities become null."""
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def plain_decimal(c: Column) -> Column:
    """Shortest decimal text of a double without an exponent, e.g. ``1750.0``,
    ``0.725``, ``0.0001``.

    Spark renders a double in scientific form outside [1e-3, 1e7); those are
    rewritten by moving the decimal point of the mantissa.
    """
    s = c.cast("string")
    sign = F.when(F.startswith(s, F.lit("-")), F.lit("-")).otherwise(F.lit(""))
    body = F.regexp_replace(s, "^-", "")
    mant = F.regexp_extract(body, r"^([0-9]+)\.?([0-9]*)E(-?[0-9]+)$", 1)
    frac = F.regexp_extract(body, r"^([0-9]+)\.?([0-9]*)E(-?[0-9]+)$", 2)
    exp = F.regexp_extract(body, r"^([0-9]+)\.?([0-9]*)E(-?[0-9]+)$", 3).try_cast("int")
    digits = F.concat(mant, frac)
    point = F.length(mant) + exp  # position of the decimal point within digits
    int_part = F.when(
        point <= 0, F.lit("0")
    ).otherwise(F.rpad(digits, F.greatest(point, F.length(digits)), "0").substr(F.lit(1), point))
    frac_part = F.when(
        point <= 0, F.concat(F.repeat(F.lit("0"), -point), digits)
    ).otherwise(F.substring(F.concat(digits, F.lit("")), point + 1, 1 << 20))
    frac_part = F.regexp_replace(frac_part, "0+$", "")
    frac_part = F.when(frac_part == "", F.lit("0")).otherwise(frac_part)
    sci = F.concat(sign, int_part, F.lit("."), frac_part)
    return F.when(F.instr(s, "E") > 0, sci).otherwise(s)
