"""Number-to-text and tokenising expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Unicode white space at either end.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
# Tokens: maximal runs of Unicode letters and digits.
TOKEN_PATTERN = r"[\p{L}\p{Nd}]+"


def strip_space(c: Column) -> Column:
    """Trim Unicode white space at both ends (``trim`` alone strips only spaces)."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def parse_decimal(c: Column) -> Column:
    """A double from text holding a plain decimal number, else null.

    ``try_cast`` alone would also accept forms such as ``12d``, ``NaN`` or
    ``Infinity``; the pattern keeps only plain numbers.
    """

    def number(text: Column) -> Column:
        return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))

    return F.coalesce(number(c), number(strip_space(c)))


def number_text(x: Column) -> Column:
    """Shortest text that reads back as the same double, without a trailing ``.0``.

    31.0 gives ``31``, 26.4 gives ``26.4``, 1.5e-7 gives ``0.00000015`` and -0.0
    gives ``0``.  Spark writes very large and small numbers with an exponent;
    their digits are kept and only the point moves.
    """
    s = x.cast("string")
    digits = F.regexp_replace(F.substring_index(s, "E", 1), r"^-|\.0$|\.", "")
    exponent = F.substring_index(s, "E", -1).try_cast("int")
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    whole = F.rpad(digits, exponent + 1, F.lit("0"))
    rest = F.substring(digits, exponent + 2, F.length(digits))
    large = F.when(F.length(digits) > exponent + 1, F.concat(whole, F.lit("."), rest)).otherwise(whole)
    moved = F.concat(F.when(x < 0, "-").otherwise(""), F.when(exponent < 0, small).otherwise(large))
    return F.when(x == 0, F.lit("0")).when(s.contains("E"), moved).otherwise(F.regexp_replace(s, r"\.0$", ""))


def fixed(x: Column, digits: int) -> Column:
    """Fixed-point text with 0 or 1 decimals, rounded from the exact binary value.

    Halves go away from zero, judged on the exact stored value, so 1.45 (stored
    just below 1.45) gives ``1.4`` and 26.25 gives ``26.3``.  For one decimal the
    product 10·|x| is formed as 8·|x| + 2·|x| with its rounding error carried
    separately, which decides the halfway cases exactly.
    """
    a = F.abs(x)
    if digits == 0:
        whole = F.floor(a)
        units = whole + F.when(a - whole >= 0.5, 1).otherwise(0)
        body = units.cast("bigint").cast("string")
    elif digits == 1:
        s = a * 8.0 + a * 2.0
        err = a * 2.0 - (s - a * 8.0)
        base = F.floor(s)
        frac = s - base
        up = (frac > 0.5) | ((frac == 0.5) & (err >= 0))
        tenths = (base + F.when(up, 1).otherwise(0)).cast("bigint")
        body = F.concat(
            F.floor(tenths / 10).cast("bigint").cast("string"),
            F.lit("."),
            (tenths % 10).cast("string"),
        )
    else:
        raise ValueError("digits must be 0 or 1")
    sign = F.when(x < 0, F.lit("-")).otherwise(F.lit(""))
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(a >= 1e15, F.format_string(f"%.{digits}f", x))  # too large to count in tenths
        .otherwise(F.concat(sign, body))
    )


def tokens(c: Column) -> Column:
    """Lower-cased maximal runs of Unicode letters and digits."""
    return F.regexp_extract_all(F.lower(c), F.lit(TOKEN_PATTERN), 0)


def interval_seconds(text: str) -> int:
    """Seconds in a duration such as ``10 minutes``, ``3 days`` or ``90 seconds``."""
    units = {"second": 1, "minute": 60, "hour": 3600, "day": 86400, "week": 604800}
    amount, unit = text.strip().split(None, 1)
    unit = unit.strip().lower().rstrip("s")
    return int(float(amount) * units[unit])
