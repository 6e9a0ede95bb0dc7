"""Text helpers: Unicode-aware strip and decimal rendering of doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space plus the four ASCII separator controls, which Python's str.strip also removes.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"

# Java's rendering of a double in E notation: sign, one digit, fraction digits, exponent.
_E_NOTATION = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"


def strip_unicode(text: Column) -> Column:
    """Remove leading and trailing Unicode white space, tabs included (``trim`` only removes spaces)."""
    return F.regexp_replace(text, _EDGE_SPACE, "")


def shortest_decimal_text(value: Column) -> Column:
    """A double as the shortest positional decimal that reads back to the same value.

    276500.0 -> '276500.0', 12345678.5 -> '12345678.5', 1.0E7 -> '10000000.0', 5.0E-4 -> '0.0005'.
    Spark already picks the shortest digits but writes E notation outside [1e-3, 1e7); this
    moves the decimal point instead.
    """
    s = value.cast("double").cast("string")
    sign = F.regexp_extract(s, _E_NOTATION, 1)
    lead = F.regexp_extract(s, _E_NOTATION, 2)
    frac = F.regexp_extract(s, _E_NOTATION, 3)
    frac = F.when(frac == "0", F.lit("")).otherwise(frac)
    digits = F.concat(lead, frac)
    exp = F.regexp_extract(s, _E_NOTATION, 4).cast("int")
    n = F.length(digits)
    big = F.when(
        n <= exp + 1, F.concat(digits, F.repeat(F.lit("0"), exp + 1 - n), F.lit(".0"))
    ).otherwise(F.concat(digits.substr(F.lit(1), exp + 1), F.lit("."), digits.substr(exp + 2, n)))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    expanded = F.concat(sign, F.when(exp >= 0, big).otherwise(small))
    return F.when(s.rlike(_E_NOTATION), expanded).otherwise(s)
