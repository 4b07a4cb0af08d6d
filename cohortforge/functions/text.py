"""Text helpers for flowsheet values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction.
PLAIN_DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def is_plain_decimal(text: Column) -> Column:
    """True when the text is a plain decimal number such as ``-6.2``.

    ``try_cast`` alone would accept ``5d`` or ``1e3``; lab text must not.
    """
    return F.coalesce(text.rlike(PLAIN_DECIMAL_PATTERN), F.lit(False))


def plain_number_text(x: Column) -> Column:
    """Write a double as plain decimal text: no exponent and no trailing ``.0``.

    Spark writes the shortest round-trip digits, switching to ``1.0E7`` style
    for large and small magnitudes; the exponent is expanded here by moving the
    decimal point, so the digits themselves are never re-rounded.
    """
    s = x.cast("string")
    negative = s.startswith("-")
    mantissa = F.regexp_extract(s, r"^-?([0-9.]+)E", 1)
    exponent = F.regexp_extract(s, r"E(-?[0-9]+)$", 1).cast("int")
    int_part = F.substring_index(mantissa, ".", 1)
    frac_part = F.when(mantissa.contains("."), F.substring_index(mantissa, ".", -1)).otherwise(F.lit(""))
    digits = F.concat(int_part, frac_part)
    point = F.length(int_part) + exponent
    n = F.length(digits)
    expanded = (
        F.when(point >= n, F.concat(digits, F.repeat(F.lit("0"), point - n)))
        .when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
        .otherwise(F.concat(F.substring(digits, 1, 1000).substr(F.lit(1), point), F.lit("."),
                            digits.substr(point + 1, F.lit(1000))))
    )
    expanded = F.when(expanded.contains("."), F.regexp_replace(F.regexp_replace(expanded, "0+$", ""), r"\.$", "")
                      ).otherwise(expanded)
    # A leading run of zeros can appear when the mantissa is 0.x; drop it but keep "0.".
    expanded = F.regexp_replace(expanded, r"^0+([0-9])", "$1")
    with_sign = F.when(negative, F.concat(F.lit("-"), expanded)).otherwise(expanded)
    plain = F.regexp_replace(s, r"\.0$", "")
    return F.when(x.isNull(), F.lit(None).cast("string")).when(s.contains("E"), with_sign).otherwise(plain)
