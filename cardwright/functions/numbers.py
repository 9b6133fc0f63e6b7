"""Number parsing expressions for the warehouse's text-typed codes and measures.

Card keys are strict: padded digits read as a 64-bit integer, anything else
is rejected. Codes and measures are lenient: text that is a decimal number
becomes a number, other text becomes NULL. Spark's own casts accept forms
such as ``'1d'`` or ``'NaN'`` for doubles, so a pattern guards each cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardwright.functions.text import strip

# Optional sign followed by ASCII digits (a whole number).
INTEGER_TEXT = r"^[+-]?[0-9]+$"
# Optional sign, digits with an optional fraction (or a bare fraction), and an
# optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

_LONG_LIMIT = 9.223372036854775807e18


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def try_long(text: Column) -> Column:
    """Whole-number text as bigint; NULL for other text or on overflow."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def card_key(c) -> Column:
    """Stripped card text as a 64-bit integer, NULL when it does not parse."""
    return try_long(strip(_col(c)))


def card_key_parses(c) -> Column:
    """True when the card text is NULL or reads as a 64-bit integer."""
    raw = _col(c)
    return raw.isNull() | card_key(raw).isNotNull()


def strict_card_key(c, what: str = "card_no") -> Column:
    """Stripped card text as bigint; text that does not parse fails the job."""
    raw = _col(c)
    parsed = card_key(raw)
    return (F.when(raw.isNull(), F.lit(None).cast("bigint"))
            .when(parsed.isNotNull(), parsed)
            .otherwise(F.raise_error(F.concat(F.lit(f"{what} is not an integer: "), raw)).cast("bigint")))


def decimal_or_null(c) -> Column:
    """Stripped decimal-number text as double; other text (NaN, '', '1d') is NULL."""
    text = strip(_col(c))
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def integral_or_null(c) -> Column:
    """Decimal-number text with an integral value that fits 64 bits, as bigint.

    Whole-number text converts exactly; other forms ('12.0', '1e3') go through
    a double and must have no fractional part.
    """
    text = strip(_col(c))
    as_double = F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))
    via_double = F.when(
        (as_double == F.floor(as_double)) & (F.abs(as_double) < F.lit(_LONG_LIMIT)),
        as_double.cast("bigint"),
    )
    return F.coalesce(try_long(text), via_double)
