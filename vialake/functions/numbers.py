"""Strict parsing of coordinate text.

Coordinates arrive as text from JSON, from the landing layer and from the
gazetteer dump.  Spark's own string-to-double cast is lenient: it accepts
``1d``, hexadecimal floats, ``Infinity`` and ``NaN``.  Only plain decimal or
exponent forms count as numbers here, and only finite ones.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits with an optional point (or a point and digits),
# optional exponent.  Nothing else: no hex, no type suffix, no words.
PLAIN_NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# White space removed around a field: space, tab, newline, vertical tab,
# form feed and carriage return.
WHITE_SPACE = " \t\n\u000b\f\r"


def strip_white_space(col: Column | str) -> Column:
    """Remove leading and trailing white space, keeping inner text as is."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITE_SPACE))


def parse_plain_number(col: Column | str) -> Column:
    """Text to double, or null unless the trimmed text is a finite plain number.

    The cast rounds the decimal value to the nearest double.  Values that
    overflow to infinity are rejected, so the result is always finite.
    """
    text = strip_white_space(col)
    value = F.when(text.rlike(PLAIN_NUMBER_PATTERN), text.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)


def is_finite(col: Column | str) -> Column:
    """True for a non-null double that is neither NaN nor infinite."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))
