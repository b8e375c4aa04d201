"""Number expressions: strict parsing of CSV cells and text rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional minus and digits (leading zeros allowed).
INTEGER_PATTERN = r"^-?[0-9]+\z"
# Optional minus and digits with at most one decimal point, or NaN.
NUMBER_PATTERN = r"^(-?([0-9]+\.?[0-9]*|\.[0-9]+)|NaN)\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_strict_int(text) -> Column:
    """Parse an integer cell; junk, blanks inside and out-of-range values give NULL."""
    text = _col(text)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def parse_strict_number(text) -> Column:
    """Parse a number cell such as ``12.99``, ``-3``, ``.5`` or ``NaN``.

    Currency signs, thousands separators and exponents are not numbers here.
    """
    text = _col(text)
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def _decimal_pattern(value: Column) -> Column:
    """``format_number`` with the ``0.00`` pattern: no grouping separators,
    at least one integer digit, two decimals."""
    return F.call_function("format_number", value, F.lit("0.00"))


def format_two_decimals(value) -> Column:
    """Render a double with exactly two decimals, rounding half away from zero.

    Rounding works on the exact binary value of the double, so 1.005 (stored
    just below 1.005) gives ``1.00`` while 0.125 (stored exactly) gives
    ``0.13``.  ``format_number`` with a ``0.00`` pattern rounds the exact
    value half-to-even; the two rules differ only on exact ties, which are
    the odd multiples of 1/8, and those are spelled out here directly.
    NaN gives ``NaN`` and NULL stays NULL.
    """
    value = _col(value)
    magnitude = F.abs(value)
    whole = F.floor(magnitude)
    # Eighths in the fraction; an odd count is an exact tie at two decimals.
    eighths = (magnitude - whole) * F.lit(8.0)
    exact_tie = (eighths % F.lit(2.0)) == F.lit(1.0)
    # An exact tie has a fraction of .125, .375, .625 or .875; away from zero
    # these round to .13, .38, .63 and .88.
    tie_decimals = F.element_at(F.create_map(
        F.lit(1), F.lit("13"), F.lit(3), F.lit("38"), F.lit(5), F.lit("63"), F.lit(7), F.lit("88")
    ), eighths.cast("int"))
    tie_rounded = F.concat(
        F.when(value < 0, F.lit("-")).otherwise(F.lit("")), whole.cast("long").cast("string"), F.lit("."), tie_decimals
    )
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(value), F.lit("NaN"))
        .when(value == F.lit(float("inf")), F.lit("Infinity"))
        .when(value == F.lit(float("-inf")), F.lit("-Infinity"))
        .when(exact_tie, tie_rounded)
        .otherwise(_decimal_pattern(value))
    )


def java_double_text(value) -> Column:
    """Render a double as the JVM prints it: ``125.0``, ``50.25``,
    ``1.23456789E7``, ``5.0E-4``, ``NaN``; NULL gives NULL."""
    return _col(value).cast("string")
