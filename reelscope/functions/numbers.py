"""Number parsing and report number formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"
PLAIN_INTEGER = r"^[+-]?[0-9]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(c) -> Column:
    """A plain decimal number (optional sign, digits, optional fraction) as DOUBLE, else null."""
    c = _col(c)
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast("double"))


def parse_integer(c, type_name: str = "bigint") -> Column:
    """An optional sign and digits as an integer of ``type_name``; null when unreadable or out of range."""
    c = _col(c)
    return F.when(c.rlike(PLAIN_INTEGER), c.try_cast(type_name))


def float_two_decimals(c, empty: str = "NaN") -> Column:
    """Narrow to a 32-bit float and print two decimals, rounded half up from the float's value.

    A mean of 3.725 prints ``3.72`` because its nearest float lies just below.
    Null prints ``empty``.
    """
    c = _col(c)
    narrowed = c.cast("float").cast("double")
    # format_string prints a null argument as text, so nulls are handled first.
    return F.when(c.isNull(), F.lit(empty)).otherwise(F.format_string("%.2f", F.round(narrowed, 2)))


def float_shortest(c, empty: str = "NA") -> Column:
    """Narrow to a 32-bit float and print the shortest decimal that reads back as it ('4.0', '3.6666667')."""
    return F.coalesce(_col(c).cast("float").cast("string"), F.lit(empty))
