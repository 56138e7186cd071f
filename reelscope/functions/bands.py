"""Upper-inclusive age bands."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Band upper bounds: up to 18, 19 to 35, 36 to 50, and over 50.
AGE_BOUNDS = (18, 35, 50)
# Band names used by the statistics tables.
AGE_BAND_LABELS = ("0-18", "18-35", "35-50", "50+")
# Band names printed in the age report file; its third label reads 35-45 although it covers 36 to 50.
AGE_REPORT_LABELS = ("0-18", "18-35", "35-45", "50+")


def age_band(age, bounds: Sequence[int] = AGE_BOUNDS, labels: Sequence[str] = AGE_BAND_LABELS) -> Column:
    """Band label of an age: band i holds ages up to bounds[i] (inclusive); null age gives null."""
    if len(labels) != len(bounds) + 1:
        raise ValueError("need one more label than bounds")
    age = F.col(age) if isinstance(age, str) else age
    expr = None
    for bound, label in zip(bounds, labels):
        expr = F.when(age <= bound, label) if expr is None else expr.when(age <= bound, label)
    return expr.when(age.isNotNull(), labels[-1])


def band_index(age, bounds: Sequence[int] = AGE_BOUNDS) -> Column:
    """0-based band number of an age, null for null age."""
    age = F.col(age) if isinstance(age, str) else age
    expr = None
    for i, bound in enumerate(bounds):
        expr = F.when(age <= bound, i) if expr is None else expr.when(age <= bound, i)
    return expr.when(age.isNotNull(), len(bounds))
