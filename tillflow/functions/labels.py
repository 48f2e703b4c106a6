"""Labels used by the segment and service-level reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def segment_label(c: str | Column) -> Column:
    """'B2C' for a flag of exactly 'False'; anything else, NULL included, is 'B2B'."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.eqNullSafe(F.lit("False")), F.lit("B2C")).otherwise(F.lit("B2B"))


def majority_label(expedited: str | Column, standard: str | Column) -> Column:
    """Names the larger of two counts; a tie goes to 'Standard'."""
    e = F.col(expedited) if isinstance(expedited, str) else expedited
    s = F.col(standard) if isinstance(standard, str) else standard
    return F.when(e > s, F.lit("Expedited")).otherwise(F.lit("Standard"))
