"""Parsing and cleaning rules that turn raw report text into silver values.

Every rule is lenient: malformed text becomes NULL rather than failing the
job, whatever the session's ANSI setting, because only ``try_*`` forms and
regular expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SENTINEL = "N/A"

# State codes and misspellings the silver layer rewrites after upper-casing.
# 'RAJSHTHAN' is the spelling the published tables have always carried.
STATE_RECODES = {
    "RJ": "RAJSHTHAN",
    "NL": "NAGALAND",
    "AR": "ARUNACHAL PRADESH",
    "PB": "PUNJAB",
}

_DATE_SHAPE = r"^[0-9]{2}-[0-9]{2}-[0-9]{2}\z"
_QUANTITY_SHAPE = r"^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*\z"
_AMOUNT_SHAPE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: str | Column) -> Column:
    """Order date from exactly ``MM-dd-yy`` (two digits each) in the 2000s.

    Other layouts, surrounding spaces and impossible days give NULL.
    """
    c = _col(c)
    iso = F.concat(F.lit("20"), F.substring(c, 7, 2), F.lit("-"), F.substring(c, 1, 2), F.lit("-"),
                   F.substring(c, 4, 2))
    return F.when(c.rlike(_DATE_SHAPE), F.try_to_date(iso, "yyyy-MM-dd")).cast("date")


def parse_quantity(c: str | Column) -> Column:
    """Signed integer part of a plain number such as ``' 2'`` or ``'1.0'``; else NULL."""
    digits = F.regexp_extract(_col(c), _QUANTITY_SHAPE, 1)
    return F.when(digits != "", digits.try_cast("int")).cast("int")


def parse_amount(c: str | Column) -> Column:
    """Line amount: missing is 0; a plain decimal parses; other text is NULL."""
    filled = F.coalesce(_col(c), F.lit("0"))
    return F.when(filled.rlike(_AMOUNT_SHAPE), filled.try_cast("double")).cast("double")


def unit_price(amount: str | Column, quantity: str | Column) -> Column:
    """Amount per unit; a missing quantity counts as one unit.

    A zero quantity or a missing amount gives 0, so the price is never NULL.
    """
    q = F.coalesce(_col(quantity), F.lit(1))
    return F.coalesce(F.try_divide(_col(amount), q), F.lit(0.0)).cast("double")


def upper_text(c: str | Column) -> Column:
    """Unicode-aware upper case; NULL stays NULL and nothing is trimmed."""
    return F.upper(_col(c))


def fill_text(c: str | Column, sentinel: str = SENTINEL) -> Column:
    """Replace NULL with the ``N/A`` sentinel."""
    return F.coalesce(_col(c), F.lit(sentinel))


def recode_state(c: str | Column, mapping: dict[str, str] | None = None) -> Column:
    """Rewrite exact state codes; every other value passes through unchanged."""
    mapping = STATE_RECODES if mapping is None else mapping
    c = _col(c)
    if not mapping:
        return c
    expr = None
    for code, name in mapping.items():
        expr = (F.when(c == code, F.lit(name)) if expr is None
                else expr.when(c == code, F.lit(name)))
    return expr.otherwise(c)
