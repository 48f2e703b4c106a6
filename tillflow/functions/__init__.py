"""Column expressions built only from ``pyspark.sql.functions``.

They stay inside whole-stage code generation: no Python UDF is involved.
"""

from tillflow.functions.cleaning import (
    fill_text,
    parse_amount,
    parse_date,
    parse_quantity,
    recode_state,
    unit_price,
    upper_text,
)
from tillflow.functions.labels import majority_label, segment_label
from tillflow.functions.money import (
    USD_RATE,
    exact_money,
    exact_sum,
    round_money,
    to_decimal,
    to_usd,
)
from tillflow.functions.time import utc_date, week_start

__all__ = [
    "fill_text", "parse_amount", "parse_date", "parse_quantity", "recode_state",
    "unit_price", "upper_text", "majority_label", "segment_label", "USD_RATE",
    "exact_money", "exact_sum", "round_money", "to_decimal", "to_usd", "utc_date",
    "week_start",
]
