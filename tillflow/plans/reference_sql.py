"""Reference SQL for DuckDB, used to check the Spark plans independently.

Each ``sql/<query>.sql`` states what one query returns in plain SQL over
the input tables registered as views under their own names.  They use the
naive formulations on purpose (row-level fan-out joins, all pairs per
basket) so that they check the optimised Spark plans rather than mirror
them.  ``silver_all`` (silver form of every landed row) and
``current_lines`` (silver form of the newest version of every line) are
prepended as common table expressions.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _silver_select(source: str) -> str:
    """DuckDB form of the silver cleaning rules over ``source``."""
    state = "coalesce(upper(ship_state), 'N/A')"
    qty = r"try_cast(nullif(regexp_extract(Qty, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1), '') AS INTEGER)"
    amt = (r"CASE WHEN regexp_full_match(coalesce(Amount, '0'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') "
           r"THEN try_cast(coalesce(Amount, '0') AS DOUBLE) END")
    return f"""SELECT "index" AS id, Order_ID,
    CASE WHEN regexp_full_match("Date", '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{2}}')
         THEN try_cast('20' || substr("Date", 7, 2) || '-' || substr("Date", 1, 2) || '-' || substr("Date", 4, 2) AS DATE)
    END AS Order_Date,
    Status AS Order_Status, Fulfilment, Sales_Channel, ship_service_level AS Ship_Status, Style, SKU,
    upper(Category) AS Category, Size, ASIN, coalesce(Courier_Status, 'N/A') AS Delivery_Status,
    {qty} AS Quantity, coalesce(currency, 'N/A') AS Currency, {amt} AS Amount,
    coalesce(upper(ship_city), 'N/A') AS Ship_City,
    CASE {state} WHEN 'RJ' THEN 'RAJSHTHAN' WHEN 'NL' THEN 'NAGALAND' WHEN 'AR' THEN 'ARUNACHAL PRADESH'
         WHEN 'PB' THEN 'PUNJAB' ELSE {state} END AS Ship_State,
    coalesce(ship_postal_code, 'N/A') AS Ship_Postal_Code, coalesce(ship_country, 'N/A') AS Ship_Country, B2B,
    coalesce({amt} / nullif(coalesce({qty}, 1), 0), 0.0) AS Price,
    source_file, landed_at, promotion_ids
  FROM {source}"""


def common_ctes() -> str:
    newest = ('(SELECT * EXCLUDE (_k) FROM (SELECT *, row_number() OVER (PARTITION BY "index" '
              'ORDER BY landed_at DESC, source_file DESC) AS _k FROM order_lines_raw) WHERE _k = 1)')
    return (f"silver_all AS ({_silver_select('order_lines_raw')}),\n"
            f"current_lines AS ({_silver_select(newest)})")


def compose(body: str) -> str:
    """Prefix a query's own SQL with the shared CTEs."""
    lines = [ln for ln in body.strip().splitlines() if not ln.lstrip().startswith("--")]
    text = "\n".join(lines).strip()
    if text[:4].upper() == "WITH":
        return f"WITH {common_ctes()},\n{text[4:].lstrip()}"
    return f"WITH {common_ctes()}\n{text}"


def reference_sql(name: str) -> str:
    return compose((SQL_DIR / f"{name}.sql").read_text())


def all_reference_sql() -> dict[str, str]:
    return {p.stem: reference_sql(p.stem) for p in sorted(SQL_DIR.glob("*.sql"))}
