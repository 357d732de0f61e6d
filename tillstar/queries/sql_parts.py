"""DuckDB SQL fragments shared across query definitions."""

from __future__ import annotations

from tillstar.schema import FACT, LINE_COLUMNS, STAGING_COLUMNS, TYPES, WIDTHS, Table

STAGING_LIST = ", ".join(STAGING_COLUMNS)
LINE_LIST = ", ".join(LINE_COLUMNS)
FACT_LIST = ", ".join(FACT.columns)

WITH_CUSTOMERS = "fact_sales JOIN dim_customers USING (customer_id)"
WITH_LOCATIONS = "fact_sales JOIN dim_locations USING (postal_code)"
WITH_PRODUCTS = "fact_sales JOIN dim_products USING (product_id)"
STAR_JOIN = f"{WITH_CUSTOMERS} JOIN dim_locations USING (postal_code) JOIN dim_products USING (product_id)"


def total(amount: str) -> str:
    return f"coalesce(sum({amount}), 0)::DECIMAL(22, 4)"


def ratio(numerator: str, denominator: str) -> str:
    return f"({numerator})::DOUBLE / nullif(({denominator})::DOUBLE, 0)"


AMOUNTS = f"{total('sales')} AS total_sales, {total('profit')} AS total_profit"
MARGIN = ratio("sum(profit)", "sum(sales)")
MARGIN_PERCENT = f"round(100 * {MARGIN}, 2) AS profit_margin_pct"
HEADLINE_MEASURES = f"""{AMOUNTS}, count(DISTINCT order_id) AS total_orders,
    coalesce({MARGIN}, 0) AS profit_margin,
    coalesce({ratio("sum(sales)", "count(DISTINCT order_id)")}, 0) AS average_order_value"""


def month_ends(source: str, first: str = "min(order_date)") -> str:
    """Build a subquery with the `month_end` of every month from `first` through the last order in `source`."""
    month_starts = f"generate_series(date_trunc('month', {first}), max(order_date), INTERVAL 1 MONTH)"
    return f"(SELECT last_day(unnest({month_starts})) AS month_end FROM {source})"


def title_case(expr: str) -> str:
    tokens = rf"regexp_extract_all(trim({expr}, ' '), '[\pL\pN]+|[^\pL\pN]+')"
    capitalized = f"array_to_string([upper(piece[1]) || lower(piece[2:]) FOR piece IN {tokens}], '')"
    return f"CASE WHEN {expr} IS NOT NULL THEN coalesce({capitalized}, '') END"


TRIMMED_COLUMNS = (
    "customer_id",
    "customer_name",
    "product_id",
    "product_name",
    "city",
    "state",
    "country",
)
MISSING_REQUIRED = " OR ".join(f"{name} IS NULL" for name in LINE_COLUMNS)
OUT_OF_RANGE = "sales < 0 OR quantity < 1 OR discount NOT BETWEEN 0 AND 1"
EXCEEDS_WIDTH = " OR ".join(
    f"length(rtrim({name}, ' ')) > {width}" for name, width in WIDTHS.items()
)
SALE_KEY_MATCH = " AND ".join(
    f"earlier.{name} = line.{name}"
    for name in ("order_id", "customer_id", "product_id", "sales")
)


def load_stage_ctes(source: str = "staging_sales") -> str:
    """Build one CTE per load stage of an extract: `standard`, `cleaned`, `sound` and `loaded`."""
    return f"""
standard AS (
    SELECT * REPLACE (
        {", ".join(f"trim({name}, ' ') AS {name}" for name in TRIMMED_COLUMNS)},
        coalesce(postal_code, 99999) AS postal_code,
        {title_case("category")} AS category,
        {title_case("sub_category")} AS sub_category)
    FROM {source}),
cleaned AS (
    SELECT * FROM standard line
    WHERE NOT EXISTS (FROM standard earlier WHERE {SALE_KEY_MATCH} AND earlier.row_id < line.row_id)),
sound AS (SELECT DISTINCT * FROM cleaned WHERE NOT ({MISSING_REQUIRED} OR {OUT_OF_RANGE} OR {EXCEEDS_WIDTH})),
loaded AS (SELECT * FROM sound QUALIFY count(*) OVER (PARTITION BY row_id) = 1)"""


def latest_rows(dimension: Table, source: str) -> str:
    """Build a subquery with each key's latest attributes by `row_id`, skipping rows with a null dimension column."""
    all_not_null = " AND ".join(f"{name} IS NOT NULL" for name in dimension.columns)
    order_by = ", ".join(
        f"{name} DESC NULLS LAST" for name in ("row_id", *dimension.attributes)
    )
    return f"""(SELECT {", ".join(dimension.columns)} FROM {source} WHERE {all_not_null}
    QUALIFY row_number() OVER (PARTITION BY {dimension.key} ORDER BY {order_by}) = 1)"""


NUMBER_FORM = r"[+-]?\d+(\.\d+)?([eE][+-]?\d+)?"
_CSV_FIELD = r'"(?:[^"]|"")*"|[^",]*'

# Splits each CSV line into unquoted `fields`, which is null if the line is empty or has malformed quoting.
SPLIT_LINES = f"""
split_lines AS (
    SELECT file_name, line_no, line_text,
        CASE WHEN body <> '' AND regexp_full_match(body, '({_CSV_FIELD})(,({_CSV_FIELD}))*') THEN
            [CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE nullif(field, '') END
             FOR field IN regexp_extract_all(',' || body, ',({_CSV_FIELD})', 1)]
        END AS fields
    FROM (SELECT *, if(line_no = 1, ltrim(line_text, chr(65279)), line_text) AS body FROM csv_lines))"""


def _typed_field(position: int, name: str) -> str:
    field = f"fields[{position}]"
    data_type = TYPES[name].simpleString()
    trimmed = f"trim({field}, ' ')"
    if data_type == "string":
        return field
    if data_type == "date":
        is_date = (
            rf"regexp_full_match({trimmed}, '\d{{4}}-\d\d-\d\d|\d\d?/\d\d?/\d{{4}}')"
        )
        return f"CASE WHEN {is_date} THEN try_strptime({trimmed}, ['%Y-%m-%d', '%m/%d/%Y'])::DATE END"
    scale_check = (
        "true"
        if data_type.startswith("decimal")
        else f"TRY_CAST({trimmed} AS DECIMAL(38, 18)) % 1 = 0"
    )
    return f"CASE WHEN regexp_full_match({trimmed}, '{NUMBER_FORM}') AND {scale_check} THEN TRY_CAST({trimmed} AS {data_type}) END"


_POSITIONS = list(enumerate(STAGING_COLUMNS, start=1))
_FIRST_UNPARSEABLE_COLUMN = " ".join(
    f"WHEN fields[{n}] IS NOT NULL AND {name} IS NULL THEN '{name}'"
    for n, name in _POSITIONS
)

# `checked` holds each data line with its typed values and any rejection `reason`; `accepted` holds the valid rows.
PARSED_LINES = f"""{SPLIT_LINES},
typed AS (
    SELECT *, {", ".join(f"{_typed_field(n, name)} AS {name}" for n, name in _POSITIONS)}
    FROM split_lines WHERE line_no <> 1 AND line_text <> ''),
checked AS (
    SELECT *, CASE WHEN len(fields) = 22 THEN CASE {_FIRST_UNPARSEABLE_COLUMN} END END AS column_name,
        CASE WHEN len(fields) IS DISTINCT FROM 22 THEN 'malformed'
             WHEN column_name IS NOT NULL THEN 'bad_value' END AS reason
    FROM typed),
accepted AS (SELECT {STAGING_LIST} FROM checked WHERE reason IS NULL)"""
