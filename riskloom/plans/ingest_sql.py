"""DuckDB SQL reference queries for the CSV ingestion jobs."""

from pyspark.sql.types import DecimalType, DoubleType, StringType, StructField

from riskloom.plans.shared_sql import (
    DAILY_MEASURES,
    EVENT_TIME,
    HAS_REQUIRED_VALUES,
    build_delivery_validation_query,
)
from riskloom.schemas import PAYMENT, PAYMENT_HEADERS

_NUMBER_PATTERN = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"

_LINES_CTE = r"""
lines AS (
    SELECT file_id, line_no,
           regexp_replace(if(line_no = 1, ltrim(line_text, chr(65279)), line_text), '\r$', '') AS text,
           [if(regexp_full_match(f, '"([^"]|"")*"'), replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM transaction_csv_lines),
named AS (
    SELECT l.*, h.fields AS header FROM lines l JOIN lines h USING (file_id)
    WHERE h.line_no = 1 AND l.line_no > 1 AND l.text <> '' AND len(l.fields) = len(h.fields))"""


def _parse_finite_double(field_expr: str) -> str:
    cast_expr = f"TRY_CAST(trim({field_expr}) AS DOUBLE)"
    return f"if(regexp_full_match({field_expr}, {_NUMBER_PATTERN}) AND isfinite({cast_expr}), {cast_expr}, NULL)"


def _parse_column(field_expr: str, column: StructField) -> str:
    cast_expr = f"TRY_CAST(trim({field_expr}) AS {column.dataType.simpleString()})"
    if isinstance(column.dataType, StringType):
        return f"nullif({field_expr}, '') AS {column.name}"
    if isinstance(column.dataType, DoubleType):
        is_non_finite = (
            f"regexp_full_match({field_expr}, '(?i) *[+-]?(nan|inf|infinity) *')"
        )
        return f"if({is_non_finite}, {cast_expr}, {_parse_finite_double(field_expr)}) AS {column.name}"
    pattern = (
        _NUMBER_PATTERN
        if isinstance(column.dataType, DecimalType)
        else "' *[+-]?[0-9]+ *'"
    )
    return f"if(regexp_full_match({field_expr}, {pattern}), {cast_expr}, NULL) AS {column.name}"


def _field_by_header(name: str) -> str:
    return f"fields[list_position(header, '{PAYMENT_HEADERS[name]}')]"


def _normalise_flag(name: str) -> str:
    normalised = (
        rf"lower(regexp_replace({_field_by_header(name)}, '^\s+|\s+$', '', 'g'))"
    )
    return f"""CASE WHEN {normalised} IN ('t', 'true', '1') THEN 'T' WHEN {normalised} IN ('f', 'false', '0') THEN 'F'
        ELSE coalesce(nullif({_field_by_header(name)}, ''), 'nan') END AS {name}"""


_POSITIONAL_COLUMNS = ", ".join(
    _parse_column(f"fields[{position}]", column)
    for position, column in enumerate(PAYMENT, 1)
)
_HAS_PARSE_ERROR = " OR ".join(
    f"({name} IS NULL AND fields[{position}] <> '')"
    for position, name in enumerate(PAYMENT.names, 1)
)

STAGE_CSV_FILES = f"""
WITH {_LINES_CTE},
typed AS (SELECT file_id, fields, {_POSITIONAL_COLUMNS} FROM lines WHERE line_no > 1)
SELECT * EXCLUDE (fields) FROM typed
WHERE file_id NOT IN (
    SELECT file_id FROM typed
    WHERE len(fields) <> 39 OR {_HAS_PARSE_ERROR} OR class NOT IN (0, 1) OR is_3ds NOT IN (0, 1)
          OR is_tokenized NOT IN (0, 1) OR transaction_type NOT IN ('B2C', 'B2B'))"""

CSV_FILES_TO_MONITORING = f"""
WITH staged AS ({STAGE_CSV_FILES}), verdicts AS ({build_delivery_validation_query("staged", "file_id")}),
everything AS (
    SELECT transaction_date, class, amount, false AS is_new FROM fact_transactions
    UNION ALL
    SELECT CAST({EVENT_TIME} AS DATE), class, amount, true
    FROM staged JOIN verdicts USING (file_id) WHERE failed_stage IS NULL AND {HAS_REQUIRED_VALUES})
SELECT transaction_date, {DAILY_MEASURES}, count(*) FILTER (is_new) AS n_new
FROM everything GROUP BY transaction_date"""

READ_CSV_BY_HEADER = f"""
WITH {_LINES_CTE} SELECT file_id, {", ".join(_parse_column(_field_by_header(column.name), column) for column in PAYMENT)} FROM named"""

CLEAN_CSV_AMOUNTS = f"""
WITH {_LINES_CTE},
cleaned AS (SELECT {_normalise_flag("is_3ds")}, {_normalise_flag("is_tokenized")}, {_parse_finite_double(_field_by_header("amount"))} AS amount FROM named)
SELECT is_3ds, is_tokenized, count(*) AS n_rows, sum(amount) AS total_amount
FROM cleaned WHERE amount IS NOT NULL GROUP BY ALL"""
