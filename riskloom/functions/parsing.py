"""Strict string parsing. Spark's casts are too permissive: they accept `1d`, `0x1p3` and tab-padded numbers."""

import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    concat,
    from_json,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegralType,
    StringType,
)

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_NUMBER_PATTERN = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]+)? *\z"
_NON_FINITE_PATTERN = r"(?i)\A *[+-]?(?:nan|inf|infinity) *\z"

# Matches one field and its trailing comma. An unclosed quote consumes the rest of the line.
_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"[^,]*+|"(?s:.*)|[^,]*+),'
_QUOTED_FIELD_PATTERN = r'\A"(?:[^"]++|"")*+"\z'

_JSON_TOKEN_PATTERN = re.compile(
    r"""[ \t\r\n]*+(?:
        (?P<string>"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+")
        | (?P<scalar>-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|null)
        | (?P<mark>.)
    )""",
    re.VERBOSE,
)


def is_finite(value: Column) -> Column:
    """Return whether `value` is neither NaN nor infinite, or null for null input."""
    return F.abs(value) < float("inf")


def parse_csv_line(line: Column) -> Column:
    """Split a CSV line into any number of fields. Fields may be quoted, with embedded quotes escaped by doubling."""

    def unquote(field: Column) -> Column:
        inner = substr(field, lit(2), length(field) - 2)
        return when(
            field.rlike(_QUOTED_FIELD_PATTERN), replace(inner, lit('""'), lit('"'))
        ).otherwise(field)

    fields = regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD_PATTERN))
    return when(line.contains('"'), transform(fields, unquote)).otherwise(
        split(line, ",")
    )


def parse_finite(text: Column) -> Column:
    """Parse `text` as a double, returning null if it is malformed or not finite."""
    value = text.try_cast("double")
    return when(text.rlike(_NUMBER_PATTERN) & is_finite(value), value)


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse `text` as `data_type`, returning null if it is empty, malformed or out of range."""
    if isinstance(data_type, StringType):
        return nullif(text, lit(""))
    if isinstance(data_type, IntegralType):
        return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, DoubleType):
        return coalesce(
            parse_finite(text),
            when(text.rlike(_NON_FINITE_PATTERN), text.try_cast(data_type)),
        )
    if isinstance(data_type, DecimalType):
        # Check the magnitude as a double first to avoid rescaling decimals with extreme exponents like 1e-999999999.
        magnitude = F.abs(parse_finite(text))
        min_abs = 10.0 ** -(data_type.scale + 1)
        max_abs = 10.0 ** (data_type.precision - data_type.scale + 1)
        return when(magnitude < min_abs, lit(0).cast(data_type)).when(
            magnitude < max_abs, text.try_cast(data_type)
        )
    raise TypeError(f"can't parse text as {data_type.simpleString()}")


def _is_strict_json(text: str) -> bool:
    """Validate JSON using an explicit stack of parser states, so nesting depth and length are unlimited."""
    stack = ["value"]
    for token in _JSON_TOKEN_PATTERN.finditer(text.rstrip(" \t\r\n")):
        match stack.pop() if stack else None, token["mark"] or token.lastgroup:
            case ("value" | "first element") as state, (
                "string" | "scalar" | "[" | "{"
            ) as token_type:
                stack += ["more elements"] if state == "first element" else []
                stack += {"[": ["first element"], "{": ["first key"]}.get(
                    token_type, []
                )
            case "key" | "first key", "string":
                stack += ["more members", "value", "colon"]
            case "more elements", ",":
                stack += ["more elements", "value"]
            case "more members", ",":
                stack += ["key"]
            case (
                ("colon", ":")
                | ("first element" | "more elements", "]")
                | ("first key" | "more members", "}")
            ):
                pass
            case _:
                return False
    return not stack


def _validate_json_batch(texts: pa.Array) -> pa.Array:
    return pa.array(
        [None if text is None else _is_strict_json(text) for text in texts.to_pylist()],
        pa.bool_(),
    )


def is_json(text: Column) -> Column:
    """Return whether `text` is exactly one strict JSON value, or null for null input.

    Spark's parser stops after the first value and ignores trailing content. To detect it, the text is parsed both as
    an object member and as an array element, since no trailing content is valid in both positions. Spark also rejects
    deep nesting and long numbers and keys, so rejected values are revalidated by a UDF without those limits.
    """
    options = {
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": "false",
        "columnNameOfCorruptRecord": "broken",
    }

    def parses_when_wrapped(prefix: str, suffix: str) -> Column:
        return from_json(
            concat(lit(prefix), text, lit(suffix)), "broken string", options
        )["broken"].isNull()

    rejected = when(
        ~(parses_when_wrapped('{"v":', "}") & parses_when_wrapped('{"v":[', "]}")), text
    )
    return coalesce(
        arrow_udf(_validate_json_batch, "boolean")(rejected),
        when(text.isNotNull(), True),
    )
