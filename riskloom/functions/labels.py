"""Column expressions for formatting chart labels."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    format_string,
    lit,
    lower,
    regexp_replace,
    when,
)

# String representations of booleans in exported files, and the label for missing values.
TRUE_STRINGS = ("t", "true", "1")
FALSE_STRINGS = ("f", "false", "0")
MISSING_LABEL = "nan"


def value_label(value: Column) -> Column:
    return coalesce(value.cast("string"), lit(MISSING_LABEL))


def flag_label(flag: Column) -> Column:
    """Normalize boolean strings to `T` or `F`, ignoring case and surrounding whitespace. Other text is unchanged."""
    text = value_label(flag)
    normalized = lower(regexp_replace(text, r"(?U)\A\s+|\s+\z", ""))
    return (
        when(normalized.isin(*TRUE_STRINGS), "T")
        .when(normalized.isin(*FALSE_STRINGS), "F")
        .otherwise(text)
    )


def segment_label() -> Column:
    return format_string(
        "%s | %s | 3DS=%s | TOK=%s",
        value_label(col("geo_area_name")),
        value_label(col("transaction_type")),
        flag_label(col("is_3ds")),
        flag_label(col("is_tokenized")),
    )


def transaction_label() -> Column:
    return concat_ws(
        " | ", value_label(col("transaction_id")), value_label(col("geo_area_name"))
    )


def format_millions(millions: Column) -> Column:
    """Format a value given in millions, e.g. `1.2M`."""
    return format_string("%.1fM", millions)


def format_thousands(thousands: Column) -> Column:
    """Format a value given in thousands, e.g. `12k`."""
    return format_string("%.0fk", thousands)
