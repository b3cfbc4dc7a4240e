"""Column expressions for document text, word tokenization and join keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_count,
    regexp_extract_all,
    struct,
    translate,
    when,
    xxhash64,
)

# A word is a sequence of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"


def text_or_empty(text: Column | str) -> Column:
    """Make text safe for Python UDFs by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def words(text: Column | str) -> Column:
    """Split text into words, lowercasing ASCII letters only. Null text returns an empty array."""
    text = coalesce(text, lit(""))
    is_ascii = octet_length(text) == length(text)
    translated = translate(
        text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return regexp_extract_all(
        when(is_ascii, lower(text)).otherwise(translated), lit(WORD_PATTERN), 0
    )


def word_count(text: Column | str) -> Column:
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def document_key() -> Column:
    """Build the key for joining results back to documents. Unlike `doc_id` alone, it handles null or duplicate ids."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("key")


def keyed_rows(documents: DataFrame) -> DataFrame:
    """Return each document as a join `key` and a `row` struct, which avoids column name collisions in joins."""
    return documents.select(document_key(), struct("*").alias("row"))
