"""Normalisation of raw strings. Trimming removes leading and trailing spaces only; tabs are kept."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalise_code(text: Column | str) -> Column:
    """Trim and uppercase a status, category or country code for comparison and reporting."""
    return F.upper(F.trim(text))


def normalise_email(text: Column | str) -> Column:
    return F.lower(F.trim(text))


def normalise_phone(text: Column | str) -> Column:
    """Remove all characters except ASCII digits and plus signs."""
    return F.regexp_replace(text, "[^0-9+]", "")


def empty_as_null(text: Column | str) -> Column:
    return F.nullif(text, F.lit(""))


def words(text: Column | str) -> Column:
    """Tokenise text into lowercase words made of Unicode letters, combining marks and digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def strip_byte_order_mark(content: Column) -> Column:
    return F.when(content.startswith("\ufeff"), F.substr(content, F.lit(2))).otherwise(
        content
    )
