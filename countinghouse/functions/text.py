"""Parse values from free text. These functions never raise on bad input, with ANSI mode on or off."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rlike,
    struct,
    trim,
    when,
)
from pyspark.sql.types import DecimalType

# Null placeholders used by the source feeds, after trimming and lowercasing.
_NULL_PLACEHOLDERS = ("", "null")

_LEADING_NUMBER_PATTERN = r"^ *([+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+))"
_LEADING_INTEGER_PATTERN = r"^ *([+-]?[0-9]+)"
_LEADING_BARE_FRACTION_PATTERN = r"^ *[+-]?\.[0-9]"
_LEADING_NONZERO_PATTERN = r"^ *[+-]?0*+\.?0*+[1-9]"
_TIMESTAMP_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_ID_LIST_ENTRY_PATTERN = r"(?:^|,) *([0-9]{1,18}) *(?=,|\z)"


def blank_to_null(text: Column | str) -> Column:
    """Trim surrounding spaces, returning null if the result is empty or the word ``null``."""
    trimmed = trim(text)
    return when(~lower(trimmed).isin(*_NULL_PLACEHOLDERS), trimmed)


def parse_leading_decimal(text: Column | str, precision: int, scale: int) -> Column:
    """Parse the leading number as a decimal, so ``'7.5 km'`` is 7.5 and ``'7,5'`` is 7.

    Rounds half away from zero. Returns null if there is no number or it overflows the type.
    """
    return _extract_or_null(text, _LEADING_NUMBER_PATTERN).try_cast(
        DecimalType(precision, scale)
    )


def parse_number_parts(text: Column | str) -> Column:
    """Parse the leading number into a struct with more range and precision than any single type.

    ``thousandths`` holds the whole thousandths and ``rest`` the remaining fraction of a thousandth,
    to 24 more digits. Magnitudes of 10^15 and above, where a double cannot represent hundredths,
    are stored in ``huge`` instead. Missing parts are null.
    """
    number = _extract_or_null(text, _LEADING_NUMBER_PATTERN)
    truncated = regexp_extract(number, r"^[^.]*(\.[0-9]{1,3})?", 0).try_cast(
        "decimal(18,3)"
    )
    remainder = regexp_replace(
        number, r"^(-?)[^.]*\.?[0-9]{0,3}([0-9]{0,24}).*", r"$1\0.$2"
    )
    return struct(
        (truncated * 1000).cast("decimal(18,0)").alias("thousandths"),
        remainder.try_cast("decimal(24,24)").alias("rest"),
        when(truncated.isNull(), number.cast("double")).alias("huge"),
    )


def parse_leading_integer(text: Column | str) -> Column:
    """Parse the integer part of the leading number; null if missing or it overflows 32 bits."""
    integer_part = _extract_or_null(text, _LEADING_INTEGER_PATTERN).try_cast("int")
    return coalesce(
        integer_part, when(rlike(text, lit(_LEADING_BARE_FRACTION_PATTERN)), 0)
    )


def starts_with_nonzero(text: Column | str) -> Column:
    """Return whether the text starts with a nonzero number of any magnitude."""
    return rlike(text, lit(_LEADING_NONZERO_PATTERN))


def parse_leading_id(text: Column | str) -> Column:
    """Return the id that the text equals when coerced to a number.

    ``'4, 12'`` and ``'4.0'`` are 4, and text without a leading number is 0. Returns null for null
    text and for numbers that cannot be an id, such as 4.5.
    """
    parsed_id = regexp_replace(
        _extract_or_null(text, _LEADING_NUMBER_PATTERN), r"\.0+\z", ""
    ).try_cast("bigint")
    return when(~starts_with_nonzero(text), 0).otherwise(parsed_id)


def parse_strict_timestamp(text: Column | str) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` string as ``timestamp_ntz``; null for anything else."""
    trimmed = trim(text)
    return when(trimmed.rlike(_TIMESTAMP_PATTERN), trimmed.try_cast("timestamp_ntz"))


def parse_id_list(text: Column | str) -> Column:
    """Parse a comma-separated list of ids, preserving order and duplicates.

    An id is 1 to 18 digits, optionally padded with spaces. Invalid entries are skipped, and null
    input returns an empty array.
    """
    ids = regexp_extract_all(text, lit(_ID_LIST_ENTRY_PATTERN), 1).cast("array<bigint>")
    return coalesce(ids, array())


def _extract_or_null(text: Column | str, pattern: str) -> Column:
    # A failed cast costs an exception inside the JVM, so convert "no match" to null before casting.
    return nullif(regexp_extract(text, pattern, 1), lit(""))
