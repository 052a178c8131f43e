"""Parse dates and amounts from raw strings. Invalid input becomes null, regardless of ANSI mode."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts accept more than the feeds allow (control characters, non-ASCII digits, seven-digit years), so only
# strings matching these patterns are cast. Regex matching costs more than the cast itself, so common formats take
# a fast path that uses simple comparisons.
_DATE_PATTERN = r"(?s)\A\s*+\d{4}(?:-\d\d?(?:-\d\d?(?:[T ].*+)?)?)?\s*+\z"
_NUMBER_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"

# Smaller than the least significant digit of any Spark decimal.
_UNDERFLOW_THRESHOLD = 1e-40


def _is_unpadded(text: Column) -> Column:
    """Check that the text starts like a number and ends in a digit, so a cast has no padding to trim."""
    return text.between("-", ":") & F.right(text, F.lit(1)).between("0", "9")


def parse_date(text: Column) -> Column:
    """Parse ``yyyy[-m[-d]]``, ignoring surrounding whitespace and any time component after the day."""
    is_common_format = _is_unpadded(text) & (F.instr(text, "-") == 5)
    return F.when(is_common_format | text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_amount(text: Column, decimal_type: str = "decimal(18,2)") -> Column:
    """Parse a signed decimal number with an optional exponent, rounding half away from zero.

    Near-zero values are detected as doubles and set to 0 first: rounding ``1e-999999999`` as a decimal stalls the task.
    """
    is_ascii = F.length(text) == F.octet_length(text)
    is_common_format = (
        _is_unpadded(text) & is_ascii & ~text.contains("e") & ~text.contains("E")
    )
    underflow_safe_text = F.when(
        F.abs(text.try_cast("double")) < _UNDERFLOW_THRESHOLD, "0"
    ).otherwise(text)
    return (
        F.when(is_common_format, text)
        .when(text.rlike(_NUMBER_PATTERN), underflow_safe_text)
        .try_cast(decimal_type)
    )


@cache
def parse_column(name: str, sql_type: str) -> Column:
    """Parse the named string column as the given SQL type."""
    if sql_type == "date":
        return parse_date(F.col(name))
    if sql_type.startswith("decimal"):
        return parse_amount(F.col(name), sql_type)
    return F.col(name).try_cast(sql_type)
