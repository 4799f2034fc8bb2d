"""Parsing of stock codes, dates and numbers from raw provider strings, and formatting for display."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from factorloom.defaults import CODE_WIDTH
from factorloom.functions.numbers import finite

# Supported date formats: yyyy-MM-dd with an optional HH:mm:ss, and yyyyMMdd.
_DASHED_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"
_COMPACT_DATE = r"\A(?!0000)\d{8}\z"
# Capture groups: integer part, fractional part, exponent.
_DECIMAL = r"\A[+-]?(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([+-]?\d+))?\z"
_INTEGER = r"\A[+-]?\d+(\.0*)?\z"


def padded_code(code: str) -> Column:
    """Zero-pad a stock code to restore leading zeros lost in numeric conversion. Longer codes are unchanged."""
    return expr(
        f"IF(length({code}) < {CODE_WIDTH}, lpad({code}, {CODE_WIDTH}, '0'), string({code}))"
    )


def code_of_file(file_name: str) -> Column:
    """Extract the requested stock code from a file name, using the part before the first dot."""
    return padded_code(f"substring_index({file_name}, '.', 1)")


def parse_date(text: str) -> Column:
    """Parse a date in one of the supported formats, returning null if it is invalid."""
    return expr(f"""
        try_cast(CASE
            WHEN {text} RLIKE r'{_DASHED_DATE}' THEN left({text}, 10)
            WHEN {text} RLIKE r'{_COMPACT_DATE}'
                THEN concat_ws('-', left({text}, 4), substring({text}, 5, 2), right({text}, 2))
        END AS DATE)""")


def parse_number(text: str) -> Column:
    """Parse a finite decimal number, or return null. Stricter than a cast, which also accepts ' 1' and '1d'."""
    return finite(f"IF({text} RLIKE r'{_DECIMAL}', try_cast({text} AS DOUBLE), NULL)")


def parse_whole(text: str) -> Column:
    """Parse an integer value that fits in a BIGINT, such as 12, 12.0 or 1.2e1, or return null.

    The integer check uses the digit string, because a double loses precision beyond 16 digits.
    """
    int_part, frac_part, exponent = (
        f"regexp_extract({text}, r'{_DECIMAL}', {group})" for group in (1, 2, 3)
    )
    digits = f"trim(LEADING '0' FROM concat({int_part}, {frac_part}))"
    int_width = f"length({digits}) - length({frac_part}) + coalesce(try_cast({exponent} AS DOUBLE), 0)"
    return expr(f"""
        CASE
            WHEN {text} RLIKE r'{_INTEGER}' THEN try_cast(substring_index({text}, '.', 1) AS BIGINT)
            WHEN NOT {text} RLIKE r'{_DECIMAL}' THEN NULL
            WHEN {digits} = '' THEN 0
            WHEN {int_width} >= length(trim(TRAILING '0' FROM {digits})) AND {int_width} <= 19
                THEN try_cast(concat(IF({text} LIKE '-%', '-', ''), rpad({digits}, int({int_width}), '0')) AS BIGINT)
        END""")


def date_text(day: str) -> Column:
    """Format a date or timestamp as yyyy-MM-dd."""
    return expr(f"string(date({day}))")


def money_text(amount: str) -> Column:
    """Like 10,000,000.00, in every locale."""
    return expr(f"format_number({amount}, 2)")


def percent_text(percent: str) -> Column:
    """Format a percentage like -3.25%, regardless of locale."""
    return expr(f"concat(format_number({percent}, '0.00'), '%')")
