"""Parse typed values from raw strings.

All source fields arrive as strings and may be malformed. These expressions return null for invalid
input and behave the same whether or not ANSI mode is enabled.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellfolio.functions.columns import as_column

# Missing-value markers used by the probes and the CSV exports, respectively.
BLANK_MARKERS = ("", "\\N")
MISSING_MARKER = "--"

# A plain cast also accepts NaN, Infinity, 1d, hexadecimal and surrounding control characters.
# Restricted to these characters it accepts exactly the decimal strings, and this check costs half
# as much as a full numeric regex.
_NUMERIC_CHARS_PATTERN = r"\A[0123456789.eE+ -]+\z"


def _cast_if_matches(text: str, pattern: str, data_type: str) -> str:
    return (
        f"CASE WHEN {text} RLIKE r'{pattern}' THEN try_cast({text} AS {data_type}) END"
    )


def numeric_sql(text: str) -> str:
    """Return the SQL expression for :func:`numeric`."""
    return _cast_if_matches(text, _NUMERIC_CHARS_PATTERN, "double")


def numeric(text: str) -> Column:
    """Parse a decimal string as a double, or null if invalid.

    A sign, fraction, exponent and surrounding spaces are allowed. ``text`` is a column name or any
    SQL expression.
    """
    return F.expr(numeric_sql(text))


def exact_decimal_sql(text: str, precision: int, scale: int) -> str:
    """Return the SQL expression for :func:`exact_decimal`."""
    return _cast_if_matches(
        text, _NUMERIC_CHARS_PATTERN, f"decimal({precision},{scale})"
    )


def exact_decimal(text: str, precision: int, scale: int) -> Column:
    """Parse like :func:`numeric`, but as a decimal to avoid binary rounding; null on overflow."""
    return F.expr(exact_decimal_sql(text, precision, scale))


def plain_integer(text: str) -> Column:
    """Parse a string consisting solely of one to nine digits as an integer, or null otherwise."""
    return F.expr(_cast_if_matches(text, r"\A\d{1,9}\z", "int"))


def truncated_integer(text: Column | str) -> Column:
    """Parse a 32-bit integer, trimming spaces and truncating any fraction; null if invalid."""
    return F.regexp_extract(text, r"\A *([+-]?\d+)(\.\d*)? *\z", 1).try_cast("int")


def is_not_blank(text: Column | str) -> Column:
    """Check that a string is neither null nor one of the probes' blank markers."""
    text = as_column(text)
    return F.isnotnull(text) & ~text.isin(*BLANK_MARKERS)


def null_if_any(text: Column | str, markers: tuple[str, ...]) -> Column:
    """Replace values that equal any of ``markers`` with null."""
    text = as_column(text)
    return F.when(~text.isin(*markers), text) if markers else text


def blank_to_null(text: Column | str) -> Column:
    """Replace blank values with null so that counts and distinct counts skip them."""
    return null_if_any(text, BLANK_MARKERS)
