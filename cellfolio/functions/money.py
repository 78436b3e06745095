"""Exact arithmetic on monetary amounts, with an overflow field for very large values.

An amount is a struct with 28-digit ``whole`` and ``fraction`` fields, leaving enough precision to
sum ten billion amounts. Values of 1e28 or more overflow into ``beyond`` as a double, so no numeric
input is dropped. Values of 1e10 or more are parsed to ten decimal places. Arguments are column
names or SQL expressions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellfolio.functions.text import exact_decimal_sql, numeric_sql

_AMOUNT_FIELDS = ("whole", "fraction", "beyond")


def parse_amount(text: str) -> Column:
    """Parse a decimal string into an amount struct; all fields are null for non-numeric input."""
    high_scale = exact_decimal_sql(text, 38, 28)
    low_scale = exact_decimal_sql(text, 38, 10)
    whole = f"coalesce({high_scale} DIV 1, cast({low_scale} - {low_scale} % 1 AS decimal(28,0)))"
    fraction = f"cast(coalesce({high_scale} % 1, {low_scale} % 1) AS decimal(28,28))"
    return _from_parts(
        whole, fraction, f"if({whole} IS NULL, {numeric_sql(text)}, NULL)"
    )


def sum_amounts(amounts: str) -> Column:
    """Sum the amounts in a group; all fields are null if there are none."""
    return _from_parts_with_carry(
        *(f"sum({field})" for field in _amount_field_exprs(amounts))
    )


def subtract_amounts(left: str, right: str) -> Column:
    """Return ``left - right``, treating a missing amount as zero."""
    # Use a TINYINT zero (0Y): a wider type would reduce the fraction's decimal scale.
    field_pairs = zip(_amount_field_exprs(left), _amount_field_exprs(right))
    return _from_parts_with_carry(
        *(f"(coalesce({lhs}, 0Y) - coalesce({rhs}, 0Y))" for lhs, rhs in field_pairs)
    )


def as_double(amount: str) -> Column:
    """Convert an amount to a double, or null if it is missing."""
    whole, fraction, overflow = _amount_field_exprs(amount)
    exact = f"double(try_cast({whole} AS decimal(9,0)) + {fraction})"
    base_value = f"coalesce({exact}, double({whole}) + double({fraction}))"
    return F.expr(f"coalesce({overflow} + {base_value}, {base_value}, {overflow})")


def is_below(amount: str, limit: int) -> Column:
    """Check whether the unrounded amount is strictly below an integer limit; null if missing."""
    whole, fraction, overflow = _amount_field_exprs(amount)
    exact_comparison = F.expr(
        f"{whole} < {limit:d} OR {whole} = {limit:d} AND {fraction} < 0"
    )
    is_exact = F.expr(f"{whole} IS NOT NULL AND coalesce({overflow}, 0) = 0")
    return F.when(is_exact, exact_comparison).otherwise(as_double(amount) < limit)


def _amount_field_exprs(amount: str) -> list[str]:
    return [f"({amount}).{field}" for field in _AMOUNT_FIELDS]


def _from_parts_with_carry(whole: str, fraction: str, overflow: str) -> Column:
    return _from_parts(f"{whole} + {fraction} DIV 1", f"{fraction} % 1", overflow)


def _from_parts(whole: str, fraction: str, overflow: str) -> Column:
    return F.expr(
        f"struct({whole} AS whole, {fraction} AS fraction, {overflow} AS beyond)"
    )
