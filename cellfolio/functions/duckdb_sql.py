"""String parsing rules as DuckDB expressions.

Each package has a reference implementation in plain DuckDB SQL that is not designed to scale.
These queries specify exactly what each job returns, and the tests compare the jobs against them.
"""


def num(text: str, data_type: str = "DOUBLE") -> str:
    """Parse a decimal string as a number, or null if invalid."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    cast_expr = f"try_cast(trim({text}) AS {data_type})"
    return f"if(regexp_full_match({text}, '{pattern}'), {cast_expr}, NULL)"


def is_not_blank(text: str) -> str:
    """Check that a string is neither null nor a blank marker."""
    return rf"coalesce({text} NOT IN ('', '\N'), false)"


def _parse_timestamp_strict(text: str, pattern: str, time_format: str) -> str:
    is_valid = f"regexp_full_match({text}, '{pattern}') AND {text} >= '0001'"
    return f"if({is_valid}, try_strptime({text}, '{time_format}'), NULL)"


_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"


def parse_event_time(text: str) -> str:
    """Parse a probe event time as a timestamp, or null if invalid."""
    return _parse_timestamp_strict(
        text, _TIMESTAMP_PATTERN + r"\.\d{3}", "%Y-%m-%d %H:%M:%S.%g"
    )


def parse_period_time(text: str) -> str:
    """Parse a counter period as a timestamp, or null if invalid."""
    return _parse_timestamp_strict(text, _TIMESTAMP_PATTERN, "%Y-%m-%d %H:%M:%S")


def parse_compact_date(text: str) -> str:
    """Parse a ``yyyyMMdd`` string as a date, or null if invalid."""
    return _parse_timestamp_strict(text, r"\d{8}", "%Y%m%d") + "::DATE"


def round_half_up(value: str, decimals: int) -> str:
    """Round a double half up using its shortest decimal representation."""
    return f"round(({value})::VARCHAR::DECIMAL(38, 24), {decimals})::VARCHAR::DOUBLE"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide two expressions, returning null if the denominator is zero."""
    return f"(({numerator})::DOUBLE / nullif({denominator}, 0))"


def count_if(condition: str) -> str:
    """Count the rows that match a condition."""
    return f"count(*) FILTER ({condition})"


IS_HOUR = r"regexp_full_match(hs, '[01]\d|2[0-3]')"
LON, LAT = num("longitude"), num("latitude")
HAS_POSITION = f"({LON} != 0 AND abs({LON}) <= 180 AND {LAT} != 0 AND abs({LAT}) <= 90)"
RSRP_VALUE = num("s_rsrp")
IS_DROP = """(procedure_type = '21' AND ue_s1release_cause IN ('20', '23', '24', '28')
    AND ue_s1release_time IS NOT NULL)"""
IS_SUCCESSFUL_RESPONSE = (
    f"coalesce({num('http_status')} < 400 AND {num('first_packet_latency')} > 0, false)"
)
