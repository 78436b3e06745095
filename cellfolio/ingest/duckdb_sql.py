"""DuckDB SQL equivalents of the ingestion jobs' results."""

from cellfolio.functions.duckdb_sql import parse_event_time, is_not_blank, num
from cellfolio.ingest.feeds import HTTP_NUMERIC_COLUMNS
from cellfolio.sources.layouts import FEEDS, HTTP


def split_lines_sql(feed: str, complete_only: bool = True) -> str:
    """Build a subquery that splits a feed's raw lines, keeping ``file_name`` and ``line_no``."""
    columns = FEEDS[feed].columns
    return f"""(
        SELECT file_name, line_no,
               {", ".join(f"fields[{index}] AS {name}" for index, name in enumerate(columns, 1))}
        FROM (SELECT *, string_split(raw_line, chr(9)) AS fields FROM probe_lines)
        WHERE feed = '{feed}' AND len(fields) >= {len(columns) if complete_only else 0})"""


def _typed_column_sql(name: str) -> str:
    if name in ("starttime", "endtime"):
        return parse_event_time(name)
    return (
        num(name)
        if name in HTTP_NUMERIC_COLUMNS
        else f"if({is_not_blank(name)}, {name}, NULL)"
    )


TYPED_HTTP_SQL = f"""
SELECT file_name, line_no, {", ".join(f"{_typed_column_sql(name)} AS {name}" for name in HTTP.columns)}
FROM {split_lines_sql("http")} lines WHERE {parse_event_time("lines.starttime")} IS NOT NULL
"""

COMPACTION_REPORT_SQL = f"""
SELECT ds, city, sum(copies)::BIGINT AS input_records, count(*) AS kept_records,
       input_records - kept_records AS removed_records,
       coalesce(sum({num("data_dl")}), 0) AS kept_dl_bytes
FROM (SELECT *, count(*) AS copies FROM xdr_s1u_http GROUP BY ALL)
GROUP BY ds, city
"""
