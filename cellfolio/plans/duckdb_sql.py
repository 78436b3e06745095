"""DuckDB SQL equivalents of the incremental jobs, as full recomputes over all their input."""

from cellfolio.functions.duckdb_sql import (
    RSRP_VALUE,
    parse_compact_date,
    count_if,
    is_not_blank,
)
from cellfolio.ingest.duckdb_sql import split_lines_sql
from cellfolio.radio.duckdb_sql import SIM_COUNT_SQL
from cellfolio.sources.layouts import FEEDS
from cellfolio.subscribers.duckdb_sql import LATEST_ROW_FIRST, PERSONA_SQL


def _late_lines_ctes(feed: str) -> str:
    """Return two CTEs: the first adds late lines to the feed's table, the second shadows it."""
    table = FEEDS[feed].name
    return f"""
        extended_{feed} AS (
            SELECT * FROM {table}
            UNION ALL SELECT * EXCLUDE (file_name, line_no) FROM {split_lines_sql(feed)}),
        {table} AS (SELECT * FROM extended_{feed})"""


REFRESHED_PERSONA_SQL = f"WITH {', '.join(map(_late_lines_ctes, FEEDS))} {PERSONA_SQL}"

BACKFILLED_COVERAGE_SQL = f"""
WITH {_late_lines_ctes("mr")}
SELECT ds, s_cell_id, count(*) AS samples, {count_if(f"{RSRP_VALUE} < -115")} AS weak_samples,
       {SIM_COUNT_SQL} AS sims, avg({RSRP_VALUE}) AS mean_rsrp
FROM mro_locate
WHERE {parse_compact_date("ds")} IS NOT NULL AND {is_not_blank("s_cell_id")} AND {RSRP_VALUE} IS NOT NULL
GROUP BY ALL
"""

CURRENT_CUSTOMERS_SQL = f"""
SELECT msisdn, {parse_compact_date("payment_day")} AS export_day, starts, package_name, c_t, contract_end
FROM subscriber_contracts WHERE msisdn IS NOT NULL AND export_day IS NOT NULL
QUALIFY on_net IS DISTINCT FROM '否' AND row_number() OVER (
    PARTITION BY msisdn ORDER BY {LATEST_ROW_FIRST}) = 1
"""

TARIFF_HISTORY_SQL = f"""
WITH tariffs AS (
    SELECT msisdn, {parse_compact_date("payment_day")} AS valid_from, max(package_name) AS tariff
    FROM subscriber_contracts
    WHERE msisdn IS NOT NULL AND package_name IS NOT NULL AND valid_from IS NOT NULL GROUP BY ALL),
changes AS (
    SELECT * FROM tariffs
    QUALIFY tariff IS DISTINCT FROM lag(tariff) OVER (PARTITION BY msisdn ORDER BY valid_from))
SELECT msisdn, (row_number() OVER in_order)::INTEGER AS version_no, tariff AS package_name,
       valid_from, lead(valid_from) OVER in_order AS valid_to
FROM changes WINDOW in_order AS (PARTITION BY msisdn ORDER BY valid_from)
"""

_NORMALIZED_MSISDN_SQL = r"regexp_replace(trim(msisdn, ' '), '^\+', '')"


def _erasure_audit_sql(
    table: str, number: str = _NORMALIZED_MSISDN_SQL, sim: str = "NULL"
) -> str:
    return f"""
        SELECT '{table}' AS table_name, count(*) AS rows_before,
               {count_if("by_number")} AS erased_by_number,
               {count_if("by_sim AND NOT by_number")} AS erased_by_sim,
               {count_if("NOT by_sim AND NOT by_number")} AS rows_after
        FROM (
            SELECT coalesce({number} IN (FROM leavers), false) AS by_number,
                   coalesce({sim} IN (FROM sims), false) AS by_sim
            FROM {table})"""


ERASURE_AUDIT_SQL = f"""
WITH leavers AS (
    SELECT {_NORMALIZED_MSISDN_SQL} AS number FROM subscriber_contracts
    WHERE {is_not_blank("number")} AND {parse_compact_date("payment_day")} IS NOT NULL
    QUALIFY on_net = '否'
        AND row_number() OVER (PARTITION BY number ORDER BY {LATEST_ROW_FIRST}) = 1),
sims AS (
    SELECT imsi
    FROM (SELECT imsi, msisdn FROM xdr_s1_mme UNION SELECT imsi, msisdn FROM xdr_s1u_http)
    WHERE {is_not_blank("imsi")} AND {is_not_blank(_NORMALIZED_MSISDN_SQL)}
    GROUP BY imsi HAVING bool_and({_NORMALIZED_MSISDN_SQL} IN (FROM leavers)))
{_erasure_audit_sql("subscriber_contracts")}
UNION ALL {_erasure_audit_sql("monthly_billing")}
UNION ALL {_erasure_audit_sql("survey_answers")}
UNION ALL {_erasure_audit_sql("xdr_s1u_http", sim="imsi")}
UNION ALL {_erasure_audit_sql("xdr_s1_mme", sim="imsi")}
UNION ALL {_erasure_audit_sql("mro_locate", number="NULL", sim="xdr_imsi")}
"""
