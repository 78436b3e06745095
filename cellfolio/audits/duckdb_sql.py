"""DuckDB reference queries for the audits."""

from cellfolio.audits.values import NUMERIC_FIELDS
from cellfolio.functions.duckdb_sql import (
    IS_HOUR,
    parse_compact_date,
    count_if,
    parse_event_time,
    is_not_blank,
    num,
    parse_period_time,
)
from cellfolio.network.duckdb_sql import DATED_ECI_SQL
from cellfolio.sources.layouts import LTE_COUNTERS

FILE_AUDIT_SQL = f"""
WITH files AS (
    SELECT feed, file_name, count(*) AS line_count, {count_if("raw_line = ''")} AS empty_lines,
           {count_if("raw_line != '' AND fields < expected")} AS short_lines,
           {count_if("fields > expected")} AS long_lines,
           count(*) - count(DISTINCT raw_line) AS repeated_lines,
           list(raw_line ORDER BY line_no) AS body
    FROM (
        SELECT *, len(string_split(raw_line, chr(9))) AS fields,
               CASE feed WHEN 'mr' THEN 13 WHEN 'mme' THEN 14 WHEN 'http' THEN 34 END AS expected
        FROM probe_lines)
    GROUP BY feed, file_name)
SELECT * EXCLUDE body, nullif(min(file_name) OVER (PARTITION BY feed, body), file_name) AS copy_of,
       empty_lines + short_lines = 0 AND copy_of IS NULL AS passed
FROM files
"""

HOURLY_COMPLETENESS_SQL = f"""
WITH counts AS (
    SELECT *, count(*) AS records FROM (
        SELECT 'mr' AS feed, city, ds, hs FROM mro_locate
        UNION ALL SELECT 'mme', city, ds, hs FROM xdr_s1_mme
        UNION ALL SELECT 'http', city, ds, hs FROM xdr_s1u_http)
    WHERE {parse_compact_date("ds")} IS NOT NULL AND {IS_HOUR} AND {is_not_blank("city")} GROUP BY ALL),
city_days AS (
    SELECT city, unnest((SELECT list(DISTINCT ds) FROM counts)) AS ds FROM counts GROUP BY city),
slots AS (
    SELECT unnest(['mr', 'mme', 'http']) AS feed, city, ds, printf('%02d', hour_no) AS hs
    FROM (SELECT *, unnest(range(24)) AS hour_no FROM city_days))
SELECT *, median(records) OVER (PARTITION BY feed, city, hs) AS usual_records,
       if(records = 0, 'missing', if(records * 2 < usual_records, 'thin', 'ok')) AS verdict
FROM (SELECT * REPLACE (coalesce(records, 0) AS records) FROM slots NATURAL LEFT JOIN counts)
"""


def _field_audit_sql(table: str, field: str) -> str:
    is_marker = rf"{field} IN ('', '\N', '--')"
    return f"""
        SELECT '{table}' AS table_name, '{field}' AS column_name,
               {count_if(f"{field} IS NULL")} AS null_count, {count_if(is_marker)} AS marker_count,
               count({num(field)}) AS number_count,
               {count_if(f"NOT {is_marker} AND {num(field)} IS NULL")} AS junk_count,
               min({num(field)}) AS min_value, max({num(field)}) AS max_value
        FROM {table}"""


NUMERIC_FIELD_AUDIT_SQL = " UNION ALL ".join(
    _field_audit_sql(table, field)
    for table, fields in NUMERIC_FIELDS.items()
    for field in fields
)

REJECTED_COUNTERS_SQL = f"""
SELECT * FROM (
    SELECT lncel_enb_id, lncel_lcr_id, period_start, CASE
        WHEN lncel_enb_id IS NULL OR lncel_lcr_id IS NULL THEN 'no_cell'
        WHEN {parse_period_time("period_start")} IS NULL THEN 'bad_time'
        WHEN list_count(counters) < 12 THEN 'not_numeric'
        WHEN list_min(counters) < 0 THEN 'negative'
        WHEN {num("rrc_succ")} > {num("rrc_att")} OR {num("erab_succ")} > {num("erab_att")}
          OR {num("up")} > {num("up_all")} OR {num("down")} > {num("down_all")} THEN 'overrun'
        WHEN row_number() OVER (PARTITION BY {", ".join(LTE_COUNTERS.columns)}) > 1 THEN 'repeat'
        END AS reason
    FROM (
        SELECT *, [{", ".join(map(num, LTE_COUNTERS.columns[3:]))}] AS counters FROM lte_counters))
WHERE reason IS NOT NULL
"""

UNLISTED_CELLS_SQL = f"""
SELECT eci, {count_if("feed = 'mr'")} AS mr_records, {count_if("feed = 'mme'")} AS mme_records,
       {count_if("feed = 'http'")} AS http_records,
       count(DISTINCT imsi) FILTER ({is_not_blank("imsi")}) AS sims
FROM (
    SELECT 'http' AS feed, eci, imsi FROM xdr_s1u_http
    UNION ALL SELECT 'mme', seci, imsi FROM xdr_s1_mme
    UNION ALL SELECT 'mr', s_cell_id, xdr_imsi FROM mro_locate)
ANTI JOIN cfg_siteinfo USING (eci)
WHERE {is_not_blank("eci")} GROUP BY eci
"""

MSISDN_RECONCILIATION_SQL = f"""
SELECT msisdn, {count_if("origin = 'profile'")} AS profile_rows,
       {count_if("origin = 'billing'")} AS billing_rows,
       {count_if("origin = 'http'")} AS http_records, {count_if("origin = 'mme'")} AS mme_records,
       if(profile_rows = 0, 0, greatest(1, count(DISTINCT sim))) AS persona_rows
FROM (
    SELECT 'mme' AS origin, msisdn, [imsi] AS sim FROM xdr_s1_mme
    UNION ALL SELECT 'http', msisdn, NULL FROM xdr_s1u_http
    UNION ALL SELECT 'profile', msisdn, NULL FROM subscriber_contracts
    UNION ALL SELECT 'billing', msisdn, NULL FROM monthly_billing)
WHERE {is_not_blank("msisdn")} GROUP BY msisdn
"""

LATE_ARRIVALS_SQL = f"""
WITH delays AS (
    SELECT feed, date_diff('hour', date_trunc('hour', {parse_event_time("happened")}),
                           {parse_compact_date("ds")} + to_hours(try_cast(hs AS INTEGER))) AS hours_late
    FROM (
        SELECT 'http' AS feed, starttime AS happened, ds, hs FROM xdr_s1u_http
        UNION ALL SELECT 'mme', ue_s1release_time, ds, hs FROM xdr_s1_mme)
    WHERE {IS_HOUR})
SELECT feed, hours_late, count(*) AS records,
       100 * sum(count(*)) OVER (PARTITION BY feed ORDER BY hours_late)
           / sum(count(*)) OVER (PARTITION BY feed) AS arrived_pct
FROM delays WHERE hours_late IS NOT NULL GROUP BY feed, hours_late
"""

UNREPORTED_HOURS_SQL = f"""
WITH traffic AS (
    SELECT eci, date_trunc('hour', {parse_event_time("starttime")}) AS hour_start
    FROM xdr_s1u_http WHERE {is_not_blank("eci")} AND hour_start IS NOT NULL)
SELECT eci, count(DISTINCT hour_start) AS traffic_hours,
       count(DISTINCT hour_start) FILTER (reported IS NULL) AS blind_hours,
       {count_if("reported IS NULL")} AS blind_records
FROM traffic
LEFT JOIN (SELECT DISTINCT eci, hour_start, true AS reported FROM {DATED_ECI_SQL})
USING (eci, hour_start)
GROUP BY eci HAVING blind_records > 0
"""
