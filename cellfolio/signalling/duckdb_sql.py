"""DuckDB SQL equivalents of the signalling jobs."""

from cellfolio.functions.duckdb_sql import (
    IS_DROP,
    IS_SUCCESSFUL_RESPONSE,
    count_if,
    parse_event_time,
    is_not_blank,
    safe_divide,
)

HOSPITAL_CELLS_SQL = "(SELECT eci FROM cfg_siteinfo WHERE contains(scenario, '医院'))"

SIM_DROPS_SQL = f"""(
    SELECT DISTINCT imsi, {parse_event_time("ue_s1release_time")} AS drop_time
    FROM xdr_s1_mme WHERE {IS_DROP} AND {is_not_blank("imsi")} AND drop_time IS NOT NULL)"""

DROP_COUNTS_SQL = f"""
SELECT imsi, msisdn, {count_if(IS_DROP)} AS emergency_drop
FROM xdr_s1_mme LEFT JOIN {HOSPITAL_CELLS_SQL} ON eci = seci GROUP BY ALL
"""

HOSPITAL_ONLY_DROP_COUNTS_SQL = f"""
SELECT imsi, msisdn, {count_if(f"{IS_DROP} AND seci IN {HOSPITAL_CELLS_SQL}")} AS emergency_drop
FROM xdr_s1_mme GROUP BY imsi, msisdn
"""

DROPS_IN_HOSPITALS_SQL = f"""
SELECT imsi, msisdn, count(*) AS hospital_records,
       {count_if(f"{IS_DROP} AND {is_not_blank('ue_s1release_time')}")} AS hospital_drops
FROM xdr_s1_mme WHERE seci IN {HOSPITAL_CELLS_SQL} GROUP BY ALL
"""

HANDSET_MODEL_QUALITY_SQL = rf"""
SELECT imei[:8] AS model_code, count(DISTINCT imei) AS handsets,
       {count_if("procedure_type = '21'")} AS releases, {count_if(IS_DROP)} AS drops,
       {safe_divide("100 * drops", "releases")} AS drop_pct, count(responded) AS http_records,
       {safe_divide(f"100 * {count_if('responded')}", "http_records")} AS response_pct
FROM (
    SELECT * FROM xdr_s1_mme
    UNION ALL BY NAME SELECT imei, {IS_SUCCESSFUL_RESPONSE} AS responded FROM xdr_s1u_http)
WHERE regexp_full_match(imei, '\d{{15}}') AND imei != repeat('0', 15)
GROUP BY model_code
"""

ACTIVITY_BEFORE_DROPS_SQL = f"""
SELECT d.imsi, drop_time, last_start, app_type, host
FROM {SIM_DROPS_SQL} d
LEFT JOIN (SELECT *, {parse_event_time("starttime")} AS last_start FROM xdr_s1u_http) h
  ON h.imsi = d.imsi AND last_start BETWEEN drop_time - INTERVAL 300 SECONDS AND drop_time
QUALIFY row_number() OVER (
    PARTITION BY d.imsi, drop_time ORDER BY last_start DESC, app_type NULLS LAST, host NULLS LAST
) = 1
"""

LINKED_IDENTITIES_SQL = f"""
WITH RECURSIVE together AS (
    SELECT DISTINCT [
        if({is_not_blank("imei")} AND trim(imei, '0') != '', 'imei:' || imei, NULL),
        if({is_not_blank("imsi")}, 'imsi:' || imsi, NULL),
        if({is_not_blank("msisdn")}, 'msisdn:' || msisdn, NULL)] AS ids
    FROM xdr_s1_mme),
links AS MATERIALIZED (
    SELECT DISTINCT * FROM (
        SELECT here, unnest(ids) AS there FROM (SELECT unnest(ids) AS here, ids FROM together))
    WHERE here IS NOT NULL AND there IS NOT NULL),
linked AS (
    SELECT here, there FROM links
    UNION
    SELECT l.here, n.there FROM linked l JOIN links n ON n.here = l.there)
SELECT split_part(here, ':', 1) AS kind, here[strpos(here, ':') + 1:] AS identifier,
       min(there) AS group_id, {count_if("starts_with(there, 'msisdn:')")} AS numbers,
       {count_if("starts_with(there, 'imsi:')")} AS sims,
       {count_if("starts_with(there, 'imei:')")} AS handsets
FROM linked GROUP BY here
"""
