"""DuckDB reference queries for the network jobs."""

from cellfolio.functions.duckdb_sql import (
    HAS_POSITION,
    IS_DROP,
    LAT,
    LON,
    IS_SUCCESSFUL_RESPONSE,
    RSRP_VALUE,
    count_if,
    parse_event_time,
    is_not_blank,
    num,
    parse_period_time,
    safe_divide,
    round_half_up,
)


def _ratio_sql(numerator_cols: str, denominator_cols: str) -> str:
    numerator, denominator = (
        " + ".join(f"sum({num(c)})" for c in cols.split())
        for cols in (numerator_cols, denominator_cols)
    )
    return safe_divide(numerator, denominator)


def _percentage_sql(*ratios: str) -> str:
    return f"({round_half_up(' * '.join(ratios), 4)} * 100)"


GSM_RATE = _percentage_sql(_ratio_sql("sd", "sd_all"), _ratio_sql("tch", "tch_all"))
WCDMA_RATE = _percentage_sql(
    _ratio_sql("rrc", "rrc_all"), _ratio_sql("ps_rab cs_rab", "ps_rab_all cs_rab_all")
)
LTE_RATE = _percentage_sql(
    _ratio_sql("rrc_succ", "rrc_att"), _ratio_sql("erab_succ", "erab_att")
)
_CSFB_SUCCESS_RATIO = _ratio_sql(
    "csfb_redir_cr_att csfb_psho_utran_att", "ue_ctx_setup_att_csfb ue_ctx_mod_att_csfb"
)
LTE_INDICATORS = f"""
    {LTE_RATE} AS wl_conn,
    {_percentage_sql(_CSFB_SUCCESS_RATIO)} AS csfb_succ,
    {_percentage_sql(_ratio_sql("up", "up_all"))} AS ul_package_loss_live,
    {_percentage_sql(_ratio_sql("down", "down_all"))} AS dl_package_loss_live"""

COUNTER_ECI = r"""if(
    regexp_full_match(lncel_enb_id, '\d{1,9}') AND regexp_full_match(lncel_lcr_id, '\d{1,9}'),
    (try_cast(lncel_enb_id AS BIGINT) * 256 + try_cast(lncel_lcr_id AS BIGINT))::VARCHAR, NULL)"""


def _dated_counters_sql(table: str, first_id: str, second_id: str) -> str:
    return f"""(
        SELECT *, date_trunc('hour', {parse_period_time("period_start")}) AS hour_start,
               hour_start::DATE AS stat_day
        FROM {table}
        WHERE {first_id} IS NOT NULL AND {second_id} IS NOT NULL AND hour_start IS NOT NULL)"""


DATED_LTE_SQL = _dated_counters_sql("lte_counters", "lncel_enb_id", "lncel_lcr_id")

GSM_KPI_SQL = rf"""
SELECT lac,
       if(regexp_full_match(ci, ' *[+-]?\d+(\.\d*)? *'),
          try_cast(trunc({num("ci")}) AS INTEGER), NULL) AS int_ci,
       {GSM_RATE} AS "2g_voi_conn"
FROM gsm_counters GROUP BY lac, ci
"""

WCDMA_KPI_SQL = f"""
SELECT rnc_id, wbts_id, {WCDMA_RATE} AS "3g_voi_conn" FROM wcdma_counters GROUP BY ALL
"""

LTE_KPI_SQL = f"SELECT lncel_enb_id, lncel_lcr_id, {LTE_INDICATORS} FROM lte_counters GROUP BY ALL"

KPI_BY_ECI_SQL = (
    f"SELECT {COUNTER_ECI} AS eci, {LTE_INDICATORS} FROM lte_counters GROUP BY ALL"
)

KPI_ROLLUP_SQL = f"""
SELECT CASE grouping(stat_day, lncel_enb_id, lncel_lcr_id)
           WHEN 0 THEN 'cell' WHEN 1 THEN 'station' WHEN 3 THEN 'day' ELSE 'total' END AS agg_level,
       stat_day, lncel_enb_id, lncel_lcr_id, {LTE_INDICATORS}
FROM {DATED_LTE_SQL}
GROUP BY ROLLUP (stat_day, lncel_enb_id, lncel_lcr_id) HAVING count(*) > 0
"""


def _daily_connect_rate_sql(
    technology: str, table: str, first_id: str, second_id: str, rate: str
) -> str:
    subquery = _dated_counters_sql(table, first_id, second_id)
    return f"""
        SELECT '{technology}' AS technology, stat_day, connect_rate,
               count(*) AS units, {count_if("rate < 97")} AS poor_units
        FROM (SELECT stat_day, {rate} AS connect_rate FROM {subquery} GROUP BY ALL)
        JOIN (SELECT stat_day, {first_id}, {second_id}, {rate} AS rate FROM {subquery} GROUP BY ALL)
        USING (stat_day)
        GROUP BY ALL"""


DAILY_CONNECT_RATES_SQL = f"""
WITH daily AS (
    {_daily_connect_rate_sql("2G", "gsm_counters", "lac", "ci", GSM_RATE)}
    UNION ALL {_daily_connect_rate_sql("3G", "wcdma_counters", "rnc_id", "wbts_id", WCDMA_RATE)}
    UNION ALL {_daily_connect_rate_sql("4G", "lte_counters", "lncel_enb_id", "lncel_lcr_id", LTE_RATE)})
SELECT today.*, eve.connect_rate AS previous_rate
FROM daily today
LEFT JOIN daily eve ON eve.technology = today.technology AND eve.stat_day = today.stat_day - 1
"""

WORST_CELLS_SQL = f"""
WITH cell_days AS (
    SELECT {COUNTER_ECI} AS eci, stat_day, sum({num("rrc_att")}) AS attempts, {LTE_RATE} AS wl_conn
    FROM {DATED_LTE_SQL} GROUP BY ALL),
located AS (
    SELECT *, coalesce((SELECT min(city) FROM cfg_siteinfo WHERE eci = c.eci), 'unknown') AS city
    FROM cell_days c WHERE eci IS NOT NULL AND attempts >= 100 AND wl_conn IS NOT NULL)
SELECT city, stat_day,
       row_number() OVER (PARTITION BY city, stat_day ORDER BY wl_conn, attempts DESC, eci)::INTEGER
           AS rank_no,
       eci, attempts, wl_conn
FROM located QUALIFY rank_no <= 10
"""

BUSY_HOURS_SQL = f"""
WITH hourly AS (
    SELECT lncel_enb_id, lncel_lcr_id, stat_day, hour(hour_start)::INTEGER AS busy_hour,
           sum({num("rrc_att")}) AS busy_attempts, {LTE_INDICATORS}
    FROM {DATED_LTE_SQL} GROUP BY ALL)
SELECT lncel_enb_id, lncel_lcr_id, stat_day, busy_hour, busy_attempts,
       sum(busy_attempts) OVER cell_day AS day_attempts, wl_conn, dl_package_loss_live
FROM hourly
WINDOW cell_day AS (PARTITION BY lncel_enb_id, lncel_lcr_id, stat_day)
QUALIFY busy_attempts > 0
    AND row_number() OVER (cell_day ORDER BY busy_attempts DESC NULLS LAST, busy_hour) = 1
"""


def _degradation_episodes_sql(subquery: str, cell_cols: str) -> str:
    return f"""
        WITH bad AS (
            SELECT {cell_cols}, hour_start, {LTE_RATE} AS wl_conn
            FROM {subquery} GROUP BY ALL HAVING wl_conn < 95),
        marked AS (
            SELECT *, lag(hour_start) OVER (PARTITION BY {cell_cols} ORDER BY hour_start)
                          IS DISTINCT FROM hour_start - INTERVAL 1 HOUR AS opens
            FROM bad),
        episodes AS (
            SELECT *, max(if(opens, hour_start, NULL))
                          OVER (PARTITION BY {cell_cols} ORDER BY hour_start) AS first_hour
            FROM marked)
        SELECT {cell_cols}, first_hour, max(hour_start) AS last_hour,
               count(*)::INTEGER AS hour_count, min(wl_conn) AS worst_wl_conn
        FROM episodes GROUP BY ALL HAVING hour_count >= 3"""


DEGRADATION_EPISODES_SQL = _degradation_episodes_sql(
    DATED_LTE_SQL, "lncel_enb_id, lncel_lcr_id"
)

DATED_ECI_SQL = (
    f"(SELECT *, {COUNTER_ECI} AS eci FROM {DATED_LTE_SQL} WHERE eci IS NOT NULL)"
)

EPISODE_IMPACT_SQL = f"""
SELECT e.*, count(DISTINCT msisdn) FILTER ({is_not_blank("msisdn")}) AS subscribers,
       count(used) AS http_records,
       {safe_divide(f"100 * {count_if(IS_SUCCESSFUL_RESPONSE)}", "count(used)")} AS response_pct
FROM ({_degradation_episodes_sql(DATED_ECI_SQL, "eci")}) e
LEFT JOIN (SELECT *, date_trunc('hour', {parse_event_time("starttime")}) AS used FROM xdr_s1u_http) h
  ON h.eci = e.eci AND used BETWEEN first_hour AND last_hour
GROUP BY ALL
"""

LOSS_ANOMALIES_SQL = f"""
WITH hourly AS (
    SELECT lncel_enb_id, lncel_lcr_id, hour_start,
           100 * sum({num("down")}) / sum({num("down_all")}) AS loss_pct
    FROM {DATED_LTE_SQL} WHERE {num("down")} >= 0 AND {num("down_all")} > 0 GROUP BY ALL),
levels AS (
    SELECT lncel_enb_id, lncel_lcr_id, median(loss_pct) AS median_pct
    FROM hourly GROUP BY ALL HAVING count(*) >= 24),
spreads AS (
    SELECT lncel_enb_id, lncel_lcr_id, median_pct, median(abs(loss_pct - median_pct)) AS mad_pct
    FROM hourly NATURAL JOIN levels GROUP BY ALL HAVING mad_pct > 0)
SELECT *, (loss_pct - median_pct) / (1.4826 * mad_pct) AS score
FROM hourly NATURAL JOIN spreads WHERE score > 5
"""

SCORECARD_SQL = f"""
SELECT eci, coalesce(eci IN (SELECT eci FROM cfg_siteinfo), false) AS listed, wl_conn,
       coalesce(samples, 0) AS samples, {safe_divide("100 * weak", "samples")} AS weak_pct,
       coalesce(drops, 0) AS drops, coalesce(http_records, 0) AS http_records,
       {safe_divide("100 * responses", "http_records")} AS response_pct
FROM ({KPI_BY_ECI_SQL})
FULL JOIN (
    SELECT s_cell_id AS eci, count({RSRP_VALUE}) AS samples, {count_if(f"{RSRP_VALUE} < -115")} AS weak
    FROM mro_locate GROUP BY ALL) USING (eci)
FULL JOIN (
    SELECT seci AS eci, {count_if(IS_DROP)} AS drops FROM xdr_s1_mme GROUP BY ALL) USING (eci)
FULL JOIN (
    SELECT eci, count(*) AS http_records, {count_if(IS_SUCCESSFUL_RESPONSE)} AS responses
    FROM xdr_s1u_http GROUP BY ALL) USING (eci)
WHERE {is_not_blank("eci")}
"""

CELL_MASTER_SQL = f"""
SELECT eci, count(*) AS listings,
       count(DISTINCT (city, sitetype, scenario, longitude, latitude)) > 1 AS conflicting,
       {count_if("sitetype = 'INDOOR'")} > 0 AS is_indoor,
       {count_if("contains(scenario, '医院')")} > 0 AS is_hospital,
       min(city) AS city,
       (min([{LON}, {LAT}]) FILTER ({HAS_POSITION}))[1] AS longitude,
       (min([{LON}, {LAT}]) FILTER ({HAS_POSITION}))[2] AS latitude
FROM cfg_siteinfo WHERE eci IS NOT NULL GROUP BY eci
"""
