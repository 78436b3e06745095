"""DuckDB SQL equivalents of the subscriber jobs."""

from cellfolio.functions.duckdb_sql import (
    IS_DROP,
    IS_SUCCESSFUL_RESPONSE,
    RSRP_VALUE,
    parse_compact_date,
    count_if,
    is_not_blank,
    num,
    safe_divide,
)
from cellfolio.network.duckdb_sql import KPI_BY_ECI_SQL
from cellfolio.radio.duckdb_sql import SIM_COVERAGE_SQL, UNIQUE_SITE_COVERAGE_SQL
from cellfolio.signalling.duckdb_sql import (
    DROP_COUNTS_SQL,
    HOSPITAL_ONLY_DROP_COUNTS_SQL,
)
from cellfolio.traffic.duckdb_sql import HTTP_QUALITY_SQL

_EXACT_AMOUNT_SQL = num("arpu", "DECIMAL(36, 24)")
_OVERFLOW_AMOUNT_SQL = f"if({_EXACT_AMOUNT_SQL} IS NULL, {num('arpu')}, 0)"
# Billing lines with the amount as a decimal (``exact``), or as a double (``huge``) on overflow.
_AMOUNTS_SQL = f"""(
    SELECT *, coalesce({_EXACT_AMOUNT_SQL}, 0) AS exact, {_OVERFLOW_AMOUNT_SQL} AS huge,
           {parse_compact_date("(payment_day || '01')")} AS first_day
    FROM monthly_billing)"""
_TOTAL_AMOUNT_SQL = "(sum(exact)::VARCHAR::DOUBLE + sum(huge))"


def lenient_date_sql(expr: str, suffix_pattern: str) -> str:
    """Build SQL to parse a leading ``yyyyMMdd``, or ``yyyy-M-d`` followed by ``suffix_pattern``."""
    dashed_date = (
        rf"regexp_extract({expr}, '(?s)^(\d{{4}}-\d\d?-\d\d?){suffix_pattern}', 1)"
    )
    return f"""coalesce(
        if({expr} >= '0001', try_strptime({dashed_date}, '%Y-%m-%d')::DATE, NULL),
        {parse_compact_date(f"{expr}[:8]")})"""


PROFILES_SQL = f"""
SELECT msisdn,
       floor((DATE '2018-05-03' - {lenient_date_sql("birthday", " .*:")}) / 365)::BIGINT AS age,
       gender, package_name AS "2i2c", starts, duration,
       if(c_t = '--', '是', '否') AS b_contract,
       if(contains(package_name, '融合') OR package_name = '智慧沃家', '是', '否') AS b_fusion,
       if(package_name = '智慧沃家', '是', '否') AS b_int_wo,
       if(c_t = '--', '--', if(contains(c_t, '单卡'), '单卡', '其他')) AS contract_type,
       contract_start, contract_end
FROM subscriber_contracts
QUALIFY row_number() OVER (
    PARTITION BY msisdn
    ORDER BY contract_end DESC, payment_day DESC, contract_start DESC, c_t DESC, package_name DESC,
             starts DESC, duration DESC, gender DESC, birthday DESC) = 1
"""

SPEND_SUMMARY_SQL = f"""
SELECT msisdn, if(if(sum(huge) = 0, sum(exact) < 50, {_TOTAL_AMOUNT_SQL} < 50), 1, 2) AS package_type,
       {_TOTAL_AMOUNT_SQL} AS arpu_t,
       coalesce(string_agg(bill_network, ',' ORDER BY bill_network), '') AS bill_network_t
FROM {_AMOUNTS_SQL} GROUP BY msisdn
"""


def _revenue_sql(condition: str) -> str:
    return f"sum(if({condition}, exact, 0))::VARCHAR::DOUBLE + sum(if({condition}, huge, 0))"


MONTHLY_REVENUE_SQL = f"""
WITH amounts AS (
    FROM {_AMOUNTS_SQL} WHERE msisdn IS NOT NULL AND huge IS NOT NULL AND first_day IS NOT NULL),
earlier AS (
    SELECT msisdn, (first_day + INTERVAL 1 MONTH)::DATE AS first_day, sum(exact) AS exact_before,
           sum(huge) AS huge_before
    FROM amounts GROUP BY ALL)
SELECT msisdn, payment_day, {_revenue_sql("true")} AS revenue,
       {_revenue_sql("bill_network = '2G'")} AS revenue_2g,
       {_revenue_sql("bill_network = '3G'")} AS revenue_3g,
       {_revenue_sql("bill_network = '4G'")} AS revenue_4g,
       {_revenue_sql("coalesce(bill_network NOT IN ('2G', '3G', '4G'), true)")} AS revenue_other,
       (sum(exact) - exact_before)::VARCHAR::DOUBLE + (sum(huge) - huge_before) AS revenue_change
FROM amounts LEFT JOIN earlier USING (msisdn, first_day)
GROUP BY msisdn, payment_day, exact_before, huge_before
"""

LATEST_ROW_FIRST = """payment_day DESC, contract_end DESC, c_t DESC, package_name DESC, starts DESC,
    on_net DESC"""

BASE_MOVEMENT_SQL = f"""
WITH accepted AS (
    SELECT *, {parse_compact_date("payment_day")} AS day FROM subscriber_contracts
    WHERE msisdn IS NOT NULL AND day IS NOT NULL),
exports AS (
    SELECT day AS export_day, lag(day) OVER (ORDER BY day) AS previous FROM accepted GROUP BY day),
bases AS (
    SELECT export_day AS day, msisdn, [package_name] AS tariff
    FROM exports JOIN accepted ON accepted.day <= export_day
    QUALIFY on_net IS DISTINCT FROM '否'
        AND row_number() OVER (PARTITION BY export_day, msisdn ORDER BY {LATEST_ROW_FIRST}) = 1),
compared AS (
    FROM (SELECT export_day, msisdn, tariff AS was FROM exports JOIN bases ON day = previous)
    FULL JOIN (SELECT day AS export_day, msisdn, tariff AS has FROM bases)
    USING (export_day, msisdn)),
sides AS (
    SELECT export_day, was, has, revenue, unnest(list_distinct([was, has])) AS tariff
    FROM compared JOIN exports USING (export_day) LEFT JOIN ({MONTHLY_REVENUE_SQL}) billed
    ON billed.msisdn = compared.msisdn AND payment_day = strftime(previous, '%Y%m')
    WHERE previous IS NOT NULL)
SELECT export_day, tariff[1] AS package_name, {count_if("was = tariff")} AS opening,
       {count_if("was IS NULL")} AS joiners, {count_if("was != tariff")} AS switched_in,
       {count_if("has != tariff")} AS switched_out, {count_if("has IS NULL")} AS leavers,
       {count_if("has = tariff")} AS closing, {safe_divide("100 * leavers", "opening")} AS churn_pct,
       coalesce(sum(revenue) FILTER (has IS NULL), 0) AS lost_revenue
FROM sides GROUP BY export_day, tariff
"""


def _join_coverage_sql(drops_sql: str, coverage_sql: str) -> str:
    return f"SELECT * EXCLUDE xdr_imsi FROM ({drops_sql}) LEFT JOIN ({coverage_sql}) ON imsi = xdr_imsi"


def _persona_sql(sim_metrics_sql: str) -> str:
    return f"""
        SELECT * FROM ({PROFILES_SQL})
        LEFT JOIN ({SPEND_SUMMARY_SQL}) USING (msisdn)
        LEFT JOIN ({HTTP_QUALITY_SQL}) USING (msisdn)
        LEFT JOIN ({sim_metrics_sql}) USING (msisdn)"""


SIGNALLING_COVERAGE_SQL = _join_coverage_sql(DROP_COUNTS_SQL, SIM_COVERAGE_SQL)
PERSONA_SQL = _persona_sql(SIGNALLING_COVERAGE_SQL)
CORRECTED_PERSONA_SQL = _persona_sql(
    _join_coverage_sql(
        HOSPITAL_ONLY_DROP_COUNTS_SQL,
        f"SELECT * EXCLUDE samples FROM ({UNIQUE_SITE_COVERAGE_SQL})",
    )
)

POOLED_EXPERIENCE_SQL = f"""
WITH numbers AS (
    SELECT msisdn, {count_if(IS_DROP)} AS drops
    FROM xdr_s1_mme WHERE {is_not_blank("msisdn")} GROUP BY msisdn),
owners AS (
    SELECT imsi, msisdn FROM xdr_s1_mme WHERE {is_not_blank("imsi")} AND {is_not_blank("msisdn")}
    GROUP BY imsi, msisdn
    QUALIFY row_number() OVER (PARTITION BY imsi ORDER BY count(*) DESC, msisdn) = 1)
SELECT msisdn, count(DISTINCT imsi) AS sims, drops, count({RSRP_VALUE}) AS samples,
       avg({RSRP_VALUE}) AS mean_rsrp,
       {safe_divide("100 * " + count_if(f"{RSRP_VALUE} < -115"), "samples")} AS weak_pct
FROM numbers LEFT JOIN owners USING (msisdn) LEFT JOIN mro_locate ON xdr_imsi = imsi
GROUP BY msisdn, drops
"""

MAIN_CELL_QUALITY_SQL = f"""
SELECT * FROM (
    SELECT msisdn, eci, count(*) AS cell_records,
           sum(count(*)) OVER (PARTITION BY msisdn)::BIGINT AS all_records
    FROM xdr_s1u_http WHERE {is_not_blank("msisdn")} AND {is_not_blank("eci")} GROUP BY msisdn, eci
    QUALIFY row_number() OVER (PARTITION BY msisdn ORDER BY count(*) DESC, eci) = 1)
LEFT JOIN ({KPI_BY_ECI_SQL}) USING (eci)
"""

_SUBSCRIBERS_SQL = f"""(
    SELECT msisdn, age, gender, starts, b_fusion, contract_type, contract_end, package_type, arpu_t,
           low_rate, p_http_re_succ, sum(emergency_drop) AS drops,
           bool_or({is_not_blank("imsi")} AND s_rsrp3 >= 20) AS weak
    FROM ({PERSONA_SQL}) WHERE msisdn IS NOT NULL GROUP BY ALL)"""

SEGMENT_SUMMARY_SQL = f"""
SELECT CASE WHEN age IS NULL OR age < 0 THEN 'unknown' WHEN age < 25 THEN '0-24'
            WHEN age < 40 THEN '25-39' WHEN age < 60 THEN '40-59' ELSE '60+' END AS age_band,
       gender, package_type, count(*) AS subscribers, {count_if("drops > 0")} AS with_drops,
       {count_if("b_fusion = '是'")} AS fusion_subscribers, avg(arpu_t) AS mean_arpu,
       avg(low_rate) AS mean_low_rate, avg(p_http_re_succ) AS mean_payment_succ
FROM {_SUBSCRIBERS_SQL} GROUP BY ALL
"""

CARE_LIST_SQL = f"""
SELECT msisdn, arpu_t, starts, contract_end,
       concat_ws(',', if(drops >= 2, 'drops', NULL), if(low_rate >= 50, 'slow', NULL),
                 if(weak, 'weak', NULL)) AS symptoms
FROM {_SUBSCRIBERS_SQL} WHERE arpu_t IS NOT NULL
QUALIFY rank() OVER (ORDER BY arpu_t DESC) <= ceil(count(*) OVER () / 5) AND symptoms != ''
"""

LATEST_SCORES_SQL = """(
    SELECT msisdn, score FROM survey_answers WHERE score BETWEEN 0 AND 10
    QUALIFY row_number() OVER (PARTITION BY msisdn ORDER BY answered_at DESC, response_id DESC) = 1
)"""

NET_PROMOTER_SCORES_SQL = f"""
SELECT dimension, segment, count(*) AS respondents, {count_if("score >= 9")} AS promoters,
       {count_if("score <= 6")} AS detractors,
       100 * (promoters - detractors) / respondents AS net_score
FROM (
    SELECT score,
           unnest(['gender', 'starts', 'contract_type', 'b_fusion', 'package_type', 'dropped'])
               AS dimension,
           unnest([gender, starts, contract_type, b_fusion, package_type::VARCHAR,
                   if(drops > 0, 'yes', 'no')]) AS segment
    FROM {_SUBSCRIBERS_SQL} JOIN {LATEST_SCORES_SQL} USING (msisdn))
GROUP BY dimension, segment
"""

REVENUE_BY_CELL_SQL = f"""
SELECT eci, count(DISTINCT [msisdn]) AS subscribers, sum(worth) AS revenue,
       sum(if(eci IS NULL OR {IS_SUCCESSFUL_RESPONSE}, 0, worth)) AS failed_revenue
FROM (
    SELECT *, arpu_t / count(*) OVER (PARTITION BY msisdn) AS worth
    FROM ({SPEND_SUMMARY_SQL})
    LEFT JOIN (FROM xdr_s1u_http WHERE {is_not_blank("msisdn")} AND {is_not_blank("eci")}) USING (msisdn)
    WHERE arpu_t IS NOT NULL)
GROUP BY eci
"""
