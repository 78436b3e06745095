"""DuckDB SQL queries for the models' training data."""

from cellfolio.functions.duckdb_sql import is_not_blank, num
from cellfolio.network.duckdb_sql import DATED_LTE_SQL
from cellfolio.subscribers.duckdb_sql import PERSONA_SQL

RESPONDENT_FACTORS_SQL = f"""
SELECT 1 AS intercept, avg(avg_rspr), avg(avg_rspq), sum(emergency_drop), low_rate, arpu_t, score
FROM ({PERSONA_SQL}) JOIN (
    SELECT msisdn, last(score ORDER BY answered_at, response_id) AS score
    FROM survey_answers WHERE score BETWEEN 0 AND 10 GROUP BY msisdn) USING (msisdn)
WHERE {is_not_blank("imsi")} GROUP BY msisdn, low_rate, arpu_t, score
"""

HOURLY_LOAD_SQL = f"""
SELECT lncel_enb_id, lncel_lcr_id, hour_start, max({num("rrc_att")}) AS attempts
FROM {DATED_LTE_SQL} WHERE {num("rrc_att")} >= 0 GROUP BY ALL
"""
