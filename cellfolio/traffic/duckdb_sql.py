"""DuckDB reference queries for the HTTP jobs."""

from string import ascii_lowercase, ascii_uppercase

from cellfolio.functions.duckdb_sql import (
    IS_SUCCESSFUL_RESPONSE,
    RSRP_VALUE,
    count_if,
    parse_event_time,
    is_not_blank,
    num,
    safe_divide,
    round_half_up,
)
from cellfolio.traffic.categories import CATEGORIES
from cellfolio.traffic.quality import HTTP_COLUMNS

_PARSED_RECORDS = f"""(
    SELECT *, {num("app_type")} AS app, {num("data_dl")} AS size,
           {num("first_packet_latency")} AS first_ms, {num("last_content_latency")} AS last_ms,
           CASE app WHEN 9 THEN 'payment' WHEN 1 THEN 'messaging' ELSE 'other' END AS service,
           {IS_SUCCESSFUL_RESPONSE} AS answered, {num("http_status")} < 400 AND last_ms > 0 AS displayed,
           {num("l4_protocal")} = 0 AS tcp, tcp AND {num("tcp_conn_flag")} = 0 AS connected,
           size >= 200000 AND last_ms > 0 AS is_large, {parse_event_time("starttime")} AS started
    FROM xdr_s1u_http)"""

_NORMALISED_HOST = rf"translate(regexp_replace(host, ':\d+$', ''), '{ascii_uppercase}', '{ascii_lowercase}')"
_DOWNLOAD_RATE = safe_divide(
    "sum(size) FILTER (is_large)", "sum(last_ms) FILTER (is_large)"
)


def _build_service_metrics_sql(prefix: str, app_type: int) -> str:
    handshake_cols = ["tcp_synack_latency", "tcp_ack_latency"]
    milestones = {
        "http_re": (
            "true",
            "answered",
            [*handshake_cols, "first_req_delay", "first_packet_latency"],
        ),
        "http_dis": (
            "true",
            "displayed",
            [*handshake_cols, "first_req_delay", "last_content_latency"],
        ),
        "tcp": ("tcp", "connected", handshake_cols),
    }
    columns = {}
    for milestone, (is_attempt, is_success, latency_cols) in milestones.items():
        is_attempt, is_success = (
            f"app = {app_type} AND {predicate}"
            for predicate in (is_attempt, is_success)
        )
        latency = " + ".join(
            f"if({name} IS NULL, 0, {num(name)})" for name in latency_cols
        )
        columns[f"{prefix}_{milestone}_succ"] = (
            safe_divide(count_if(is_success), count_if(is_attempt)) + " * 100"
        )
        columns[f"{prefix}_{milestone}_latency"] = safe_divide(
            f"sum(if({is_success}, {latency}, 0))", count_if(is_success)
        )
    return ", ".join(
        f"{round_half_up(columns[c], 2)} AS {c}" for c in HTTP_COLUMNS if c in columns
    )


def _build_msisdn_query(*columns: str) -> str:
    return f"SELECT msisdn, {', '.join(columns)} FROM {_PARSED_RECORDS} GROUP BY msisdn"


_SLOW_DOWNLOAD_COUNT = count_if(
    round_half_up("if(is_large, size / (last_ms / 1000), NULL)", 2) + " < 500000"
)
_DOWNLOAD_METRICS = f"""
    coalesce({round_half_up(_DOWNLOAD_RATE, 2)}, 0) AS dl_rate_data,
    coalesce({round_half_up(safe_divide(_SLOW_DOWNLOAD_COUNT, count_if("is_large")), 4)} * 100, 0) AS low_rate"""
_USAGE_METRICS = ", ".join(
    f'{count_if(rule.condition)} AS "{name}"' for name, rule in CATEGORIES.items()
)

PAYMENT_QUALITY_SQL = _build_msisdn_query(_build_service_metrics_sql("p", 9))
MESSAGING_QUALITY_SQL = _build_msisdn_query(_build_service_metrics_sql("c", 1))
DOWNLOAD_RATE_SQL = _build_msisdn_query(_DOWNLOAD_METRICS)
CATEGORY_COUNTS_SQL = _build_msisdn_query(_USAGE_METRICS)


def _build_http_quality_query(key: str) -> str:
    return f"""
        SELECT {key}, {", ".join(f'"{name}"' for name in HTTP_COLUMNS)}
        FROM (
            SELECT {key}, {_DOWNLOAD_METRICS}, {_build_service_metrics_sql("p", 9)}, {_build_service_metrics_sql("c", 1)}, {_USAGE_METRICS}
            FROM {_PARSED_RECORDS} GROUP BY {key})"""


HTTP_QUALITY_SQL = _build_http_quality_query("msisdn")
CELL_HTTP_QUALITY_SQL = (
    f"{_build_http_quality_query('eci')} WHERE {is_not_blank('eci')}"
)

RULE_GAPS_SQL = f"""
SELECT app_type, app_subtype,
       {" + ".join(f"if({rule.condition}, 1, 0)" for rule in CATEGORIES.values())} AS categories,
       count(*) AS records, count(DISTINCT msisdn) FILTER ({is_not_blank("msisdn")}) AS subscribers
FROM {_PARSED_RECORDS} WHERE categories != 1 GROUP BY ALL
"""

INTEREST_TAGS_SQL = f"""
WITH shares AS (
    SELECT *, records / sum(records) OVER (PARTITION BY msisdn) AS usage_share
    FROM (UNPIVOT ({CATEGORY_COUNTS_SQL}) ON COLUMNS(* EXCLUDE msisdn)
          INTO NAME category VALUE records)
    WHERE {is_not_blank("msisdn")} AND records > 0)
SELECT *,
       usage_share * (SELECT count(DISTINCT msisdn) FROM shares)
           / sum(usage_share) OVER (PARTITION BY category) AS affinity,
       row_number() OVER (PARTITION BY msisdn ORDER BY records DESC, category)::INTEGER AS rank_no
FROM shares
"""

SLOWEST_HOSTS_SQL = f"""
WITH hosts AS (
    SELECT service, {_NORMALISED_HOST} AS host, count(*) AS records, {count_if("answered")} AS responded,
           sum(first_ms) FILTER (answered) / responded AS mean_latency_ms
    FROM {_PARSED_RECORDS} WHERE {is_not_blank("host")} GROUP BY 1, 2 HAVING responded >= 10)
SELECT service,
       row_number() OVER (PARTITION BY service ORDER BY mean_latency_ms DESC, host)::INTEGER
           AS rank_no,
       host, records, responded, mean_latency_ms
FROM hosts QUALIFY rank_no <= 20
"""

HEAVY_HOSTS_SQL = f"""
SELECT {_NORMALISED_HOST} AS host, count(*) AS records FROM xdr_s1u_http WHERE {is_not_blank("host")}
GROUP BY 1 QUALIFY records * 200 >= sum(count(*)) OVER ()
"""

SESSIONS_SQL = f"""
WITH spans AS (
    SELECT *, greatest(started, {parse_event_time("endtime")}) AS ended
    FROM {_PARSED_RECORDS} WHERE {is_not_blank("msisdn")} AND started IS NOT NULL),
marked AS (
    SELECT *, max(ended) OVER (
        PARTITION BY msisdn ORDER BY started RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS busy_until
    FROM spans),
numbered AS (
    SELECT *, {count_if("started > busy_until + INTERVAL 30 MINUTES")}
                  OVER (PARTITION BY msisdn ORDER BY started) AS session_no
    FROM marked)
SELECT msisdn, min(started) AS session_start, max(ended) AS session_end, count(*) AS records,
       {count_if("answered")} AS responded, count(DISTINCT eci) FILTER ({is_not_blank("eci")}) AS cells,
       coalesce(sum(size), 0) AS dl_bytes
FROM numbered GROUP BY msisdn, session_no
"""

QUALITY_BY_SIGNAL_SQL = f"""
SELECT CASE WHEN rsrp IS NULL THEN 'unknown' WHEN rsrp < -115 THEN 'weak'
            WHEN rsrp < -105 THEN 'fair' ELSE 'good' END AS band,
       service, count(*) AS records, 100 * {count_if("answered")} / count(*) AS response_pct,
       {_DOWNLOAD_RATE} AS dl_rate
FROM {_PARSED_RECORDS}
LEFT JOIN (
    SELECT xdr_imsi AS imsi, ds, hs, avg({RSRP_VALUE}) AS rsrp FROM mro_locate
    WHERE {is_not_blank("xdr_imsi")} AND {is_not_blank("ds")} AND {is_not_blank("hs")} GROUP BY ALL)
USING (imsi, ds, hs)
GROUP BY ALL
"""

CELL_MOVES = f"""(
    SELECT imsi, started, lag(eci) OVER sim AS from_eci, eci AS to_eci,
           epoch_ms(started) - epoch_ms(lag(started) OVER sim) AS gap_ms
    FROM {_PARSED_RECORDS} WHERE {is_not_blank("imsi")} AND {is_not_blank("eci")} AND started IS NOT NULL
    WINDOW sim AS (PARTITION BY imsi ORDER BY started, eci)
    QUALIFY from_eci != to_eci)"""

TRANSITIONS_SQL = f"""
SELECT from_eci, to_eci, count(*) AS moves, count(DISTINCT imsi) AS sims,
       avg(gap_ms / 1000) AS mean_gap_s
FROM {CELL_MOVES} GROUP BY ALL
"""

PING_PONGS_SQL = f"""
WITH judged AS (
    SELECT *, lag(from_eci) OVER sim = to_eci
              AND started <= lag(started) OVER sim + INTERVAL 2 MINUTES AS bounced
    FROM {CELL_MOVES} WINDOW sim AS (PARTITION BY imsi ORDER BY started, to_eci))
SELECT least(from_eci, to_eci) AS eci, greatest(from_eci, to_eci) AS other_eci, count(*) AS moves,
       {count_if("bounced")} AS bounces, count(DISTINCT imsi) FILTER (bounced) AS bouncing_sims,
       100 * bounces / moves AS bounce_pct
FROM judged GROUP BY 1, 2 HAVING bounces > 0
"""


def _build_pagerank_iteration_cte(iteration: int) -> str:
    return f"""scores_{iteration + 1} AS MATERIALIZED (
        SELECT eci, n, 0.15 / n + 0.85 * (coalesce(inflow, 0) + (
            SELECT coalesce(sum(score), 0) FROM scores_{iteration} ANTI JOIN links ON from_eci = eci
        ) / n) AS score
        FROM scores_0 LEFT JOIN (
            SELECT to_eci AS eci, sum(score * part) AS inflow
            FROM links JOIN scores_{iteration} s ON from_eci = s.eci GROUP BY to_eci) USING (eci))"""


MOBILITY_RANK_SQL = f"""
WITH links AS MATERIALIZED (
    SELECT *, moves / sum(moves) OVER (PARTITION BY from_eci) AS part FROM ({TRANSITIONS_SQL})),
scores_0 AS MATERIALIZED (
    SELECT eci, count(*) OVER () AS n, 1 / n AS score
    FROM (SELECT from_eci AS eci FROM links UNION SELECT to_eci FROM links)),
{", ".join(_build_pagerank_iteration_cte(iteration) for iteration in range(20))}
SELECT eci, score,
       (SELECT coalesce(sum(moves), 0) FROM links WHERE to_eci = eci)::BIGINT AS moves_in
FROM scores_20
"""

# Exact reference values for the sketch-based estimates.
ACTIVE_SIMS_SQL = f"""
SELECT eci, ds, count(*) AS records, count(DISTINCT imsi) AS sims FROM xdr_s1u_http
WHERE {is_not_blank("imsi")} AND {is_not_blank("eci")} AND {is_not_blank("ds")}
GROUP BY CUBE (eci, ds) HAVING records > 0
"""

SORTED_LATENCIES_SQL = f"""
SELECT eci, service, list_sort(list(first_ms)) AS waits
FROM {_PARSED_RECORDS} WHERE {is_not_blank("eci")} AND answered
GROUP BY GROUPING SETS ((eci, service), (service))
"""
