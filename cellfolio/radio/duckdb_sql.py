"""DuckDB SQL equivalents of the coverage jobs."""

from cellfolio.functions.duckdb_sql import (
    HAS_POSITION,
    IS_HOUR,
    LAT,
    LON,
    RSRP_VALUE,
    parse_compact_date,
    count_if,
    is_not_blank,
    num,
    round_half_up,
)

SIM_COUNT_SQL = f"count(DISTINCT xdr_imsi) FILTER ({is_not_blank('xdr_imsi')})"


def _percentage_sql(condition: str) -> str:
    return round_half_up(f"{count_if(condition)} / count(*)", 2) + " * 100"


def _haversine_sql(lon: str, lat: str, other_lon: str, other_lat: str) -> str:
    return f"""2 * 6371000 * asin(sqrt(least(1, pow(sin(radians({other_lat} - {lat}) / 2), 2)
        + cos(radians({lat})) * cos(radians({other_lat}))
          * pow(sin(radians({other_lon} - {lon}) / 2), 2))))"""


_COVERAGE_METRICS_SQL = f"""
    {_percentage_sql(f"{RSRP_VALUE} >= -105")} AS s_rsrp1,
    {_percentage_sql(f"{RSRP_VALUE} >= -115 AND {RSRP_VALUE} < -105")} AS s_rsrp2,
    {_percentage_sql(f"{RSRP_VALUE} < -115")} AS s_rsrp3,
    {round_half_up(f"avg({RSRP_VALUE})", 2)} AS avg_rspr,
    {round_half_up(f"avg({num('s_rsrq')})", 2)} AS avg_rspq,
    {_percentage_sql("is_indoor")} AS indoor"""

SIM_COVERAGE_SQL = f"""
SELECT xdr_imsi, {_COVERAGE_METRICS_SQL}
FROM mro_locate
LEFT JOIN (SELECT eci, sitetype = 'INDOOR' AS is_indoor FROM cfg_siteinfo) ON eci = s_cell_id
GROUP BY ALL
"""

UNIQUE_SITE_COVERAGE_SQL = f"""
SELECT xdr_imsi, count(*) AS samples, {_COVERAGE_METRICS_SQL}
FROM (
    SELECT *, s_cell_id IN (SELECT eci FROM cfg_siteinfo WHERE sitetype = 'INDOOR') AS is_indoor
    FROM mro_locate)
GROUP BY ALL
"""

COVERAGE_CUBE_SQL = f"""
WITH labelled AS (
    SELECT coalesce(c.city, 'unknown') AS city, coalesce(scenario, 'unknown') AS scenario,
           coalesce(sitetype, 'unknown') AS sitetype, xdr_imsi, {RSRP_VALUE} AS rsrp
    FROM mro_locate LEFT JOIN (
        SELECT eci, min(city) AS city, min(scenario) AS scenario, min(sitetype) AS sitetype
        FROM cfg_siteinfo GROUP BY eci) c ON eci = s_cell_id
    WHERE rsrp IS NOT NULL)
SELECT city, scenario, sitetype, count(*) AS samples, {SIM_COUNT_SQL} AS sims,
       100 * {count_if("rsrp >= -105")} / count(*) AS good_pct,
       100 * {count_if("rsrp < -115")} / count(*) AS weak_pct, avg(rsrp) AS mean_rsrp
FROM labelled GROUP BY CUBE (city, scenario, sitetype) HAVING count(*) > 0
"""

_GRIDDED_SAMPLES_SQL = f"""(
    SELECT *, {RSRP_VALUE} AS rsrp,
           floor({num("longitude", "DECIMAL(33, 30)")} * 1000)::INTEGER AS grid_x,
           floor({num("latitude", "DECIMAL(33, 30)")} * 1000)::INTEGER AS grid_y
    FROM mro_locate WHERE {HAS_POSITION} AND rsrp IS NOT NULL)"""

_WEAK_SQUARES_SQL = f"""(
    SELECT grid_x, grid_y, avg(rsrp) AS mean_rsrp
    FROM {_GRIDDED_SAMPLES_SQL} GROUP BY ALL HAVING count(*) >= 3 AND mean_rsrp < -105)"""

SIGNAL_MAP_SQL = f"""
SELECT * FROM (
    SELECT grid_x, grid_y, count(*) AS samples, {SIM_COUNT_SQL} AS sims, avg(rsrp) AS mean_rsrp,
           100 * {count_if("rsrp < -115")} / count(*) AS weak_pct
    FROM {_GRIDDED_SAMPLES_SQL} GROUP BY ALL)
LEFT JOIN (
    SELECT grid_x, grid_y, s_cell_id AS main_cell
    FROM {_GRIDDED_SAMPLES_SQL} WHERE {is_not_blank("s_cell_id")} GROUP BY grid_x, grid_y, s_cell_id
    QUALIFY row_number() OVER (PARTITION BY grid_x, grid_y ORDER BY count(*) DESC, s_cell_id) = 1)
USING (grid_x, grid_y)
"""

WEAK_REGIONS_SQL = f"""
WITH RECURSIVE weak AS MATERIALIZED {_WEAK_SQUARES_SQL},
adjoining AS MATERIALIZED (
    SELECT [a.grid_x, a.grid_y] AS here, [b.grid_x, b.grid_y] AS there
    FROM weak a JOIN weak b ON abs(a.grid_x - b.grid_x) <= 1 AND abs(a.grid_y - b.grid_y) <= 1),
linked AS (
    SELECT here, there FROM adjoining
    UNION
    SELECT l.here, a.there FROM linked l JOIN adjoining a ON a.here = l.there),
regions AS (SELECT here, min(there) AS corner FROM linked GROUP BY here)
SELECT corner[1] AS grid_x, corner[2] AS grid_y, count(DISTINCT here) AS squares,
       count(*) AS samples, {SIM_COUNT_SQL} AS sims, avg(rsrp) AS mean_rsrp
FROM {_GRIDDED_SAMPLES_SQL} g JOIN regions ON here = [g.grid_x, g.grid_y] GROUP BY corner
"""

_SITE_POSITIONS_SQL = f"""(
    SELECT eci, {LON} AS lon, {LAT} AS lat
    FROM cfg_siteinfo WHERE eci IS NOT NULL AND {HAS_POSITION})"""

NEAREST_CELLS_SQL = f"""
WITH weak AS MATERIALIZED {_WEAK_SQUARES_SQL},
places AS MATERIALIZED {_SITE_POSITIONS_SQL},
candidates AS (
    SELECT grid_x, grid_y, eci,
           {_haversine_sql("(grid_x + 0.5) / 1000", "(grid_y + 0.5) / 1000", "lon", "lat")} AS metres
    FROM weak JOIN places ON lat * 1000 BETWEEN grid_y - 10 AND grid_y + 10
    WHERE metres <= 500)
SELECT grid_x, grid_y, mean_rsrp, first(eci ORDER BY metres, eci) AS nearest_eci,
       min(metres) AS distance_m, count(DISTINCT eci) AS cells_in_reach
FROM weak LEFT JOIN candidates USING (grid_x, grid_y) GROUP BY ALL
"""

CELL_REACH_SQL = f"""
WITH masts AS (SELECT DISTINCT ON (eci) * FROM {_SITE_POSITIONS_SQL} ORDER BY eci, lon, lat),
distances AS (
    SELECT eci, {_haversine_sql(LON, LAT, "lon", "lat")} AS metres
    FROM mro_locate JOIN masts ON eci = s_cell_id WHERE {HAS_POSITION})
SELECT eci, count(*) AS samples, avg(metres) AS mean_m,
       list(metres ORDER BY metres)[ceil(0.9 * count(*))::BIGINT] AS p90_m,
       {count_if("metres > 1000")} AS far_samples, far_samples * 10 > samples AS overshoots
FROM distances GROUP BY eci
"""


def _median_metres_sql(unit_coordinate: str) -> str:
    return f"list_sort(list(round(6371000 * {unit_coordinate})))[(count(*) + 1) // 2]"


POSITION_CHECK_SQL = f"""
WITH masts AS (SELECT DISTINCT ON (eci) * FROM {_SITE_POSITIONS_SQL} ORDER BY eci, lon, lat),
centres AS (
    SELECT s_cell_id AS eci, count(*) AS samples,
           {_median_metres_sql(f"cos(radians({LAT})) * cos(radians({LON}))")} AS x,
           {_median_metres_sql(f"cos(radians({LAT})) * sin(radians({LON}))")} AS y,
           {_median_metres_sql(f"sin(radians({LAT}))")} AS z
    FROM mro_locate WHERE {is_not_blank("s_cell_id")} AND {HAS_POSITION}
    GROUP BY eci HAVING samples >= 10)
SELECT eci, samples, round(degrees(atan2(y, x)), 6) AS longitude,
       round(degrees(atan2(z, sqrt(x * x + y * y))), 6) AS latitude,
       if(lon IS NULL, NULL, {_haversine_sql("longitude", "latitude", "lon", "lat")}) AS offset_m,
       CASE WHEN offset_m <= 500 THEN 'ok' WHEN offset_m > 500 THEN 'misplaced'
            WHEN eci IN (SELECT eci FROM cfg_siteinfo) THEN 'unplaced' ELSE 'unlisted'
       END AS verdict
FROM centres LEFT JOIN masts USING (eci)
"""


def _usual_cell_sql(prefix: str, time_filter: str) -> str:
    return f"""(
        SELECT xdr_imsi, s_cell_id AS {prefix}_cell, count(DISTINCT ds || hs) AS {prefix}_hours,
               avg({RSRP_VALUE}) AS {prefix}_rsrp
        FROM mro_locate
        WHERE {is_not_blank("xdr_imsi")} AND {is_not_blank("s_cell_id")}
          AND {parse_compact_date("ds")} IS NOT NULL AND {IS_HOUR} AND {time_filter}
        GROUP BY xdr_imsi, s_cell_id
        QUALIFY row_number() OVER (PARTITION BY xdr_imsi ORDER BY {prefix}_hours DESC, s_cell_id) = 1
    )"""


USUAL_CELLS_SQL = f"""
SELECT * REPLACE (coalesce(home_hours, 0) AS home_hours, coalesce(work_hours, 0) AS work_hours)
FROM {_usual_cell_sql("home", "hs NOT BETWEEN '07' AND '19'")}
FULL JOIN {_usual_cell_sql("work", f"hs BETWEEN '09' AND '17' AND isodow({parse_compact_date('ds')}) <= 5")}
USING (xdr_imsi)
"""
