"""Daily counter reports: KPI rollups, connect rate trends, worst cells and busy hours."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellfolio.functions.columns import sum_columns
from cellfolio.network.kpi import LTE, Technology, parse_counter_periods, with_eci
from cellfolio.network.sites import UNKNOWN, get_cell_labels
from cellfolio.operators.ranking import get_top_n_per_group
from cellfolio.operators.rows import union_by_name


def compute_kpi_rollup(counters: DataFrame) -> DataFrame:
    """Roll up the 4G KPIs to the cell-day, station-day, day and grand total levels.

    Each level is computed from its own counter sums. Counters are pre-aggregated by cell and day,
    so the rollup expands those totals to the four levels instead of the hourly rows.
    """
    rollup_cols = ("stat_day", *LTE.unit)
    daily_totals = (
        parse_counter_periods(counters).groupBy(*rollup_cols).agg(*LTE.counter_sums())
    )
    agg_level = (
        F.when(F.isnull("stat_day"), "total")
        .when(F.isnull("lncel_enb_id"), "day")
        .when(F.isnull("lncel_lcr_id"), "station")
        .otherwise("cell")
    )
    return (
        daily_totals.rollup(*rollup_cols)
        .agg(*sum_columns(*LTE.counters))
        .select(agg_level.alias("agg_level"), *rollup_cols, *LTE.indicators())
    )


def compute_daily_connect_rates(
    networks: Sequence[tuple[Technology, DataFrame]], rate_threshold: float = 97.0
) -> DataFrame:
    """Compute the connect rate, previous day's rate and poor unit count per technology and day."""
    daily_dfs = []
    for technology, counters in networks:
        rate = technology.indicator(technology.connect_rate)
        daily_dfs.append(
            parse_counter_periods(counters, technology)
            .groupBy("stat_day", *technology.unit)
            .agg(*technology.counter_sums())
            .groupBy("stat_day")
            .agg(
                *sum_columns(*technology.counters),
                F.count("*").alias("units"),
                F.count_if(rate < rate_threshold).alias("poor_units"),
            )
            .select(
                F.lit(technology.name).alias("technology"),
                "stat_day",
                rate.alias("connect_rate"),
                "units",
                "poor_units",
            )
        )
    date_window = Window.partitionBy("technology").orderBy(F.unix_date("stat_day"))
    previous_day = date_window.rangeBetween(-1, -1)
    return union_by_name(*daily_dfs).withColumn(
        "previous_rate", F.max("connect_rate").over(previous_day)
    )


def find_worst_cells(
    counters: DataFrame, sites: DataFrame, top_n: int = 10, min_attempts: int = 100
) -> DataFrame:
    """Return the ``top_n`` 4G cells with the lowest connect rate per city and day.

    Cells with fewer than ``min_attempts`` connection attempts that day are excluded.
    """
    daily_kpis = (
        with_eci(parse_counter_periods(counters))
        .groupBy("eci", "stat_day")
        .agg(*LTE.counter_sums())
        .select(
            "eci",
            "stat_day",
            F.col("rrc_att").alias("attempts"),
            LTE.indicator("wl_conn"),
        )
        .filter((F.col("attempts") >= min_attempts) & F.isnotnull("wl_conn"))
    )
    enriched = daily_kpis.join(get_cell_labels(sites, "city"), "eci", "left").fillna(
        {"city": UNKNOWN}
    )
    worst_first = ["wl_conn", F.desc("attempts"), "eci"]
    return get_top_n_per_group(
        enriched, ["city", "stat_day"], worst_first, top_n
    ).select("city", "stat_day", "rank_no", "eci", "attempts", "wl_conn")


def find_busy_hours(counters: DataFrame) -> DataFrame:
    """Return the hour with the most connection attempts per 4G cell and day, with its KPIs."""
    group_cols = (*LTE.unit, "stat_day", "hour_no")
    hourly_totals = (
        parse_counter_periods(counters).groupBy(*group_cols).agg(*LTE.counter_sums())
    )
    window = Window.partitionBy(*LTE.unit, "stat_day").orderBy(
        F.desc("rrc_att"), "hour_no"
    )
    full_day = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        hourly_totals.withColumns(
            {
                "place": F.row_number().over(window),
                "day_attempts": F.sum("rrc_att").over(full_day),
            }
        )
        .filter((F.col("place") == 1) & (F.col("rrc_att") > 0))
        .select(
            *LTE.unit,
            "stat_day",
            F.pmod("hour_no", F.lit(24)).cast("int").alias("busy_hour"),
            F.col("rrc_att").alias("busy_attempts"),
            "day_attempts",
            LTE.indicator("wl_conn"),
            LTE.indicator("dl_package_loss_live"),
        )
    )
