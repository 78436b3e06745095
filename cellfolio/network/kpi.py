"""Key performance indicators (KPIs) of the 2G, 3G and 4G networks.

Every KPI is a ratio of summed counters. Sums can be re-aggregated to any coarser level or across
runs, whereas ratios are not additive, so summing and dividing are separate steps.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellfolio.functions.columns import rounded_percentage
from cellfolio.functions.text import numeric, plain_integer, truncated_integer
from cellfolio.functions.times import to_epoch_hour, parse_period_time, to_utc_date
from cellfolio.operators.rows import with_columns_evaluated_once
from cellfolio.sources.layouts import GSM_COUNTERS, LTE_COUNTERS, WCDMA_COUNTERS, Layout

CELLS_PER_STATION = 256


@dataclass(frozen=True)
class Technology:
    """The counter table layout and KPI definitions of a network generation.

    Attributes:
        formulas: SQL ratio over summed counters for each KPI. The connect rate must come first.
    """

    name: str
    layout: Layout
    formulas: Mapping[str, str]

    @property
    def unit(self) -> tuple[str, ...]:
        """The two columns that identify a reporting cell or station."""
        return self.layout.columns[:2]

    @property
    def counters(self) -> tuple[str, ...]:
        """The counter columns, which follow the unit ID and period columns."""
        return self.layout.columns[3:]

    @property
    def connect_rate(self) -> str:
        """The name of the connection success rate KPI."""
        return next(iter(self.formulas))

    def counter_sums(self) -> list[Column]:
        """Return a sum aggregate for each string counter column, ignoring non-numeric values."""
        return [F.sum(numeric(name)).alias(name) for name in self.counters]

    def indicator(self, name: str) -> Column:
        """Return a KPI as a percentage, or null if an input sum is null or a divisor is zero."""
        return rounded_percentage(F.expr(self.formulas[name]), 4).alias(name)

    def indicators(self) -> list[Column]:
        """Return all KPI columns in report order."""
        return [self.indicator(name) for name in self.formulas]


GSM = Technology(
    "2G",
    GSM_COUNTERS,
    {"2g_voi_conn": "try_divide(sd, sd_all) * try_divide(tch, tch_all)"},
)
WCDMA = Technology(
    "3G",
    WCDMA_COUNTERS,
    {
        "3g_voi_conn": "try_divide(rrc, rrc_all)"
        " * try_divide(ps_rab + cs_rab, ps_rab_all + cs_rab_all)"
    },
)
LTE = Technology(
    "4G",
    LTE_COUNTERS,
    {
        "wl_conn": "try_divide(rrc_succ, rrc_att) * try_divide(erab_succ, erab_att)",
        "csfb_succ": "try_divide(csfb_redir_cr_att + csfb_psho_utran_att,"
        " ue_ctx_setup_att_csfb + ue_ctx_mod_att_csfb)",
        "ul_package_loss_live": "try_divide(up, up_all)",
        "dl_package_loss_live": "try_divide(down, down_all)",
    },
)
TECHNOLOGIES = (GSM, WCDMA, LTE)


def build_kpi_report(counters: DataFrame, technology: Technology) -> DataFrame:
    """Compute a technology's KPIs per unit across all periods, including units with null IDs.

    The 2G report casts the cell ID to an integer, ``int_ci``. Grouping still uses the original
    string, so ``71`` and ``00071`` produce two rows with the same ``int_ci``.
    """
    totals = counters.groupBy(*technology.unit).agg(*technology.counter_sums())
    id_cols = technology.unit
    if technology is GSM:
        id_cols = ("lac", truncated_integer("ci").alias("int_ci"))
    return totals.select(*id_cols, *technology.indicators())


def parse_counter_periods(
    counters: DataFrame, technology: Technology = LTE
) -> DataFrame:
    """Add ``hour_no`` and ``stat_day``, dropping rows with a null unit ID or an invalid period."""
    rows_with_ids = counters.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in technology.unit)
    )
    return (
        with_columns_evaluated_once(
            rows_with_ids, period=parse_period_time("period_start")
        )
        .filter(F.isnotnull("period"))
        .withColumns(
            {"hour_no": to_epoch_hour("period"), "stat_day": to_utc_date("period")}
        )
    )


def with_eci(counters: DataFrame) -> DataFrame:
    """Add ``eci``, the join key to probe data and the site list, to the 4G counters.

    Rows for which it cannot be derived are dropped.
    """
    station_id, cell_id = (plain_integer(name).cast("long") for name in LTE.unit)
    eci = (station_id * CELLS_PER_STATION + cell_id).cast("string")
    return with_columns_evaluated_once(counters, eci=eci).filter(F.isnotnull("eci"))


def compute_kpis_by_eci(counters: DataFrame) -> DataFrame:
    """Compute the 4G KPIs per ``eci`` across all periods."""
    totals = with_eci(counters).groupBy("eci").agg(*LTE.counter_sums())
    return totals.select("eci", *LTE.indicators())
