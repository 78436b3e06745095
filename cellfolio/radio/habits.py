"""Home and work cell inference per SIM, with the mean signal in each cell."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellfolio.functions.text import is_not_blank, numeric
from cellfolio.functions.times import HOURS_OF_DAY, compact_day
from cellfolio.operators.rows import with_columns_evaluated_once
from cellfolio.radio.signal import signal_aggs

NIGHT_HOURS = HOURS_OF_DAY[20:] + HOURS_OF_DAY[:7]
WORKING_HOURS = HOURS_OF_DAY[9:18]
_FRIDAY = 4


def infer_home_and_work_cells(samples: DataFrame) -> DataFrame:
    """Return each SIM's most frequent cell at night (home) and in weekday working hours (work).

    Cells are ranked by distinct hours rather than samples, so one high-volume hour cannot dominate.
    """
    hour = F.col("hs")
    hourly_totals = (
        samples.filter(is_not_blank("xdr_imsi") & is_not_blank("s_cell_id"))
        .filter(hour.isin(*NIGHT_HOURS, *WORKING_HOURS))
        .withColumn("rsrp", numeric("s_rsrp"))
        .groupBy("xdr_imsi", "s_cell_id", "ds", "hs")
        .agg(*signal_aggs())
    )
    location_type = F.when(hour.isin(*NIGHT_HOURS), "home").when(
        F.weekday("day") <= _FRIDAY, "work"
    )
    cell_stats = (
        with_columns_evaluated_once(hourly_totals, day=compact_day("ds"))
        .withColumn("kind", location_type)
        .dropna(subset=["day", "kind"])
        .groupBy("xdr_imsi", "kind", "s_cell_id")
        .agg(
            F.count("*").alias("hours"),
            F.try_divide(F.sum("rsrp_sum"), F.sum("samples")).alias("rsrp"),
        )
    )

    aggs = []
    sort_key = F.struct(F.negate("hours"), "s_cell_id", "hours", "rsrp")
    for location in ("home", "work"):
        top_cell = F.min(F.when(F.col("kind") == location, sort_key))
        aggs += [
            top_cell["s_cell_id"].alias(f"{location}_cell"),
            F.coalesce(top_cell["hours"], F.lit(0)).alias(f"{location}_hours"),
            top_cell["rsrp"].alias(f"{location}_rsrp"),
        ]
    return cell_stats.groupBy("xdr_imsi").agg(*aggs)
