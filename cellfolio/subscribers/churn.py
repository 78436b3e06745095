"""Customer base movement and churn per tariff between consecutive customer exports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellfolio.functions import money
from cellfolio.functions.columns import percentage
from cellfolio.operators.ranking import get_max_row_per_key
from cellfolio.operators.rows import union_by_name
from cellfolio.storage.workspace import materialise
from cellfolio.subscribers.billing import parse_revenue_lines
from cellfolio.subscribers.exports import (
    LATEST_ROW_ORDER,
    filter_accepted_rows,
    has_churned,
)

_MOVEMENT_TYPES = ("joiners", "switched_in", "switched_out", "leavers")


def compute_base_movement(contracts: DataFrame, billing: DataFrame) -> DataFrame:
    """Compute opening, closing and movement counts per tariff for each export after the first.

    An MSISDN's state carries forward from its latest export, so only changes are computed and
    customer counts are their running sum. ``lost_revenue`` is the amount billed to leavers in the
    month of the previous export.
    """
    states = materialise(
        get_max_row_per_key(
            filter_accepted_rows(contracts),
            ["msisdn", "export_day"],
            LATEST_ROW_ORDER[1:],
        ),
        "customer-states",
    )
    export_days = F.lit(
        sorted(states.agg(F.collect_set("export_day")).first()[0])
    ).cast("array<date>")
    previous_export_day = F.get(
        export_days, F.array_position(export_days, F.col("export_day")).cast("int") - 2
    )
    total_amount = money.sum_amounts("amount").alias("amount")
    monthly_revenue = (
        parse_revenue_lines(billing).groupBy("msisdn", "month").agg(total_amount)
    )

    tariff = F.when(~has_churned(), F.struct("package_name"))
    previous_tariff = F.lag(tariff).over(
        Window.partitionBy("msisdn").orderBy("export_day")
    )
    movements = (
        states.select(
            "msisdn", "export_day", previous_tariff.alias("old"), tariff.alias("new")
        )
        .filter(~F.col("old").eqNullSafe(F.col("new")))
        .withColumn("month", F.trunc(previous_export_day, "month"))
        .join(monthly_revenue, ["msisdn", "month"], "left")
        .select("export_day", "amount", F.inline(_classify_tariff_change()))
        .withColumn("amount", F.when(F.col("move") == "leavers", F.col("amount")))
    )
    tariffs = states.select("package_name").distinct()
    tariff_date_spine = tariffs.withColumn("export_day", F.explode(export_days))

    cumulative_window = Window.partitionBy("package_name").orderBy("export_day")
    net_adds = (
        F.col("joiners")
        + F.col("switched_in")
        - F.col("switched_out")
        - F.col("leavers")
    )
    return (
        union_by_name(movements, tariff_date_spine)
        .groupBy("export_day", "package_name")
        .agg(
            total_amount,
            *(
                F.count_if(F.col("move") == movement).alias(movement)
                for movement in _MOVEMENT_TYPES
            ),
        )
        .withColumn("closing", F.sum(net_adds).over(cumulative_window))
        .withColumn("opening", F.col("closing") - net_adds)
        .filter(
            F.isnotnull(previous_export_day) & (F.col("opening") + F.col("closing") > 0)
        )
        .select(
            "export_day",
            "package_name",
            "opening",
            *_MOVEMENT_TYPES,
            "closing",
            percentage("leavers", "opening").alias("churn_pct"),
            F.coalesce(money.as_double("amount"), F.lit(0.0)).alias("lost_revenue"),
        )
    )


def _classify_tariff_change() -> Column:
    """Return an array of movements out of the ``old`` tariff and into ``new``, skipping nulls."""

    def build_movement(
        tariff_col: str, other_col: str, no_switch_type: str, switch_type: str
    ) -> Column:
        movement_type = (
            F.when(F.isnull(other_col), no_switch_type)
            .otherwise(switch_type)
            .alias("move")
        )
        return F.when(
            F.isnotnull(tariff_col),
            F.struct(f"{tariff_col}.package_name", movement_type),
        )

    outflow = build_movement("old", "new", "leavers", "switched_out")
    return F.array_compact(
        F.array(outflow, build_movement("new", "old", "joiners", "switched_in"))
    )
