"""Subscriber revenue. Amounts are summed as exact decimals before being cast to double."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellfolio.functions import money
from cellfolio.functions.columns import alias_columns
from cellfolio.functions.text import numeric
from cellfolio.functions.times import compact_month
from cellfolio.operators.rows import with_columns_evaluated_once

# Total revenue below which an MSISDN is classified as low spend, and the two spend class codes.
LOW_SPEND_THRESHOLD = 50
LOW_SPEND, HIGH_SPEND = 1, 2

GENERATIONS = ("2G", "3G", "4G")


def build_spend_summary(billing: DataFrame) -> DataFrame:
    """Return the spend class, total revenue and sorted list of billed services per MSISDN.

    An MSISDN with no amounts is classified as high spend. The list repeats a service once per
    billing line; lines are pre-aggregated by service, so only the counts are shuffled.
    """
    lines = with_columns_evaluated_once(billing, revenue=money.parse_amount("arpu"))
    total_revenue = money.sum_amounts("revenue").alias("revenue")
    service_totals = lines.groupBy("msisdn", "bill_network").agg(
        F.count("*").cast("int").alias("lines"), total_revenue
    )
    billed_services = F.collect_list(
        F.when(F.isnotnull("bill_network"), F.struct("bill_network", "lines"))
    )
    msisdn_totals = service_totals.groupBy("msisdn").agg(
        total_revenue, F.sort_array(billed_services).alias("billed")
    )
    is_low_spend = money.is_below("revenue", LOW_SPEND_THRESHOLD)
    return msisdn_totals.select(
        "msisdn",
        F.when(is_low_spend, LOW_SPEND).otherwise(HIGH_SPEND).alias("package_type"),
        money.as_double("revenue").alias("arpu_t"),
        F.array_join(F.transform("billed", _repeat_service_name), ",").alias(
            "bill_network_t"
        ),
    )


def _repeat_service_name(service: Column) -> Column:
    name = service.bill_network
    return F.concat(name, F.repeat(F.concat(F.lit(","), name), service.lines - 1))


def parse_revenue_lines(billing: DataFrame) -> DataFrame:
    """Return lines with an MSISDN, a valid ``month`` (as its first day) and an exact ``amount``."""
    valid_billing = billing.filter(F.isnotnull("msisdn") & F.isnotnull(numeric("arpu")))
    lines = with_columns_evaluated_once(
        valid_billing,
        month=compact_month("payment_day"),
        amount=money.parse_amount("arpu"),
    )
    return lines.filter(F.isnotnull("month"))


def compute_monthly_revenue(billing: DataFrame) -> DataFrame:
    """Compute each MSISDN's monthly revenue by network generation and month-over-month change."""
    revenue_filters = {
        "revenue": "true",
        **{
            f"revenue_{name.lower()}": f"bill_network = '{name}'"
            for name in GENERATIONS
        },
        "revenue_other": f"coalesce(bill_network, '') NOT IN {GENERATIONS}",
    }
    revenue_aggs = {
        name: money.sum_amounts(f"if({condition}, amount, NULL)")
        for name, condition in revenue_filters.items()
    }

    month_index = F.year("month") * 12 + F.month("month")
    previous_month_window = (
        Window.partitionBy("msisdn").orderBy(month_index).rangeBetween(-1, -1)
    )
    revenue_change = F.when(
        F.isnotnull("before"), money.subtract_amounts("revenue", "before")
    )
    return (
        parse_revenue_lines(billing)
        .groupBy("msisdn", "payment_day", "month")
        .agg(*alias_columns(revenue_aggs))
        .withColumn("before", F.first("revenue").over(previous_month_window))
        .withColumn("change", revenue_change)
        .select(
            "msisdn",
            "payment_day",
            *(
                F.coalesce(money.as_double(name), F.lit(0.0)).alias(name)
                for name in revenue_filters
            ),
            money.as_double("change").alias("revenue_change"),
        )
    )
