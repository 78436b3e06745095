"""Validation, ordering and churn status of rows in successive customer exports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellfolio.functions.times import compact_day
from cellfolio.subscribers.profile import NO

# An MSISDN's latest row is the one that sorts highest on these columns.
LATEST_ROW_ORDER = (
    "export_day",
    "contract_end",
    "c_t",
    "package_name",
    "starts",
    "on_net",
)


def is_accepted() -> Column:
    """Return whether a contract row has a non-null MSISDN and a valid export date."""
    return F.isnotnull("msisdn") & F.isnotnull(compact_day("payment_day"))


def filter_accepted_rows(contracts: DataFrame) -> DataFrame:
    """Keep the accepted rows and add the parsed ``export_day``."""
    return contracts.filter(is_accepted()).withColumn(
        "export_day", compact_day("payment_day")
    )


def has_churned() -> Column:
    """Return whether a row marks the customer as churned. The result is never null."""
    return F.col("on_net").eqNullSafe(NO)
