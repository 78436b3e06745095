"""Column expressions and filters for individual HTTP records."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellfolio.functions.text import numeric
from cellfolio.functions.times import event_time
from cellfolio.operators.rows import with_columns_evaluated_once

# Application types that are monitored as separate services.
PAYMENT = 9
MESSAGING = 1

# The lowest HTTP error status, and the minimum size in bytes of a large download.
FIRST_ERROR_STATUS = 400
LARGE_DOWNLOAD_BYTES = 200_000


def service_name() -> Column:
    """Map the application type to ``payment``, ``messaging`` or ``other``."""
    app_type = numeric("app_type")
    return (
        F.when(app_type == PAYMENT, "payment")
        .when(app_type == MESSAGING, "messaging")
        .otherwise("other")
        .alias("service")
    )


def response_latency_ms() -> Column:
    """Return the first-packet latency of a successful response, or null if there was none."""
    latency = numeric("first_packet_latency")
    return F.when(
        (latency > 0) & (numeric("http_status") < FIRST_ERROR_STATUS), latency
    )


def has_successful_response() -> Column:
    """Return whether the request received a successful response; never null."""
    return F.isnotnull(response_latency_ms())


def normalised_host() -> Column:
    """Return the host with its port stripped and ASCII letters lowercased."""
    host = F.col("host")
    without_port = F.regexp_replace(host, r":\d+\z", "")
    normalised = F.translate(without_port, ascii_uppercase, ascii_lowercase)
    return F.when(host.rlike("[A-Z:]"), normalised).otherwise(host).alias("host")


def filter_valid_start_time(http: DataFrame) -> DataFrame:
    """Parse ``starttime`` into a ``time`` timestamp and drop records where it is invalid."""
    return with_columns_evaluated_once(http, time=event_time("starttime")).filter(
        F.isnotnull("time")
    )


def get_timestamped_payments(http: DataFrame) -> DataFrame:
    """Return payment records with a valid ``time``; see :func:`filter_valid_start_time`."""
    return filter_valid_start_time(http.filter(numeric("app_type") == PAYMENT))
