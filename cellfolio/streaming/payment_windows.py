"""Monitor payment success rate and latency per city over sliding windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellfolio.functions.columns import percentage
from cellfolio.functions.times import to_utc_date
from cellfolio.operators.rows import make_upsert_merge
from cellfolio.storage.store import Store, Table
from cellfolio.streaming.sink import start_into_store
from cellfolio.traffic.records import response_latency_ms, get_timestamped_payments

WINDOWS = Table("payment_windows", partition_by="day")
WINDOW_LENGTH = "60 minutes"
WINDOW_STEP = "15 minutes"


def start(http: DataFrame, store_path: str, every: str | None = None) -> StreamingQuery:
    """Upsert the windows updated by each batch. The state is 96 small rows per city and day."""
    windows = (
        get_timestamped_payments(http)
        .select("time", "city", response_latency_ms().alias("wait"))
        .groupBy(
            F.window("time", WINDOW_LENGTH, WINDOW_STEP).start.alias("window_start"),
            "city",
        )
        .agg(
            F.count("*").alias("payments"),
            F.count("wait").alias("responded"),
            percentage(F.count("wait"), F.count("*")).alias("success_pct"),
            F.avg("wait").alias("mean_latency_ms"),
        )
    )
    return start_into_store(windows, store_path, _upsert_windows, every)


def current(spark: SparkSession, store_path: str) -> DataFrame:
    """Return payment and response counts, success rate and mean latency per window and city."""
    return Store(spark, store_path).read(WINDOWS).drop("day")


def _upsert_windows(store: Store, windows: DataFrame) -> None:
    windows_with_day = windows.withColumn("day", to_utc_date("window_start"))
    store.merge(WINDOWS, windows_with_day, make_upsert_merge("window_start", "city"))
