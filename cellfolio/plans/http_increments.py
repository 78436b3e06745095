"""Incrementally update per-MSISDN HTTP metrics from daily deliveries."""

from pyspark.sql import DataFrame, SparkSession

from cellfolio.operators.rows import make_additive_merge
from cellfolio.storage.ledger import claim_new_deliveries
from cellfolio.storage.store import Store, Table
from cellfolio.traffic.quality import compute_http_metrics, aggregate_http_totals

HTTP_TOTALS = Table("http_totals")


def merge_deliveries(http: DataFrame, store_path: str) -> bool:
    """Merge the records of every unprocessed ``ds`` and return whether there were any.

    The store holds sums and counts rather than rates, so earlier records never need reprocessing
    and deliveries can arrive in any order.
    """
    store = Store(http.sparkSession, store_path)
    new_records = claim_new_deliveries(store, http, "ds")
    if new_records is None:
        return False
    store.merge(
        HTTP_TOTALS, aggregate_http_totals(new_records), make_additive_merge("msisdn")
    )
    store.commit()
    return True


def read_current_metrics(spark: SparkSession, store_path: str) -> DataFrame:
    """Return the twenty HTTP metrics per MSISDN across all merged deliveries."""
    return compute_http_metrics(Store(spark, store_path).read(HTTP_TOTALS))
