"""Track which deliveries a store has ingested, so that loads are idempotent."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellfolio.operators.joins import join_lookup
from cellfolio.storage.store import Store, Table

LEDGER = Table("deliveries")
# Up to this many new deliveries are selected with an IN filter, which is pushed down to the scan.
# Above this limit, a semi join is used.
_MAX_LISTED_DELIVERIES = 500


def claim_new_deliveries(
    store: Store, df: DataFrame, delivery_col: str
) -> DataFrame | None:
    """Record new deliveries and return their rows, or None if the store is up to date.

    Each value of ``delivery_col``, including null, identifies one delivery, which must be supplied
    in full. New deliveries are appended to the ledger, so they count as ingested only once the
    store is committed.
    """
    keyed_df = df.withColumn("delivery", F.struct(delivery_col))
    incoming_df = keyed_df.select("delivery").distinct()
    new_df = incoming_df.join(
        store.read(LEDGER, like=incoming_df), "delivery", "left_anti"
    )
    claimed_df = store.append(LEDGER, new_df)

    delivery_ids = [
        row.delivery[0] for row in claimed_df.take(_MAX_LISTED_DELIVERIES + 1)
    ]
    if store.version and not delivery_ids:
        return None
    if len(delivery_ids) > _MAX_LISTED_DELIVERIES:
        return join_lookup(keyed_df, claimed_df, "delivery", "left_semi").drop(
            "delivery"
        )
    is_new = F.col(delivery_col).isin(
        [value for value in delivery_ids if value is not None]
    )
    return df.filter(is_new | (F.isnull(delivery_col) & F.lit(None in delivery_ids)))
