"""Merge-on-read upserts, with a write cost proportional to the size of the change.

An upsert appends its rows under a new ``revision``, and reads keep only the latest revision of each
key. Once the appended rows outnumber the base rows, the table is compacted into one revision, so on
average a row is rewritten only a constant number of times. Key matching is null-safe.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellfolio.operators.joins import join_lookup
from cellfolio.storage.store import Store, Table


@dataclass(frozen=True)
class KeyedTable:
    """A store table that supports upserts by key. A key may have multiple rows."""

    name: str
    key: tuple[str, ...]

    def upsert(self, store: Store, df: DataFrame) -> None:
        """Insert the rows of ``df``, replacing all existing rows with matching keys."""
        state = store.notes.setdefault(
            self.name, {"revision": 0, "folded": 0, "appended": 0}
        )
        state["revision"] += bool(state["folded"])
        table = Table(self.name)
        written_df = store.append(
            table, df.withColumn("revision", F.lit(state["revision"]))
        )
        state["appended" if state["revision"] else "folded"] += written_df.count()
        if state["appended"] > state["folded"]:
            compacted_df = table.arranged(
                self.read(store).withColumn("revision", F.lit(0))
            )
            state.update(
                revision=0,
                appended=0,
                folded=store.replace(table, compacted_df).count(),
            )

    def read(self, store: Store) -> DataFrame:
        """Read the latest revision of each key. The table is not shuffled if few keys changed."""
        df = store.read(Table(self.name))
        if not store.notes[self.name]["appended"]:
            return df.drop("revision")
        keyed_df = df.withColumn("_key", F.struct(*self.key))
        latest_revision = F.max("revision").alias("_latest")
        changed_keys = (
            keyed_df.filter("revision > 0").groupBy("_key").agg(latest_revision)
        )
        current_df = join_lookup(keyed_df, changed_keys, "_key").filter(
            "revision = coalesce(_latest, 0)"
        )
        return current_df.drop("_key", "_latest", "revision")
