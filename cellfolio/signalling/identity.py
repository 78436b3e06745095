"""Identity resolution for phone numbers, SIMs and handsets that have been used together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellfolio.functions.text import is_not_blank
from cellfolio.operators.graphs import connected_components
from cellfolio.operators.joins import join_salted, materialize_with_hot_keys
from cellfolio.storage.workspace import materialise

_COUNT_COLUMN_BY_ID_TYPE = {"msisdn": "numbers", "imsi": "sims", "imei": "handsets"}


def resolve_identities(signalling: DataFrame) -> DataFrame:
    """Group identifiers into connected components, linking those that appear in the same record.

    The group ID is the smallest ``kind:identifier`` in the group. Blank identifiers and all-zero
    IMEIs are treated as missing and create no links.
    """
    is_valid = {id_type: is_not_blank(id_type) for id_type in _COUNT_COLUMN_BY_ID_TYPE}
    is_valid["imei"] &= ~F.col("imei").rlike(r"\A0+\z")
    prefixed_ids = [
        F.when(is_valid[id_type], F.concat(F.lit(f"{id_type}:"), id_type))
        for id_type in _COUNT_COLUMN_BY_ID_TYPE
    ]
    cooccurring_ids = materialise(
        signalling.select(*_COUNT_COLUMN_BY_ID_TYPE)
        .distinct()
        .select(F.array_compact(F.array(*prefixed_ids)).alias("vertices")),
        "identifiers",
    )

    edges = cooccurring_ids.select(
        F.get("vertices", 0).alias("source"), F.explode("vertices").alias("target")
    )
    members, hot_keys = materialize_with_hot_keys(
        edges.select(F.col("target").alias("vertex"))
        .distinct()
        .join(connected_components(edges), "vertex", "left")
        .select(
            "vertex",
            F.substring_index("vertex", ":", 1).alias("kind"),
            F.coalesce("component", "vertex").alias("component"),
        ),
        "members",
        "component",
    )

    groups = members.groupBy("component").agg(
        F.min("vertex").alias("group_id"),
        *(
            F.count_if(F.col("kind") == id_type).alias(name)
            for id_type, name in _COUNT_COLUMN_BY_ID_TYPE.items()
        ),
    )
    return join_salted(
        members, groups, "component", hot_keys["component"], "inner"
    ).select(
        "kind",
        F.substr("vertex", F.length("kind") + 2).alias("identifier"),
        "group_id",
        *_COUNT_COLUMN_BY_ID_TYPE.values(),
    )
