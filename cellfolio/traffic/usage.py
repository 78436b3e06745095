"""Subscriber usage by category, and coverage checks for the category rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellfolio.functions.text import blank_to_null, is_not_blank, numeric
from cellfolio.operators.rows import with_columns_evaluated_once
from cellfolio.traffic.categories import CATEGORIES
from cellfolio.traffic.quality import UsageMetrics, summarise_http


def count_usage_by_category(http: DataFrame) -> DataFrame:
    """Count records by category for each non-blank MSISDN, and sum the counts as ``total``."""
    counts = summarise_http(http.filter(is_not_blank("msisdn")), [UsageMetrics()])
    return counts.withColumn("total", sum(F.col(name) for name in CATEGORIES))


def compute_interest_tags(http: DataFrame) -> DataFrame:
    """Compute usage share, rank and affinity for each MSISDN and category it uses.

    Affinity is the usage share divided by the category's unweighted mean share across MSISDNs.
    """
    usage_counts = count_usage_by_category(http).filter(F.col("total") > 0)
    mean_shares = usage_counts.agg(
        F.array(*(F.avg(F.col(name) / F.col("total")) for name in CATEGORIES))
    ).scalar()
    ranked_categories = F.sort_array(
        F.array(
            *(
                F.struct(
                    F.negate(name).alias("order"),
                    F.lit(name).alias("category"),
                    F.col(name).alias("records"),
                    F.get("mean_shares", index).alias("mean_share"),
                )
                for index, name in enumerate(CATEGORIES)
            )
        )
    )
    usage_share = F.col("tag.records") / F.col("total")
    return (
        usage_counts.withColumn("mean_shares", mean_shares)
        .select(
            "msisdn", "total", F.posexplode(ranked_categories).alias("place", "tag")
        )
        .filter(F.col("tag.records") > 0)
        .select(
            "msisdn",
            "tag.category",
            "tag.records",
            usage_share.alias("usage_share"),
            (usage_share / F.col("tag.mean_share")).alias("affinity"),
            (F.col("place") + 1).alias("rank_no"),
        )
    )


def find_rule_gaps_and_overlaps(http: DataFrame) -> DataFrame:
    """Count records and subscribers for application codes matching zero or multiple categories."""
    match_count = sum(
        F.when(F.expr(rule.condition), 1).otherwise(0) for rule in CATEGORIES.values()
    )
    parsed_records = with_columns_evaluated_once(http, app=numeric("app_type"))
    return (
        with_columns_evaluated_once(parsed_records, categories=match_count)
        .filter(F.col("categories") != 1)
        .groupBy("app_type", "app_subtype", "categories")
        .agg(
            F.count("*").alias("records"),
            F.count_distinct(blank_to_null("msisdn")).alias("subscribers"),
        )
    )
