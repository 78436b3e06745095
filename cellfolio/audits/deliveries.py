"""Audit probe deliveries for file integrity, hourly completeness and late-arriving data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellfolio.functions.columns import percentage, sum_or_zero
from cellfolio.functions.text import is_not_blank
from cellfolio.functions.times import (
    HOURS_OF_DAY,
    compact_day,
    event_time,
    to_epoch_hour,
)
from cellfolio.operators.joins import join_salted, materialize_with_hot_keys
from cellfolio.operators.ranking import with_row_numbers
from cellfolio.operators.rows import union_by_name, with_columns_evaluated_once
from cellfolio.sources.probes import expected_field_count, field_count
from cellfolio.storage.workspace import materialise

_LINES_PER_BUCKET = 100_000


def audit_files(lines_df: DataFrame) -> DataFrame:
    """Count malformed and duplicate lines per landed file, and identify duplicate files.

    Whole files are never collected on one node. Lines are shuffled as SHA-256 digests, and files
    are compared by a 128-bit fingerprint that combines each digest with its position in the file.
    """
    file_keys = ["feed", "file_name"]
    is_empty = F.col("empty")
    extra_fields = F.col("surplus_fields")
    digests_df = lines_df.select(
        *file_keys,
        "line_no",
        F.unhex(F.sha2("raw_line", 256)).alias("digest"),
        (F.col("raw_line") == "").alias("empty"),
        (field_count() - expected_field_count()).alias("surplus_fields"),
    )
    digest_halves = (F.substring("digest", start, 16) for start in (1, 17))
    fingerprint = (F.bit_xor(F.xxhash64("first_place", half)) for half in digest_halves)
    content_key = F.concat_ws(":", "feed", F.count("*"), *fingerprint)
    file_stats_df, hot_keys = materialize_with_hot_keys(
        with_row_numbers(
            digests_df,
            file_keys,
            ["line_no"],
            F.floor(F.col("line_no") / _LINES_PER_BUCKET),
        )
        .groupBy(file_keys)
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(is_empty).alias("empty_lines"),
            F.count_if(~is_empty & (extra_fields < 0)).alias("short_lines"),
            F.count_if(extra_fields > 0).alias("long_lines"),
            (F.count("*") - F.count_distinct("digest")).alias("repeated_lines"),
            content_key.alias("content"),
        ),
        "file-audit",
        "content",
    )

    originals_df = file_stats_df.groupBy("content").agg(
        F.min("file_name").alias("original")
    )
    is_valid = (F.col("empty_lines") == 0) & (F.col("short_lines") == 0)
    return (
        join_salted(
            file_stats_df, originals_df, "content", hot_keys["content"], "inner"
        )
        .withColumn("copy_of", F.nullif("original", "file_name"))
        .withColumn("passed", is_valid & F.isnull("copy_of"))
        .drop("content", "original")
    )


def audit_hourly_completeness(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Classify each feed, city, day and hour as ``missing``, ``thin`` or ``ok``.

    An hour is ``thin`` if its record count is below half the median for the same feed, city and
    hour of day. The expected cities and days are those present in any feed.
    """
    group_keys = ["feed", "city", "ds", "hs"]
    raw_counts_df = (
        union_by_name(
            *(
                df.withColumn("feed", F.lit(feed)).select(group_keys)
                for feed, df in feeds.items()
            )
        )
        .filter(is_not_blank("city") & F.col("hs").isin(*HOURS_OF_DAY))
        .groupBy(group_keys)
        .count()
    )
    counts_df = materialise(
        with_columns_evaluated_once(raw_counts_df, day=compact_day("ds"))
        .dropna(subset="day")
        .drop("day"),
        "feed-hours",
    )

    observed_dates = counts_df.agg(F.collect_set("ds")).scalar()
    expected_df = (
        counts_df.select("city")
        .distinct()
        .withColumn("calendar", observed_dates)
        .select("city", F.explode("calendar").alias("ds"))
        .withColumn("feed", F.explode(F.lit(list(feeds))))
        .withColumn("hs", F.explode(F.lit(list(HOURS_OF_DAY))))
    )
    record_count = F.col("records")
    status = (
        F.when(record_count == 0, "missing")
        .when(record_count < F.col("usual_records") / 2, "thin")
        .otherwise("ok")
    )
    return (
        union_by_name(counts_df, expected_df)
        .groupBy(group_keys)
        .agg(sum_or_zero("count").alias("records"))
        .withColumn(
            "usual_records",
            F.median(record_count).over(Window.partitionBy("feed", "city", "hs")),
        )
        .withColumn("verdict", status)
    )


def audit_late_arrivals(http_df: DataFrame, signalling_df: DataFrame) -> DataFrame:
    """Count records per feed by the delay, in clock hours, between event and collection time.

    ``arrived_pct`` is the cumulative percentage collected, which indicates how long a day must stay
    open for corrections. Records without a valid event time or collection hour are excluded.
    """
    events_df = union_by_name(
        *(
            df.select(
                F.lit(feed).alias("feed"),
                "ds",
                "hs",
                event_time(time_col).alias("time"),
            )
            for feed, df, time_col in (
                ("http", http_df, "starttime"),
                ("mme", signalling_df, "ue_s1release_time"),
            )
        )
    )
    collection_hour = F.unix_date(compact_day("ds")) * 24 + F.col("hs").try_cast("int")
    feed_window = Window.partitionBy("feed")
    running_total, total = (
        F.sum("records").over(w)
        for w in (feed_window.orderBy("hours_late"), feed_window)
    )
    hourly_counts_df = (
        events_df.filter(F.col("hs").isin(*HOURS_OF_DAY))
        .groupBy("feed", "ds", "hs", to_epoch_hour("time").alias("happened"))
        .count()
    )
    return (
        with_columns_evaluated_once(
            hourly_counts_df, hours_late=collection_hour - F.col("happened")
        )
        .dropna(subset="hours_late")
        .groupBy("feed", "hours_late")
        .agg(F.sum("count").alias("records"))
        .withColumn("arrived_pct", percentage(running_total, total))
    )
