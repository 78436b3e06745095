"""Exact ranks and order statistics within groups of any size."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKETS_PER_DOUBLING = 256


def get_max_row_per_key(
    df: DataFrame, key: str | list[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the ``order_by`` columns of the highest-sorting row per key; nulls sort lowest.

    Partial aggregation means each task shuffles only one row per key, even for hot keys.
    """
    max_struct = F.max(F.struct(*order_by)).alias("_greatest")
    return df.groupBy(key).agg(max_struct).select("*", "_greatest.*").drop("_greatest")


def get_mode_per_key(counts: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return each key's mode, its frequency (``value_rows``) and the key's total (``key_rows``).

    ``counts`` has one row per key and value, with its ``count``. Ties go to the smallest value.
    """
    mode_struct = F.min(F.struct(F.negate("count"), value_col))
    return counts.groupBy(key).agg(
        mode_struct[value_col].alias(value_col),
        F.max("count").alias("value_rows"),
        F.sum("count").alias("key_rows"),
    )


def get_top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered in ``rank_no``.

    Spark limits each task's output to ``n`` rows per group before the shuffle.
    """
    rank_no = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank_no).filter(F.col("rank_no") <= n)


def with_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    band: Column,
    *,
    weight: Column | None = None,
    wanted: Column | None = None,
) -> DataFrame:
    """Number the rows of each group without sorting a whole group in one task.

    Each group is split into range buckets. A running total of bucket sizes gives each bucket's
    offset, so rows are only sorted within their bucket. Adds the row's 1-based rank range,
    ``first_place`` to ``last_place``, and the group size, ``group_rows``. Null keys are grouped
    like any other value.

    Args:
        band: Bucket expression, which must be non-decreasing in ``order_by`` order.
        weight: Number of ranks each row occupies, for pre-aggregated input.
        wanted: Predicate on the three new columns. It must also hold for any rank range that
            contains a matching rank, because buckets that fail it are pruned before sorting.
    """
    weight = F.lit(1) if weight is None else weight
    wanted = F.lit(True) if wanted is None else wanted
    bucketed = df.withColumn("_band", F.struct(*keys, band.alias("_number")))

    group_window = Window.partitionBy(*(f"_band.{key}" for key in keys))
    bucket_end = F.sum("_rows").over(group_window.orderBy("_band._number"))
    bucket_ranges = (
        bucketed.groupBy("_band")
        .agg(F.sum(weight).alias("_rows"))
        .select(
            "_band",
            (bucket_end - F.col("_rows") + 1).alias("first_place"),
            bucket_end.alias("last_place"),
            F.sum("_rows").over(group_window).alias("group_rows"),
        )
        .filter(wanted)
    )

    bucket_window = Window.partitionBy("_band").orderBy(*order_by)
    running_window = bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        bucketed.join(bucket_ranges, "_band")
        .withColumn(
            "last_place", F.col("first_place") - 1 + F.sum(weight).over(running_window)
        )
        .withColumn("first_place", F.col("last_place") - weight + 1)
        .filter(wanted)
        .drop("_band")
    )


def quantile_rank(quantile: Fraction) -> Column:
    """Compute ``ceil(quantile * group_rows)`` with integer arithmetic.

    Intended for use with :func:`with_row_numbers`.
    """
    numerator = quantile.numerator
    denominator = quantile.denominator
    return F.expr(f"(group_rows * {numerator} + {denominator - 1}) DIV {denominator}")


def compute_exact_quantile(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight: str,
    quantile: Fraction,
    descending: bool = False,
) -> DataFrame:
    """Return the exact value at rank ``ceil(quantile * n)`` of each group's ``n`` sorted values.

    ``counts`` has one row per group and distinct non-null value, with the value's frequency in
    ``weight``. Buckets are logarithmic, about 0.3% wide, so their number is bounded for any range.
    """
    sort_key = -F.col(value_col) if descending else F.col(value_col)
    bucket = F.floor(
        F.signum(sort_key) * F.log2(1 + F.abs(sort_key)) * _BUCKETS_PER_DOUBLING
    )
    contains_rank = quantile_rank(quantile).between(
        F.col("first_place"), F.col("last_place")
    )
    ranked = with_row_numbers(
        counts, keys, [sort_key], bucket, weight=F.col(weight), wanted=contains_rank
    )
    return ranked.select(*keys, value_col)
