"""Helpers to parse, union, replicate and merge rows."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellfolio.functions.columns import alias_columns, sum_columns

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


def with_columns_evaluated_once(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add columns like ``withColumns``, but evaluate each expression only once per row.

    The optimiser inlines a projected expression into every downstream filter that references it,
    which repeats expensive string parsing. A generator prevents this. Predicate pushdown and
    column pruning still apply to the other columns.
    """
    other_cols = [name for name in df.columns if name not in exprs]
    return df.select(*other_cols, F.inline(F.array(F.struct(*alias_columns(exprs)))))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    Aggregating the union combines several sources in one shuffle instead of chained outer joins.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def repeat_rows(df: DataFrame, count_col: str, chunk_rows: int = 100_000) -> DataFrame:
    """Replicate each row by the count in ``count_col``, splitting large counts across tasks."""
    partition_count = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    offsets = F.sequence(F.lit(0), F.col(count_col) - 1, F.lit(chunk_rows))
    chunks = df.filter(F.col(count_col) > 0).withColumn("_offset", F.explode(offsets))
    chunk_size = F.least(F.col(count_col) - F.col("_offset"), F.lit(chunk_rows))
    return (
        chunks.repartition(partition_count, *chunks.columns)
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), chunk_size)))
        .drop(count_col, "_offset", "_copy")
    )


def sum_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Group by ``keys`` and sum all other columns."""
    return df.groupBy(*keys).agg(
        *sum_columns(*(name for name in df.columns if name not in keys))
    )


def make_additive_merge(*keys: str) -> MergeFunction:
    """Return a merge function that adds new totals to the existing totals of the same key."""
    return lambda existing, updates: sum_by_key(existing.unionByName(updates), *keys)


def make_upsert_merge(*keys: str) -> MergeFunction:
    """Return a merge function that upserts by key.

    New rows replace all existing rows with the same key. Key comparison is null-safe.
    """

    def upsert(existing: DataFrame, updates: DataFrame) -> DataFrame:
        key = F.struct(*keys).alias("_key")
        unchanged = existing.select("*", key).join(
            updates.select(key), "_key", "left_anti"
        )
        return unchanged.drop("_key").unionByName(updates)

    return upsert
