"""Line-level deduplication that removes boilerplate: lines found on many distinct sites.

Counting sites rather than occurrences preserves lines that only repeat within one site or document.
Sites are counted per line hash with a HyperLogLog sketch, which has a bounded size and merges
before the shuffle however frequent the line is. Only lines with an estimate near the threshold are
then counted exactly. Document text is shuffled once, to join with the line numbers to remove.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellfolio.llm.frames import (
    row_key,
    materialize,
    unique_column_name,
    with_struct_fields,
)
from cellfolio.operators.joins import join_fully_salted

_HLL_PRECISION = 11
# Six standard errors of the HLL sketch; the estimation error practically never exceeds this.
_HLL_ERROR_MARGIN = 6 * 1.04 / 2 ** (_HLL_PRECISION / 2)
_TRIM_CHARS = " \t\v\f\r"


def remove_boilerplate(
    documents: DataFrame,
    min_sites: int = 10,
    keep_first: bool = False,
    site_column: str = "source",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove lines that appear on at least ``min_sites`` distinct sites from each document.

    Rewrites the text column, and adds ``n_lines`` (before removal) and ``n_removed_lines``. Lines
    are split on line feeds and compared by a 64-bit hash after trimming. Blank lines are kept.

    Null text stays null and has zero lines; text with all lines removed becomes empty. Null counts
    as one site. Duplicate rows do not affect site counts and get the same edits. IDs may be null
    or duplicated.

    Args:
        keep_first: keep each boilerplate line in the lowest-ID document that contains it, so that
            one copy of a document duplicated across many sites is retained.
    """
    lines = materialize(
        _hash_lines(documents, site_column, id_column, text_column), "lines"
    )
    boilerplate = _find_boilerplate_lines(lines, min_sites)
    lines_to_remove = join_fully_salted(
        lines.drop("site"), boilerplate, "line", spread_by="row"
    )
    if keep_first:
        lines_to_remove = lines_to_remove.filter(
            ~F.col("id").eqNullSafe(F.col("first_id"))
        )

    key_col, indices_col, lines_col = (
        unique_column_name(documents, name) for name in ("row", "numbers", "lines")
    )
    removals = lines_to_remove.groupBy(F.col("row").alias(key_col)).agg(
        F.collect_set("number").alias(indices_col)
    )
    joined = documents.withColumn(key_col, row_key(id_column, text_column)).join(
        removals, key_col, "left"
    )
    joined = with_struct_fields(
        joined, F.struct(F.split(text_column, "\n").alias(lines_col))
    )
    cleaned_text = _drop_lines(F.col(lines_col), F.col(indices_col))
    return joined.withColumns(
        {
            text_column: F.when(F.isnull(indices_col), F.col(text_column)).otherwise(
                cleaned_text
            ),
            "n_lines": F.coalesce(F.array_size(lines_col), F.lit(0)).cast("long"),
            "n_removed_lines": F.coalesce(F.array_size(indices_col), F.lit(0)).cast(
                "long"
            ),
        }
    ).drop(key_col, indices_col, lines_col)


def _hash_lines(
    documents: DataFrame, site_column: str, id_column: str, text_column: str
) -> DataFrame:
    keyed_documents = documents.select(
        row_key(id_column, text_column).alias("row"),
        F.col(id_column).alias("id"),
        F.xxhash64(F.isnull(site_column), site_column).alias("site"),
        F.col(text_column).alias("text"),
    )
    lines = F.posexplode(F.split("text", "\n")).alias("number", "content")
    content = F.btrim("content", F.lit(_TRIM_CHARS))
    return (
        keyed_documents.select("row", "id", "site", lines)
        .filter(content != "")
        .select("row", "id", "site", "number", F.xxhash64(content).alias("line"))
    )


def _find_boilerplate_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Return each ``line`` on at least ``min_sites`` sites, with its lowest ID as ``first_id``."""
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site", _HLL_PRECISION))
    site_counts = lines.groupBy("line").agg(
        estimate.alias("sites"), F.min("id").alias("first_id")
    )
    candidates = materialize(
        site_counts.filter(F.col("sites") >= min_sites * (1 - _HLL_ERROR_MARGIN)),
        "line-spread",
    )

    is_above_margin = F.col("sites") > min_sites * (1 + _HLL_ERROR_MARGIN)
    occurrences = lines.select("line", "site", "row")
    verified = (
        join_fully_salted(
            occurrences, candidates.filter(~is_above_margin), "line", spread_by="row"
        )
        .groupBy("line", "first_id")
        .agg(F.count_distinct("site").alias("sites"))
        .filter(F.col("sites") >= min_sites)
    )
    return candidates.filter(is_above_margin).unionByName(verified).drop("sites")


def _drop_lines(lines: Column, drop_indices: Column) -> Column:
    keep_indices = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), drop_indices)
    return F.array_join(
        F.transform(keep_indices, lambda index: F.get(lines, index)), "\n"
    )
