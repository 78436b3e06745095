"""Maximum inner product search with randomly rotated one-bit codes (Gao and Long, 2024).

Each vector is mean-centred, rotated and stored as one sign bit per dimension plus two scalars. The
scale turns the inner product of a query with the signs into an unbiased estimate of the true inner
product; the error term bounds that estimate's error. A search reranks a candidate on its original
vector only if its upper bound reaches the best exact scores found.

The queries and the index are partitioned into blocks, and each task searches a tile (one block of
each), so neither side is broadcast or limited in size. Blocks are hash-partitioned by id, which
spreads duplicate vectors evenly.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellfolio.llm.frames import materialize, with_struct_fields

_QUERY_BATCH_SIZE = 256
# Allows for float32 rounding error in the estimates, relative to a vector's norm.
_ROUNDING_TOLERANCE = 1e-5


class BinaryQuantizedIndex(NamedTuple):
    """The encoded ``rows`` (id, vector, code, scale, error) and their quantization parameters."""

    rows: DataFrame
    size: int
    centre: np.ndarray
    rotation: np.ndarray


def build_index(
    vectors: DataFrame,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> BinaryQuantizedIndex:
    """Build a binary-quantized index from the valid rows.

    A row is skipped if its integer id is null, or if its vector is null, empty or zero, contains a
    null or non-finite component, or does not have the most common dimension. Duplicate rows count
    once in search results.
    """
    valid_vectors = _filter_valid_vectors(vectors, id_column, vector_column)
    dimension_counts = valid_vectors.groupBy(F.size("vector").alias("length")).count()
    dimension, size = dimension_counts.orderBy(F.desc("count"), "length").first() or (
        0,
        0,
    )
    valid_vectors = valid_vectors.filter(F.size("vector") == dimension)
    means = (
        valid_vectors.select(F.posexplode("vector"))
        .groupBy("pos")
        .agg(F.avg("col"))
        .collect()
    )
    centre = np.array([mean for _, mean in sorted(means)], np.float32).astype(
        np.float64
    )

    n_bits = 64 * max(-(-dimension // 64), 1)
    rotation = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(n_bits, n_bits))
    ).Q[:dimension]

    def encode(values: pa.Array) -> pa.Array:
        return _quantize(_to_matrix(values), centre, rotation)

    encoded = F.arrow_udf(encode, "code binary, scale double, error double")("vector")
    return BinaryQuantizedIndex(
        materialize(with_struct_fields(valid_vectors, encoded), "bit-index"),
        size,
        centre,
        rotation,
    )


def search(
    index: BinaryQuantizedIndex,
    queries: DataFrame,
    k: int = 20,
    confidence: float = 2.2,
    block_values: int = 1 << 19,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return the top ``k`` neighbours of each query.

    The output has ``query_id``, ``rank`` (1-based), the neighbour's id and its exact ``score``.
    A query's own id is excluded, and all candidates are returned if there are fewer than ``k``.
    Ties are broken by ascending id. Queries that :func:`build_index` would skip return no rows,
    queries are deduplicated, and an empty index gives an empty result.

    Args:
        confidence: the error bound in standard errors. At 2.2, a neighbour right at the top-k
            cutoff is missed about once in seventy times, and nearer ones far less often.
        block_values: the target number of vector components per index or query block.
    """
    if k < 1:
        raise ValueError("ask for at least one neighbour")
    dimension = len(index.centre)
    valid_queries = _filter_valid_vectors(queries, id_column, vector_column).filter(
        F.size("vector") == dimension
    )
    valid_queries = materialize(valid_queries.distinct(), "queries")
    n_query_blocks, n_index_blocks = (
        max(-(-n_rows * dimension // block_values), 1)
        for n_rows in (valid_queries.count(), index.size)
    )

    def assign_tiles(
        df: DataFrame,
        block_column: str,
        n_blocks: int,
        other_column: str,
        n_other_blocks: int,
    ) -> DataFrame:
        df = df.withColumn(block_column, F.pmod(F.xxhash64("id"), n_blocks).cast("int"))
        return df.withColumn(
            other_column, F.explode(F.sequence(F.lit(0), F.lit(n_other_blocks - 1)))
        )

    def search_tile(asking: pa.Table, indexed: pa.Table) -> pa.Table:
        return search_block(asking, indexed)

    search_block = partial(
        _search_block,
        centre=index.centre,
        rotation=index.rotation,
        k=k,
        confidence=confidence,
    )
    tile_keys = ("query_block", "index_block")
    # Tiles are small but compute-heavy, so their partitions must not be coalesced by size.
    n_partitions = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grouped_queries, grouped_index = (
        side.repartition(n_partitions, *tile_keys).groupBy(*tile_keys)
        for side in (
            assign_tiles(
                valid_queries,
                "query_block",
                n_query_blocks,
                "index_block",
                n_index_blocks,
            ),
            assign_tiles(
                index.rows, "index_block", n_index_blocks, "query_block", n_query_blocks
            ),
        )
    )
    schema = "query_id long, id long, score double"
    candidates = grouped_queries.cogroup(grouped_index).applyInArrow(
        search_tile, schema
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    ranked = candidates.select(
        "query_id", rank.alias("rank"), F.col("id").alias(id_column), "score"
    )
    return ranked.filter(F.col("rank") <= k)


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return F.abs(value) < float("inf")

    return (
        df.select(
            F.col(id_column).cast("long").alias("id"),
            F.col(vector_column).alias("vector"),
        )
        .filter(F.isnotnull("id") & F.forall("vector", is_finite))
        .filter(F.exists("vector", lambda value: value != 0))
    )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _quantize(
    vectors: np.ndarray, centre: np.ndarray, rotation: np.ndarray
) -> pa.StructArray:
    """Return each vector's packed sign bits, scale factor and standard error for a unit query."""
    rotated = (vectors - centre) @ rotation
    n_bits = rotation.shape[1]
    squared_norm = (rotated**2).sum(1)
    l1_norm = np.abs(rotated).sum(1)
    scale = squared_norm / np.where(l1_norm > 0, l1_norm, 1)
    error = np.sqrt(np.maximum(n_bits * scale**2 - squared_norm, 0) / (n_bits - 1))
    error += _ROUNDING_TOLERANCE * (np.sqrt(squared_norm) + np.linalg.norm(centre))
    codes = pa.array(
        [code.tobytes() for code in np.packbits(rotated > 0, axis=1)], pa.binary()
    )
    return pa.StructArray.from_arrays([codes, scale, error], ["code", "scale", "error"])


def _search_block(
    asking: pa.Table,
    indexed: pa.Table,
    centre: np.ndarray,
    rotation: np.ndarray,
    k: int,
    confidence: float,
) -> pa.Table:
    """Return the top ``k`` neighbours in the block ``indexed`` for each query in ``asking``."""
    query_ids = asking["id"].to_numpy()
    results = [(query_ids[:0], query_ids[:0], np.empty(0))]
    if len(asking) and len(indexed):
        ids, first_indices = np.unique(indexed["id"].to_numpy(), return_index=True)
        indexed = indexed.take(first_indices)
        queries, vectors = (
            _to_matrix(side["vector"].combine_chunks()) for side in (asking, indexed)
        )
        packed = np.frombuffer(b"".join(indexed["code"].to_pylist()), np.uint8)
        signs = np.unpackbits(packed).reshape(len(ids), -1).astype(np.float32) * 2 - 1
        scale = indexed["scale"].to_numpy()
        margin = confidence * indexed["error"].to_numpy()
        query_norms = np.linalg.norm(queries, axis=1)
        directions = (queries / query_norms[:, None] @ rotation).astype(np.float32)

        for batch_start in range(0, len(queries), _QUERY_BATCH_SIZE):
            products = (
                directions[batch_start : batch_start + _QUERY_BATCH_SIZE] @ signs.T
            )
            for i, product in enumerate(products, batch_start):
                estimates = product * scale * query_norms[i] + queries[i] @ centre
                estimates[ids == query_ids[i]] = -np.inf
                top_k, scores = _rerank(
                    queries[i], vectors, estimates, margin * query_norms[i], k
                )
                results.append((np.full(len(top_k), query_ids[i]), ids[top_k], scores))
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "id", "score"]
    )


def _rerank(
    query: np.ndarray,
    vectors: np.ndarray,
    estimates: np.ndarray,
    margins: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and exact scores of the top ``k`` vectors.

    The highest estimates are scored exactly to set a threshold, then every vector whose upper bound
    reaches that threshold is scored too.
    """

    def compute_exact_scores(indices: np.ndarray) -> np.ndarray:
        # Unlike a matrix product, this gives equal vectors equal scores regardless of row position.
        return (vectors[indices] * query).sum(1)

    is_candidate = estimates > -np.inf
    if len(estimates) > 4 * k + 1:
        shortlist = np.argpartition(estimates, -4 * k)[-4 * k :]
        is_candidate = (
            estimates + margins >= np.partition(compute_exact_scores(shortlist), -k)[-k]
        )
        is_candidate[shortlist] = True
    candidates = np.flatnonzero(is_candidate)
    scores = compute_exact_scores(candidates)
    top_k = np.argsort(-scores, kind="stable")[:k]
    return candidates[top_k], scores[top_k]
