"""An exact n-gram Jaccard self-join with adaptive prefix filtering (Wang, Li and Feng, 2012).

With tokens sorted in a global order, two similar sets must share a token in their prefixes, and
they must share ``k`` tokens if both prefixes are ``k - 1`` longer. Longer prefixes cost more index
probes but yield fewer candidates, so each document uses the length with the lowest estimated cost.

Documents with identical sets are deduplicated first. Only prefixes are indexed and shuffled; a text
is shuffled only if it has a candidate match to verify in :mod:`cellfolio.llm.jaccard_tiles`.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellfolio.functions.columns import alias_columns
from cellfolio.llm.arrays import TextChunk, lengths_to_offsets, make_text_udf
from cellfolio.llm.frames import (
    materialize,
    unique_column_name,
    limit_arrow_batch_size,
    to_utf8,
    with_struct_fields,
)
from cellfolio.llm.jaccard_links import count_similar_documents
from cellfolio.llm.jaccard_tiles import Similarity, find_verified_components
from cellfolio.llm.shingles import is_frequent, build_token_order, build_token_sets
from cellfolio.operators.joins import join_fully_salted

# Options for a set's required prefix match count, capped at one per _SHINGLES_PER_MATCH shingles.
_MATCH_COUNT_OPTIONS = (1, 2, 4, 12, 28, 64)
_SHINGLES_PER_MATCH = 8
# Longer posting lists are verified in blocks instead of being expanded into pairs.
_MAX_PAIRWISE_LIST_LENGTH = 16


def cluster_near_duplicates(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    count_links: bool = False,
    block_shingles: int = 500_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster near-duplicates and return each row's integer id, ``n_shingles`` and ``component_id``.

    The component id is the smallest id in the row's connected component of similar documents. Each
    text is represented by its distinct ASCII-lowercased word shingles, compared by 56-bit hashes;
    a text shorter than the shingle size forms one shingle. The similarity threshold is inclusive.

    Null, empty and blank texts have no shingles and match nothing. A row with a null id matches
    nothing and has a null component. Duplicate rows give duplicate results; different texts with
    the same id may merge their clusters. Texts are compared in full and other columns are ignored.

    Args:
        count_links: add ``n_links``, the number of other rows that a row is similar to, including
            duplicates. The count is exact unless different texts share an id. Exact duplicates add
            no cost, but the cost of a cluster of near-duplicates becomes quadratic in its size.
        block_shingles: verification block size in shingles; does not affect the result.
    """
    limit_arrow_batch_size(documents.sparkSession)
    texts = documents.select(
        F.col(id_column).cast("long").alias("id"), to_utf8(text_column).alias("bytes")
    )
    order = build_token_order(texts, similarity.words)
    profile_udf = make_text_udf(
        partial(_profile_shingle_sets, similarity=similarity, order=order),
        "size long, digest binary, prefix array<long>",
    )
    profiles = materialize(
        with_struct_fields(texts, profile_udf(F.col("bytes"))).drop("bytes"),
        "shingle-sets",
    )
    is_eligible = (F.col("size") > 0) & F.isnotnull("id")
    eligible_profiles = profiles.filter(is_eligible)

    shared_postings = _filter_candidate_postings(
        _find_shared_postings(eligible_profiles), similarity.percent
    )
    postings = materialize(
        _adapt_prefixes(shared_postings, similarity.percent), "postings"
    )
    bucket_assignments = _assign_candidate_buckets(postings, similarity.percent)
    candidates = materialize(texts.join(bucket_assignments, "id"), "candidates")
    components = find_verified_components(candidates, similarity, order, block_shingles)

    distinct_sets = _deduplicate_sets(eligible_profiles).drop("prefix")
    min_ids = components.groupBy("component").agg(F.min("id").alias("smallest"))
    clustered = distinct_sets.join(
        join_fully_salted(components, min_ids, "component", spread_by="id"),
        "id",
        "left",
    )
    set_columns = {"group": F.coalesce("smallest", "id")}
    output_columns = {
        id_column: F.col("id"),
        "n_shingles": F.col("size"),
        "component_id": F.when(is_eligible, F.col("group")).otherwise(F.col("id")),
    }
    if count_links:
        copy_counts = distinct_sets.groupBy("id").agg(F.sum("copies").alias("copies"))
        weighted = materialize(
            candidates.join(copy_counts, "id"), "weighted-candidates"
        )
        clustered = clustered.join(
            count_similar_documents(weighted, similarity, order, block_shingles),
            "id",
            "left",
        )
        set_columns["links"] = F.coalesce("partners", F.lit(0)) + F.col("copies") - 1
        output_columns["n_links"] = F.when(is_eligible, F.col("links")).otherwise(0)

    clusters = clustered.select("digest", *alias_columns(set_columns))
    result = join_fully_salted(
        profiles.drop("prefix"), clusters, "digest", spread_by="id", how="left"
    )
    return result.select(*alias_columns(output_columns))


def drop_near_duplicates(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one row per near-duplicate cluster, the one with the smallest id.

    Clusters come from :func:`cluster_near_duplicates`. Rows with a null id are always kept.
    """
    clusters = cluster_near_duplicates(
        documents, similarity, id_column=id_column, text_column=text_column
    )
    canonical_ids = clusters.filter(F.col(id_column) == F.col("component_id")).select(
        id_column
    )
    rank_column = unique_column_name(documents, "copy")
    row_number = F.row_number().over(
        Window.partitionBy(id_column).orderBy(F.xxhash64(text_column))
    )
    ranked = documents.join(canonical_ids, id_column, "left_semi").withColumn(
        rank_column, row_number
    )
    return documents.filter(F.isnull(id_column)).unionByName(
        ranked.filter(F.col(rank_column) == 1).drop(rank_column)
    )


def _profile_shingle_sets(
    texts: TextChunk, similarity: Similarity, order: Broadcast
) -> dict:
    """Return each shingle set's size, digest and the longest prefix it or a similar set may need."""
    token_sets = build_token_sets(texts, similarity.words, order.value)
    sizes = np.array([len(tokens) for tokens in token_sets])
    max_candidate_sizes = 100 * sizes // similarity.percent
    max_option_indices = np.searchsorted(
        _MATCH_COUNT_OPTIONS[1:], max_candidate_sizes // _SHINGLES_PER_MATCH, "right"
    )
    lengths = similarity.prefix_lengths(
        sizes, np.take(_MATCH_COUNT_OPTIONS, max_option_indices)
    )
    prefixes = np.concatenate(
        [tokens[:length] for tokens, length in zip(token_sets, lengths.tolist())]
    )
    offsets = lengths_to_offsets(lengths).astype(np.int32)
    return {
        "size": sizes,
        "digest": pa.array(
            [xxhash.xxh3_128_digest(tokens) for tokens in token_sets], pa.binary()
        ),
        "prefix": pa.ListArray.from_arrays(offsets, prefixes.view(np.int64)),
    }


def _deduplicate_sets(profiles: DataFrame) -> DataFrame:
    aggregations = {
        "id": F.min("id"),
        "prefix": F.first("prefix"),
        "copies": F.count("*"),
    }
    return profiles.groupBy("digest", "size").agg(*alias_columns(aggregations))


def _build_postings(profiles: DataFrame) -> DataFrame:
    tokens = F.posexplode("prefix").alias("place", "token")
    return _deduplicate_sets(profiles).select("id", "size", tokens)


def _find_shared_postings(profiles: DataFrame) -> DataFrame:
    """Return the postings of prefix tokens that occur in more than one set.

    ``others`` counts the other sets in the posting list, and ``home`` is the list's smallest id,
    which serves as its bucket key.
    """
    rare = _with_posting_list_stats(
        _build_postings(profiles).filter(~is_frequent("token"))
    )
    # Frequent tokens sort last, so checking the last token of each prefix is enough.
    with_frequent_tokens = profiles.filter(
        is_frequent(F.try_element_at("prefix", F.lit(-1)))
    )
    # Not materialized: these rows compress so well that Spark would broadcast millions of them.
    frequent = _build_postings(with_frequent_tokens).filter(is_frequent("token"))
    list_stats = frequent.groupBy("token").agg(*alias_columns(_posting_list_stats()))
    postings = rare.unionByName(
        join_fully_salted(frequent, list_stats, "token", spread_by="id")
    )
    return postings.withColumn("others", F.col("entries") - 1).filter(
        F.col("others") > 0
    )


def _posting_list_stats() -> dict[str, Column]:
    return {"entries": F.count("*"), "smallest": F.min("size"), "home": F.min("id")}


def _with_posting_list_stats(rare_postings: DataFrame) -> DataFrame:
    """Add posting list statistics. Each list goes to one task, so no token may be frequent."""
    token_window = Window.partitionBy("token")
    return rare_postings.withColumns(
        {name: agg.over(token_window) for name, agg in _posting_list_stats().items()}
    )


def _filter_candidate_postings(postings: DataFrame, percent: int) -> DataFrame:
    """Keep the postings of sets whose longest prefix has the required number of shared tokens.

    Any similar set would supply all of those tokens, so a text that only quotes a passage is pruned
    here, regardless of its eventual prefix length. The output is sorted for :func:`_adapt_prefixes`.
    """
    matches = F.greatest(
        *(F.when(_max_matches(percent) >= k, k) for k in _MATCH_COUNT_OPTIONS)
    )
    return (
        postings.filter(
            (_prefix_extension(percent) < matches)
            & _passes_positional_filter(percent, matches)
        )
        .repartition("id")
        .sortWithinPartitions("id", "size", "home")
        .withColumn("shared", F.count("*").over(Window.partitionBy("id", "size")))
        .filter(F.col("shared") >= matches)
        .drop("shared")
    )


def _adapt_prefixes(postings: DataFrame, percent: int) -> DataFrame:
    """Choose the lowest-cost ``matches`` for each set and keep the postings of that prefix.

    A prefix costs one probe per other entry in its posting lists, plus one scan of the set per
    candidate. The estimate assumes that lists in the same bucket hold the same documents, which
    remain candidates if there are at least ``matches`` such lists. A set with fewer than ``matches``
    shared tokens in total cannot be similar to any other, so all its postings are dropped.
    """
    extension = _prefix_extension(percent)
    set_window = Window.partitionBy("id", "size")
    bucket_window = Window.partitionBy("id", "size", "home")

    def estimate_cost(matches: int) -> Column:
        n_lists = F.col(f"lists_{matches}")
        verification_cost = F.when(
            n_lists >= matches, F.col("size") / n_lists
        ).otherwise(0)
        cost = F.when(
            extension < matches, F.col("others") * (1 + verification_cost)
        ).otherwise(0)
        total_cost = F.rint(F.sum(cost).over(set_window))
        estimate = F.struct(total_cost.alias("cost"), F.lit(matches).alias("matches"))
        return F.when(_max_matches(percent) >= matches, estimate)

    list_counts = {
        f"lists_{k}": F.count_if(extension < k).over(bucket_window)
        for k in _MATCH_COUNT_OPTIONS
    }
    return (
        postings.withColumns(list_counts)
        .withColumn(
            "matches", F.least(*map(estimate_cost, _MATCH_COUNT_OPTIONS))["matches"]
        )
        .filter(extension < F.col("matches"))
        .withColumn("shared", F.count("*").over(set_window))
        .filter(F.col("shared") >= F.col("matches"))
        .select("token", "id", "size", "place", "matches", "home", "others", "smallest")
    )


def _assign_candidate_buckets(postings: DataFrame, percent: int) -> DataFrame:
    """Return each set that has candidates, with the buckets (``homes``) that cover all of them.

    The first shared tokens of a similar pair are either all in short posting lists, where they are
    counted per pair, or one is in a long list, whose documents are assigned to that list's bucket.
    A document is excluded if it has too few tokens left to match even the list's smallest set,
    which prunes pages that only share a template.

    Long lists are recounted first because earlier pruning has made many of them short.
    """
    is_short = F.col("others") < _MAX_PAIRWISE_LIST_LENGTH
    is_valid_position = _passes_positional_filter(percent, F.col("matches"))
    needs_recount = ~is_short & ~is_frequent("token")
    recounted = _with_posting_list_stats(
        postings.filter(needs_recount & is_valid_position)
    )
    recounted = recounted.withColumn("others", F.col("entries") - 1).select(
        postings.columns
    )
    postings = (
        postings.filter(~needs_recount)
        .union(materialize(recounted, "long-lists"))
        .filter(is_valid_position)
    )

    short_lists = postings.filter(is_short)
    pair_structs = [
        F.struct(f"{x}.id", f"{x}.size", f"{x}.matches").alias(x) for x in "ab"
    ]
    matches = F.least("a.matches", "b.matches")
    min_overlap = _ceil_div(
        percent * (F.col("a.size") + F.col("b.size")), 100 + percent
    )
    # Including home in the join key makes both sides identical, so Spark reuses one shuffle.
    pair_members = (
        short_lists.alias("a")
        .join(short_lists.alias("b"), ["token", "home"])
        .filter(
            (F.col("a.id") < F.col("b.id"))
            & (F.least("a.size", "b.size") >= min_overlap)
        )
        .filter(F.col("a.place") < F.col("a.size") - min_overlap + matches)
        .filter(F.col("b.place") < F.col("b.size") - min_overlap + matches)
        .select("home", *pair_structs)
        .groupBy("a", "b")
        .agg(F.count("*").alias("shared"), F.min("home").alias("home"))
        .filter(F.col("shared") >= matches)
        .select("home", F.inline(F.array("a", "b")))
    )
    return (
        pair_members.union(postings.filter(~is_short).select(pair_members.columns))
        .groupBy("id")
        .agg(
            F.collect_set("home").alias("homes"),
            F.max("size").alias("size"),
            F.min("matches").alias("matches"),
        )
    )


def _prefix_extension(percent: int) -> Column:
    """Return a posting's offset from the last token of its set's shortest prefix."""
    return F.col("place") - (F.col("size") - _ceil_div(percent * F.col("size"), 100))


def _passes_positional_filter(percent: int, matches: Column) -> Column:
    """Check if a token can be among the first ``matches`` shared with a similar set in its list."""
    min_overlap = _ceil_div(
        percent * (F.col("size") + F.col("smallest")), 100 + percent
    )
    return F.col("place") < F.col("size") - min_overlap + matches


def _max_matches(percent: int) -> Column:
    min_overlap = _ceil_div(percent * F.col("size"), 100)
    return F.least(
        min_overlap, F.greatest(F.col("size") / _SHINGLES_PER_MATCH, F.lit(1))
    )


def _ceil_div(numerator: Column, denominator: int) -> Column:
    return F.call_function("div", numerator + (denominator - 1), F.lit(denominator))
