"""License detection by exact phrase matching and a containment join of text blocks with templates.

Each block is tokenized into distinct word bigrams, so matching is sensitive to word order but
tolerates a changed name, year or punctuation. A block matches a template if it contains a given
percentage of the template's tokens. Tokens are sorted by ascending corpus frequency, and the
prefix, length and positional filters (Xiao, Wang, Lin and Yu, 2008) prune candidate pairs with no
false negatives. Only the templates are broadcast, and no text is shuffled.
"""

import re
import string
from collections.abc import Mapping
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellfolio.llm.frames import row_key, materialize, text_or_empty, with_struct_fields
from cellfolio.llm.license_notices import PHRASES, TEMPLATES

# All ASCII characters except digits and lowercase letters.
_WORD_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# A blank line or a newline that ends a sentence, so hard-wrapped notices stay in one block.
_BLOCK_SEPARATOR_PATTERN = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|[ \t\r]*+\n)"


def scan_licenses(
    documents: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    templates: Mapping[str, str] = TEMPLATES,
    min_percent: int = 80,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per input row with its id and detected licenses.

    The output columns are ``n_words``; ``n_base`` (the number of phrase matches); ``first_word``
    and ``last_word`` (the word offsets of the first and last phrase match, or null);
    ``base_labels`` from phrases and ``labels`` from phrases and templates (both sorted and
    comma-separated); and ``score`` (the highest containment of a matching template, or 0).

    Null or empty text has no words and no labels. Texts are never truncated, other columns are
    ignored, and rows with null or duplicate ids are each evaluated on their own text.
    """
    texts = _lowercase_documents(documents, id_column, text_column)
    template_matches = (
        _match_templates(texts, templates, min_percent)
        .groupBy("row")
        .agg(
            F.collect_set("label").alias("matched"), F.max("containment").alias("score")
        )
    )

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    phrase_labels = F.col("places.label")
    phrase_starts = F.col("places.start")
    return (
        _find_phrases(texts, phrases)
        .join(template_matches, "row", "left")
        .select(
            F.col("id").alias(id_column),
            "n_words",
            F.size("places").cast("long").alias("n_base"),
            F.array_min(phrase_starts).cast("long").alias("first_word"),
            F.array_max(phrase_starts).cast("long").alias("last_word"),
            format_labels(phrase_labels).alias("base_labels"),
            format_labels(
                F.concat(phrase_labels, F.coalesce("matched", F.array()))
            ).alias("labels"),
            F.coalesce("score", F.lit(0.0)).alias("score"),
        )
    )


def find_license_blocks(
    documents: DataFrame,
    templates: Mapping[str, str] = TEMPLATES,
    min_percent: int = 80,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each match's id, ``block`` (0-based), ``template``, ``label`` and ``containment``."""
    matches = _match_templates(
        _lowercase_documents(documents, id_column, text_column), templates, min_percent
    )
    return matches.drop("row").withColumnRenamed("id", id_column)


def _lowercase_documents(
    documents: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    text = F.translate(
        text_or_empty(text_column), string.ascii_uppercase, string.ascii_lowercase
    )
    join_key = row_key(id_column, text_column)
    return documents.select(
        join_key.alias("row"), F.col(id_column).alias("id"), text.alias("text")
    )


def _with_words(texts: DataFrame) -> DataFrame:
    words = F.array_remove(F.split("text", _WORD_SEPARATOR_PATTERN), "")
    return with_struct_fields(texts, F.struct(words.alias("words")))


def _tokenize(text: str) -> list[str]:
    return [
        word
        for word in re.split(_WORD_SEPARATOR_PATTERN, text.encode().lower().decode())
        if word
    ]


def _find_phrases(texts: DataFrame, phrases: Mapping[str, str]) -> DataFrame:
    """Return each text's ``n_words`` and ``places``, the offset and label of every phrase match."""
    words = F.col("words")

    def find_occurrences(phrase: list[str], label: str) -> Column:
        starts = F.filter(
            F.sequence(F.lit(0), F.size(words) - 1),
            lambda start: F.slice(words, start + 1, len(phrase)) == F.lit(phrase),
        )
        occurrences = F.transform(
            starts,
            lambda start: F.struct(start.alias("start"), F.lit(label).alias("label")),
        )
        return F.when(F.array_contains(words, phrase[0]), occurrences)

    empty_matches = F.array().cast("array<struct<start: int, label: string>>")
    phrase_matches = [
        find_occurrences(_tokenize(phrase), label) for phrase, label in phrases.items()
    ]
    return _with_words(texts).select(
        "row",
        "id",
        F.size(words).cast("long").alias("n_words"),
        F.flatten(F.array_compact(F.array(empty_matches, *phrase_matches))).alias(
            "places"
        ),
    )


def _match_templates(
    texts: DataFrame, templates: Mapping[str, str], min_percent: int
) -> DataFrame:
    template_tokens = {
        template: set(map(" ".join, pairwise(_tokenize(template))))
        for template in templates
    }
    if (
        not 0 < min_percent <= 100
        or not template_tokens
        or not all(template_tokens.values())
    ):
        raise ValueError(
            "give templates of two words or more, and a percentage from 1 to 100"
        )
    required_overlap = {
        template: -(-min_percent * len(tokens) // 100)
        for template, tokens in template_tokens.items()
    }
    min_overlap = min(required_overlap.values())

    vocabulary = sorted(set().union(*template_tokens.values()))
    blocks = materialize(_tokenize_blocks(texts, vocabulary), "license-blocks")
    token_counts = dict(
        blocks.select(F.explode("tokens")).groupBy("col").count().collect()
    )
    tokens_by_frequency = sorted(
        vocabulary, key=lambda token: token_counts.get(token, 0)
    )
    rank_by_token = {token: rank for rank, token in enumerate(tokens_by_frequency)}

    entries = []
    for template, label in templates.items():
        ranks = sorted(rank_by_token[token] for token in template_tokens[template])
        prefix = ranks[: len(ranks) - required_overlap[template] + 1]
        entries.append(
            F.struct(
                *map(
                    F.lit, (template, label, required_overlap[template], ranks, prefix)
                )
            )
        )
    prefix_index = (
        texts.sparkSession.range(1)
        .select(F.inline(F.array(*entries)))
        .toDF("template", "label", "needed", "wanted", "prefix")
        .withColumn("rank", F.explode("prefix"))
    )

    token_order = F.split(F.lit(",".join(tokens_by_frequency)), ",")
    ranks = F.transform(
        "tokens", lambda token: (F.array_position(token_order, token) - 1).cast("int")
    )
    n_tokens = F.size("ranks")
    probes = (
        blocks.filter(F.size("tokens") >= min_overlap)
        .select("row", "id", "block", F.sort_array(ranks).alias("ranks"))
        .select(
            "*",
            F.posexplode(F.slice("ranks", 1, n_tokens - min_overlap + 1)).alias(
                "place", "rank"
            ),
        )
    )
    # The block's remaining tokens must be able to reach the required overlap: this is the length
    # filter at position 0 and the positional filter after it. To avoid duplicates, each pair is
    # emitted only at its rarest shared token.
    return (
        probes.join(F.broadcast(prefix_index), "rank")
        .filter(n_tokens - F.col("place") >= F.col("needed"))
        .withColumn("shared", F.array_intersect("wanted", "ranks"))
        .filter(
            (F.size("shared") >= F.col("needed"))
            & (F.array_min("shared") == F.col("rank"))
        )
        .withColumn("containment", F.size("shared") / F.size("wanted"))
        .select("row", "id", "block", "template", "label", "containment")
    )


def _tokenize_blocks(texts: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Split texts into blocks and keep only template tokens, as no others can add to an overlap."""
    exploded_blocks = F.posexplode(F.split("text", _BLOCK_SEPARATOR_PATTERN)).alias(
        "block", "text"
    )
    blocks = _with_words(texts.select("row", "id", exploded_blocks))
    first_words = sorted({token.partition(" ")[0] for token in vocabulary})

    def get_known_bigram(word: Column, position: Column) -> Column:
        token = F.concat(word, F.lit(" "), F.get("words", position + 1))
        return F.when(word.isin(first_words) & token.isin(vocabulary), token)

    tokens = F.array_distinct(F.array_compact(F.transform("words", get_known_bigram)))
    return (
        with_struct_fields(blocks, F.struct(tokens.alias("tokens")))
        .filter(F.size("tokens") > 0)
        .select("row", "id", "block", "tokens")
    )
