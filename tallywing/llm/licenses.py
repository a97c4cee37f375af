"""Detect license statements by diagonal voting, using only DataFrame operations.

Every word n-gram of a document is joined to its occurrences in the templates. Each matching pair votes for its
*diagonal*, the document position minus the template position. An exact copy of a template puts all its votes on one
diagonal, and each inserted or deleted word shifts the remaining votes to an adjacent one.
"""

import re
from collections.abc import Sequence
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywing.llm.arrays import ALPHANUMERIC_WORD
from tallywing.llm.license_templates import TEMPLATES, Template
from tallywing.sources.scratch import materialize

_MAX_BROADCAST_WORDS = 200_000
_FIRST_SYMBOL = 0x100
_LOWER_CASE = str.maketrans(ascii_uppercase, ascii_lowercase)


def _words(text_col: str) -> Column:
    lowercased = F.translate(
        F.coalesce(text_col, F.lit("")), ascii_uppercase, ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(ALPHANUMERIC_WORD), 0)


def _ngrams(words_col: str, gram_size: int) -> Column:
    """Return the n-gram starting at each word as a struct, padded with nulls past the end."""
    return F.arrays_zip(
        *(
            F.slice(words_col, offset + 1, F.size(words_col)).alias(f"w{offset}")
            for offset in range(gram_size)
        )
    )


def _hash(ngram_col: str, prefix_length: int) -> Column:
    return F.xxhash64(
        *(F.col(ngram_col)[f"w{offset}"] for offset in range(prefix_length))
    )


def _encode_template(template: Template) -> str:
    """Encode a template as one character per word, so that Levenshtein distance counts word-level edits."""
    symbols: dict[str, str] = {}
    words = re.findall(ALPHANUMERIC_WORD, template.text.translate(_LOWER_CASE))
    if not words:
        raise ValueError(f"The template of {template.label} has no words.")
    return "".join(
        symbols.setdefault(word, chr(_FIRST_SYMBOL + len(symbols))) for word in words
    )


def _build_template_table(
    spark: SparkSession, templates: Sequence[Template]
) -> DataFrame:
    rows = (
        F.struct(*map(F.lit, (index, *template, _encode_template(template))))
        for index, template in enumerate(templates)
    )
    templates_df = spark.range(1, numPartitions=1).select(F.inline(F.array(*rows)))
    return templates_df.toDF("template", "label", "text", "exact", "spelling")


def _build_template_index(templates_df: DataFrame, gram_size: int) -> DataFrame:
    """Return one row per word of each template n-gram. A template shorter than `gram_size` yields one n-gram."""
    return (
        templates_df.withColumn("words", _words("text"))
        .select(
            "template",
            "exact",
            "spelling",
            F.posexplode(_ngrams("words", gram_size)).alias("place", "wanted"),
        )
        .filter(
            (F.col("place") == 0) | F.col("wanted")[f"w{gram_size - 1}"].isNotNull()
        )
        .withColumn(
            "symbols",
            F.split(F.substring("spelling", F.col("place") + 1, F.lit(gram_size)), ""),
        )
        .select(
            "template",
            "exact",
            "place",
            "wanted",
            F.posexplode("symbols").alias("offset", "symbol"),
        )
    )


def _compute_votes(
    documents: DataFrame, template_index: DataFrame, gram_size: int, prefix_length: int
) -> DataFrame:
    """Return one vote per word of each matching n-gram, and at least one row per document with `is_first` set.

    The join key is the hash of the first `prefix_length` words, which must not exceed the shortest template's length.
    All words of the n-gram are then compared, so hash collisions produce no votes.
    """
    template_words, doc_words = (
        [F.col(ngram_col)[f"w{offset}"] for offset in range(gram_size)]
        for ngram_col in ("wanted", "gram")
    )
    word_conditions = (
        expected.isNull() | (expected == actual)
        for expected, actual in zip(template_words, doc_words)
    )
    join_condition = reduce(
        lambda acc, condition: acc & condition,
        word_conditions,
        _hash("gram", prefix_length) == _hash("wanted", prefix_length),
    )
    return (
        documents.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            _words("text").alias("words"),
        )
        .withColumn("n_words", F.size("words").cast("long"))
        .select(
            "row",
            "doc_id",
            "n_words",
            F.posexplode_outer(_ngrams("words", gram_size)).alias("position", "gram"),
        )
        .join(template_index, join_condition, "left")
        .withColumn("is_first", F.coalesce("position", F.lit(0)) == 0)
        .filter(F.col("is_first") | F.col("template").isNotNull())
        .withColumn("diagonal", F.col("position") - F.col("place"))
        .withColumn(
            "word",
            F.struct((F.col("position") + F.col("offset")).alias("position"), "symbol"),
        )
        .select(
            "row",
            "doc_id",
            "n_words",
            "is_first",
            "template",
            "exact",
            "diagonal",
            "word",
        )
    )


def _merge_diagonals(votes: DataFrame, max_shift: int) -> DataFrame:
    """Keep each diagonal that has the most votes within `max_shift` of it, and merge in those neighbours' `words`.

    Diagonals of exact templates are never merged.
    """
    diagonals = votes.groupBy("row", "template", "exact", "diagonal").agg(
        F.collect_set("word").alias("words")
    )
    exact_diagonal = F.when(F.col("exact"), F.col("diagonal"))
    band_window = (
        Window.partitionBy("row", "template", exact_diagonal)
        .orderBy("diagonal")
        .rangeBetween(-max_shift, max_shift)
    )
    rank_key = F.struct(
        F.size("words").alias("votes"), (-F.col("diagonal")).alias("earliness")
    )
    return (
        diagonals.withColumn("is_peak", rank_key == F.max(rank_key).over(band_window))
        .withColumn("words", F.collect_list("words").over(band_window))
        .filter("is_peak")
        .select(
            "row",
            "template",
            F.sort_array(F.array_distinct(F.flatten("words"))).alias("words"),
        )
    )


def _verify_matches(
    candidates: DataFrame, templates_df: DataFrame, min_similarity: float
) -> DataFrame:
    """Filter candidate spans by word-level edit distance to their template. Words without a vote count as mismatches."""
    words = F.col("words")
    template_length = F.length("spelling")
    threshold = F.when(F.col("exact"), 1.0).otherwise(min_similarity)

    def encode_word(word: Column, index: Column) -> Column:
        gap_length = F.coalesce(
            word["position"] - F.get(words, index - 1)["position"] - 1, F.lit(0)
        )
        return F.concat(F.repeat(F.lit("?"), gap_length), word["symbol"])

    return (
        candidates.join(templates_df, "template")
        .filter(F.size(words) >= F.floor(threshold * template_length))
        .withColumn(
            "edits",
            F.levenshtein(
                F.array_join(F.transform(words, encode_word), ""), "spelling"
            ),
        )
        .withColumn("similarity", 1 - F.col("edits") / template_length)
        .filter(F.col("similarity") >= threshold)
        .select(
            "row",
            "template",
            "label",
            "exact",
            "similarity",
            (template_length - 2 * F.col("edits")).alias("evidence"),
            words[0]["position"].cast("long").alias("start"),
            (F.element_at(words, -1)["position"] + 1).cast("long").alias("end"),
        )
    )


def _resolve_overlaps(spans: DataFrame) -> DataFrame:
    """Among overlapping fuzzy matches, keep the one with the highest `evidence`, as related notices share most words."""
    position_window = Window.partitionBy("row", "exact").orderBy("start", "template")
    prev_max_end = F.max("end").over(
        position_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_new_group = F.col("exact") | (
        F.col("start") + F.col("end") > 2 * F.coalesce(prev_max_end, F.lit(0))
    )
    rank_window = Window.partitionBy("row", "exact", "passage").orderBy(
        F.desc("evidence"), "template"
    )
    return (
        spans.withColumn("is_apart", starts_new_group)
        .withColumn("passage", F.count_if("is_apart").over(position_window))
        .withColumn("rank", F.row_number().over(rank_window))
        .filter("rank = 1")
    )


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    gram_size: int = 3,
    max_shift: int = 8,
    min_similarity: float = 0.7,
) -> DataFrame:
    """Search each row's full `text` for the templates, and return its `doc_id`, `n_words` and `matches`.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A match has `start` and `end`
    (zero-based word offsets, end exclusive), the `template` index, its `label` and the `similarity`, which is 1 minus
    the word edit distance divided by the template length. Every occurrence of an exact template is reported. For other
    templates, insertions and deletions may shift the text by up to `max_shift` words in either direction.

    A null text has no words and no matches. Rows with null or duplicate ids each get their own result, and other
    columns are ignored. Only votes are materialized and shuffled, keyed by document, so common phrases cause no skew.
    """
    lengths = [len(_encode_template(template)) for template in templates]
    maybe_broadcast = (
        F.broadcast if sum(lengths) <= _MAX_BROADCAST_WORDS else lambda df: df
    )
    templates_df = _build_template_table(documents.sparkSession, templates)
    template_index = maybe_broadcast(_build_template_index(templates_df, gram_size))
    votes = materialize(
        _compute_votes(documents, template_index, gram_size, min(gram_size, *lengths)),
        "license-votes",
    )

    candidates = _merge_diagonals(
        votes.filter(F.col("template").isNotNull()), max_shift
    )
    spans = _resolve_overlaps(
        _verify_matches(
            candidates, maybe_broadcast(templates_df.drop("text")), min_similarity
        )
    )
    match = F.struct("start", "end", "template", "label", "similarity")
    matches = spans.groupBy("row").agg(
        F.sort_array(F.collect_list(match)).alias("matches")
    )
    scanned_documents = (
        votes.filter("is_first").select("row", "doc_id", "n_words").distinct()
    )
    return scanned_documents.join(matches, "row", "left").select(
        "doc_id", "n_words", F.coalesce("matches", F.array()).alias("matches")
    )
