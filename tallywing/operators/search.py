"""Case-insensitive term and phrase search."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywing.functions.names import quoted
from tallywing.functions.text import lower_case

_WORD = r"[\p{L}\p{N}]+"


def filter_containing(
    df: DataFrame, term: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the rows where any of `columns` (default: all string columns) contains the literal `term`."""
    if columns is None:
        columns = [name for name, dtype in df.dtypes if dtype == "string"]
    normalized_term = lower_case(F.lit(term))
    conditions = (
        lower_case(F.col(quoted(name)).cast("string")).contains(normalized_term)
        for name in columns
    )
    return df.filter(reduce(operator.or_, conditions, F.lit(False)))


def _tokens(text: Column) -> Column:
    """Tokenize text into words and single-character separators. Concatenating the tokens restores the text."""
    return F.regexp_extract_all(text, F.lit(rf"(?s){_WORD}|."), 0)


def match_phrases(
    texts: DataFrame, text_col: str, phrases: DataFrame, phrase_col: str
) -> DataFrame:
    """Join texts to the phrases they contain, requiring no alphanumeric character directly before or after a match.

    Returns the remaining columns of both sides, one row per occurrence. Two equi-joins avoid a cross join: the first
    finds candidate positions by each phrase's first token, and the second matches the full phrase.
    """
    normalized_df = (
        phrases.withColumn("_phrase", lower_case(F.col(phrase_col)))
        .drop(phrase_col)
        .filter(F.col("_phrase") != "")
    )
    phrase_tokens = _tokens(F.col("_phrase"))
    first_tokens = normalized_df.select(
        F.get(phrase_tokens, 0).alias("_token"), F.size(phrase_tokens).alias("_length")
    ).distinct()
    max_phrase_length = first_tokens.agg(F.max("_length")).scalar()

    passthrough_cols = [name for name in texts.columns if name != text_col]
    # Pad with spaces so that every token has a neighbor on both sides.
    padded = F.concat(F.lit(" "), lower_case(F.col(text_col)), F.lit(" "))
    inner_tokens = F.slice("_tokens", 2, F.size("_tokens") - 2)
    token_contexts = (
        texts.select(*passthrough_cols, _tokens(padded).alias("_tokens"))
        .select(
            *passthrough_cols,
            "_tokens",
            F.posexplode(inner_tokens).alias("_at", "_token"),
        )
        .select(
            *passthrough_cols,
            "_token",
            F.slice("_tokens", F.col("_at") + 1, max_phrase_length + 2).alias(
                "_around"
            ),
        )
    )
    prev_token = F.get("_around", 0)
    next_token = F.get("_around", F.col("_length") + 1)
    return (
        token_contexts.join(first_tokens, "_token")
        .filter(~F.concat(prev_token, next_token).rlike(_WORD))
        .select(
            *passthrough_cols,
            F.array_join(F.slice("_around", 2, F.col("_length")), "").alias("_phrase"),
        )
        .join(normalized_df, "_phrase")
        .drop("_phrase")
    )
