"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's features are its prefixes, suffixes, character n-grams and lexicon membership. Each document has only one
label, so the model learns its transitions from synthetic code-switched sequences built by concatenating passages.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywing.llm.arrays import (
    lengths_to_offsets,
    to_byte_buffer,
    extend_hashes,
    list_array,
    offsets_to_segment_ids,
    map_text_batches,
    concat_ranges,
    sanitize_utf8,
    run_offsets,
    split_words,
    struct_array,
    slice_texts,
)
from tallywing.llm.crf import ChainPosterior
from tallywing.operators.ranking import top_per_group

UNDETERMINED = "und"

_WORD = r"[^\x00-\x60\x7B-\x7F]+"
_HASH_BITS = 18
_MAX_NGRAM_LENGTH = 3
_MAX_AFFIX_LENGTH = 4
_MIN_LEXICON_COUNT = 3

_OVERSAMPLING_FACTOR = 4
_TRAINING_STEPS = 120
_RUNS_PER_STEP = 400
_MEAN_RUN_LENGTH = 16
_RUNS_PER_SEQUENCE = 4
_LEARNING_RATE = 0.08
# Forward-backward stores a few values per word and language, so more languages require smaller slices.
_SCORING_SLICE_BUDGET = 16 << 20

_PREDICTION_SCHEMA = "struct<lang: string, score: double, runs: array<struct<lang: string, start: long, end: long>>>"


class LanguageModel(NamedTuple):
    """A fitted CRF. `listed[i, j]` is true if `lexicon[i]` is a common word in `languages[j]`."""

    languages: list[str]
    lexicon: pa.Array
    listed: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the lowercased vocabulary, each word's index into it, and the word offsets of each text."""
    words, offsets = split_words(texts, _WORD)
    encoded = words.dictionary_encode()
    vocab = encoded.dictionary.cast(pa.large_string())
    codes = encoded.indices.to_numpy()
    has_letter = pc.match_substring_regex(vocab, r"\p{L}").to_numpy(
        zero_copy_only=False
    )
    valid_positions = np.flatnonzero(has_letter[codes])
    lowercased = pc.utf8_lower(vocab).dictionary_encode()
    return (
        lowercased.dictionary,
        lowercased.indices.to_numpy()[codes[valid_positions]],
        np.searchsorted(valid_positions, offsets),
    )


def _features(
    vocab: pa.Array, model: LanguageModel
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield parallel arrays of vocabulary indices and feature indices for each feature family."""

    def hash_to_buckets(hashes: np.ndarray, family: int) -> np.ndarray:
        return (
            extend_hashes(hashes, np.uint64(family)) >> np.uint64(64 - _HASH_BITS)
        ).view(np.int64)

    lengths = pc.utf8_length(vocab).to_numpy()
    offsets = lengths_to_offsets(lengths)
    word_ids = offsets_to_segment_ids(offsets)
    code_points = np.frombuffer(
        to_byte_buffer(vocab)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    ngrams = np.ones(len(code_points) + 1, np.uint64)
    for size in range(1, max(_MAX_NGRAM_LENGTH, _MAX_AFFIX_LENGTH) + 1):
        ngrams = extend_hashes(ngrams[:-1], code_points[size - 1 :])
        eligible_ids = np.flatnonzero(lengths >= size)
        yield eligible_ids, hash_to_buckets(ngrams[offsets[eligible_ids]], 1)
        yield eligible_ids, hash_to_buckets(ngrams[offsets[eligible_ids + 1] - size], 2)
        if size <= _MAX_NGRAM_LENGTH:
            within_word = np.flatnonzero(
                word_ids[: len(ngrams)] == word_ids[size - 1 :]
            )
            yield word_ids[within_word], hash_to_buckets(ngrams[within_word], 3)

    lexicon_indices = pc.index_in(vocab, model.lexicon).fill_null(-1).to_numpy()
    known_ids = np.flatnonzero(lexicon_indices >= 0)
    yield known_ids, hash_to_buckets(lexicon_indices[known_ids].astype(np.uint64), 4)
    known_indices, lang_ids = np.nonzero(model.listed[lexicon_indices[known_ids]])
    yield known_ids[known_indices], (1 << _HASH_BITS) + lang_ids


def _score_words(vocab: pa.Array, model: LanguageModel) -> np.ndarray:
    scores = np.zeros((len(model.languages), len(vocab)), np.float32)
    for word_ids, features in _features(vocab, model):
        for lang_scores, weights in zip(scores, model.weights):
            lang_scores += np.bincount(word_ids, weights[features], len(vocab))
    return scores


def _fit(sample: pa.Table, seed: int) -> LanguageModel:
    """Fit the CRF with AdaGrad, maximizing the conditional likelihood of synthetic code-switched sequences."""
    vocab, codes, offsets = _tokenize(sample["passage"].combine_chunks())
    languages, passage_labels = np.unique(
        np.array(sample["lang"].to_pylist(), object), return_inverse=True
    )
    labels = passage_labels[offsets_to_segment_ids(offsets)]
    n_languages = len(languages)

    word_lang_keys, counts = np.unique(
        codes.astype(np.int64) * n_languages + labels, return_counts=True
    )
    lexicon_codes, lang_ids = np.divmod(
        word_lang_keys[counts >= _MIN_LEXICON_COUNT], max(n_languages, 1)
    )
    lexicon_codes, lexicon_indices = np.unique(lexicon_codes, return_inverse=True)
    membership = np.zeros((len(lexicon_codes), n_languages), bool)
    membership[lexicon_indices, lang_ids] = True
    weights = np.zeros((n_languages, (1 << _HASH_BITS) + n_languages), np.float32)
    transitions = np.zeros((n_languages + 1, n_languages + 1))
    model = LanguageModel(
        languages.tolist(), vocab.take(lexicon_codes), membership, weights, transitions
    )
    if not len(codes):
        return model

    def apply_adagrad_step(
        params: np.ndarray, accumulator: np.ndarray, gradient: np.ndarray, rate: float
    ) -> None:
        accumulator += gradient**2
        params += rate * gradient / np.sqrt(accumulator)

    rng = np.random.default_rng(seed)
    weight_accumulators = np.ones_like(weights)
    transition_accumulator = np.ones_like(transitions)
    for _ in range(_TRAINING_STEPS):
        lengths = rng.geometric(1 / _MEAN_RUN_LENGTH, _RUNS_PER_STEP)
        positions = concat_ranges(
            rng.integers(len(codes), size=_RUNS_PER_STEP), lengths
        ) % len(codes)
        unique_codes, batch_codes = np.unique(codes[positions], return_inverse=True)
        batch_vocab = vocab.take(unique_codes)
        posterior = ChainPosterior(
            _score_words(batch_vocab, model)[:, batch_codes],
            lengths_to_offsets(lengths)[::_RUNS_PER_SEQUENCE],
            transitions,
        )
        errors = (
            labels[positions] == np.arange(n_languages)[:, None]
        ) - posterior.marginals()
        word_ids, features = map(np.concatenate, zip(*_features(batch_vocab, model)))
        for lang_weights, accumulator, error in zip(
            weights, weight_accumulators, errors
        ):
            gradient = np.bincount(
                features, np.bincount(batch_codes, error)[word_ids], len(lang_weights)
            )
            apply_adagrad_step(
                lang_weights, accumulator, gradient.astype(np.float32), _LEARNING_RATE
            )
        apply_adagrad_step(
            transitions,
            transition_accumulator,
            posterior.transition_gradient(labels[positions]),
            4 * _LEARNING_RATE,
        )
    return model


def fit_languages(
    labelled: DataFrame,
    max_rows: int = 4000,
    passage_chars: int = 1000,
    max_languages: int = 200,
    seed: int = 0,
) -> LanguageModel:
    """Fit a model on a bounded, stratified sample of rows (`doc_id`, `text`, `lang`).

    The sample has at most `max_rows` rows, split equally across languages and selected by a hash of id and text. Each
    row contributes one passage of up to `passage_chars` characters from anywhere in its text. Rows without a label or
    a letter are ignored; if no rows remain, the model has no languages.
    """
    valid_df = labelled.filter(
        F.col("lang").isNotNull() & (F.col("lang") != UNDETERMINED)
    )
    row_counts = dict(
        valid_df.groupBy("lang").count().limit(max_languages + 1).collect()
    )
    if len(row_counts) > max_languages:
        raise ValueError(f"The rows have more than {max_languages} languages.")
    rows_per_language = max(1, max_rows // max(len(row_counts), 1))

    # Sample only a few times each language's quota, so the ranking below stays small at any corpus size.
    count_map = F.create_map(
        *(F.lit(value) for pair in row_counts.items() for value in pair)
    ).cast("map<string, long>")
    is_sampled = (
        F.pmod("lot", count_map[F.col("lang")])
        < _OVERSAMPLING_FACTOR * rows_per_language
    )
    start = (
        F.pmod(
            F.xxhash64("lot"),
            F.greatest(F.length("text") - passage_chars + 1, F.lit(1)),
        ).cast("int")
        + 1
    )
    passages = (
        valid_df.select(
            "lang", "text", F.xxhash64("doc_id", "text", F.lit(seed)).alias("lot")
        )
        .filter(is_sampled)
        .select(
            "lang",
            "lot",
            F.substring(sanitize_utf8("text"), start, F.lit(passage_chars)).alias(
                "passage"
            ),
        )
        .filter(F.col("passage").rlike(r"\p{L}"))
        .groupBy("lang", "passage")
        .agg(F.min("lot").alias("lot"))
    )
    sample = top_per_group(passages, ["lang"], ["lot"], rows_per_language).toArrow()
    return _fit(sample.sort_by([("lang", "ascending"), ("lot", "ascending")]), seed)


def _predict_languages(texts: pa.Array, model: LanguageModel) -> pa.Array:
    vocab, codes, offsets = _tokenize(texts)
    marginals = ChainPosterior(
        _score_words(vocab, model).take(codes, axis=1), offsets, model.transitions
    ).marginals()
    text_ids = offsets_to_segment_ids(offsets)
    word_counts = np.diff(offsets)
    lang_fractions = np.array(
        [np.bincount(text_ids, row, len(texts)) for row in marginals]
    ) / np.maximum(word_counts, 1)
    lang_names = pa.array([*model.languages, UNDETERMINED])

    labels = marginals.argmax(axis=0)
    boundaries = run_offsets(text_ids * len(lang_names) + labels)
    text_starts = offsets[text_ids[boundaries[:-1]]]
    runs = struct_array(
        lang=lang_names.take(labels[boundaries[:-1]]),
        start=boundaries[:-1] - text_starts,
        end=boundaries[1:] - text_starts,
    )
    return struct_array(
        lang=lang_names.take(
            np.where(
                word_counts > 0, lang_fractions.argmax(axis=0), len(model.languages)
            )
        ),
        score=np.minimum(lang_fractions.max(axis=0), 1.0),
        runs=list_array(runs, np.searchsorted(boundaries[:-1], offsets)),
    )


def identify_language(
    spark: SparkSession, text: Column | str, model: LanguageModel
) -> Column:
    """Label every word of each full text, and return a struct of `lang`, `score` and `runs`.

    `lang` is the language with the largest expected fraction of the words, with ties broken alphabetically, and `score`
    is that fraction. `runs` lists the spans (`lang`, `start`, `end`) of consecutive words with the same most likely
    label, which shows where a text switches language. The result is `und`, with score 0 and no runs, if the text is
    null or has no letters, or if the model has no languages. The broadcast model takes about 1 MB per language.
    """
    if not model.languages:
        return F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.array()).cast(
            _PREDICTION_SCHEMA
        )
    broadcast_model = spark.sparkContext.broadcast(tuple(model))
    slice_bytes = _SCORING_SLICE_BUDGET // len(model.languages)

    def predict_batch(texts: pa.Array) -> pa.Array:
        local_model = LanguageModel(*broadcast_model.value)
        return pa.concat_arrays(
            [
                _predict_languages(texts[rows], local_model)
                for rows in slice_texts(texts, slice_bytes)
            ]
        )

    return map_text_batches(predict_batch, _PREDICTION_SCHEMA, text)


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: list[str] | None = None,
) -> DataFrame:
    """Keep the rows, unchanged, whose `text` is predicted as one of `languages` (default: any) with score >= `min_score`."""
    prediction = identify_language(documents.sparkSession, "text", model)
    allowed_languages = model.languages if languages is None else languages
    return documents.filter(
        prediction["lang"].isin(allowed_languages) & (prediction["score"] >= min_score)
    )
