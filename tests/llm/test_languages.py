from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallywing.llm import queries
from tallywing.llm.crf import ChainPosterior
from tallywing.llm.languages import fit_languages, identify_language
from tallywing.llm.tables import read_corpus_table

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
# Synthetic languages. The first two share most of their letters.
ALPHABETS = {"aa": "aeinrst", "bb": "aeinrkoü", "cc": "абвгде"}


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(3, 7))
    transitions = rng.normal(size=(4, 4))
    bounds = np.array([0, 1, 1, 7])
    marginals = np.zeros((3, 7))
    expected_counts = np.zeros((4, 4))
    for start, end in pairwise(bounds):
        paths = [[3, *labels, 3] for labels in product(range(3), repeat=end - start)]
        weights = np.exp(
            [
                scores[p[1:-1], range(start, end)].sum()
                + transitions[p[:-1], p[1:]].sum()
                for p in paths
            ]
        )
        for path, weight in zip(paths, weights / weights.sum()):
            marginals[path[1:-1], range(start, end)] += weight
            np.add.at(expected_counts, (path[:-1], path[1:]), weight)
    posterior = ChainPosterior(scores, bounds, transitions)
    observed_counts = np.zeros((4, 4))
    (
        observed_counts[0, 0],
        observed_counts[3, 0],
        observed_counts[0, 3],
        observed_counts[3, 3],
    ) = (5, 2, 2, 1)
    np.testing.assert_allclose(posterior.marginals(), marginals, atol=1e-5)
    np.testing.assert_allclose(
        posterior.transition_gradient(np.zeros(7, int)),
        observed_counts - expected_counts,
        atol=1e-4,
    )


def test_evidence_propagates_across_long_sequence():
    scores = np.zeros((2, 2000))
    transitions = np.zeros((3, 3))
    scores[0, 1000], transitions[0, 0], transitions[1, 1] = 50, 7, 7
    distance = np.abs(np.arange(2000) - 1000)
    marginals = ChainPosterior(scores, np.array([0, 2000]), transitions).marginals()
    np.testing.assert_allclose(
        marginals[0], (1 + np.tanh(3.5) ** distance) / 2, atol=1e-3
    )


def test_held_out_accuracy_on_sample_documents(spark, data_dir):
    predictions = queries.language_id(spark, data_dir).join(
        read_corpus_table(spark, data_dir, "documents"), "doc_id"
    )
    is_correct = (F.col("lang") == F.col("lang_pred")).cast("int")
    count, accuracy = (
        predictions.filter("held_out").agg(F.count("*"), F.avg(is_correct)).first()
    )
    assert count > 250 and accuracy >= 0.97
