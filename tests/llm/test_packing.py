import zlib

import numpy as np
import pytest

from tallywing.llm import queries
from tallywing.llm.packing import (
    SequenceLimits,
    build_conversation_examples,
    pack_sequences,
)
from tallywing.llm.tokens import ID_TYPE, vocabulary_path
from tests.helpers import create_df

EXAMPLES_SCHEMA = "example_id bigint, ids binary, loss_spans array<struct<start: bigint, end: bigint>>"


def make_example(example_id, num_tokens, num_loss_tokens):
    return (
        example_id,
        np.arange(num_tokens, dtype=ID_TYPE).tobytes(),
        [(num_tokens - num_loss_tokens, num_tokens)],
    )


def build_loss_mask(sequence):
    mask = np.zeros(len(sequence.ids) // 4, bool)
    for span in sequence.loss_spans:
        mask[span.start : span.end] = True
    return mask


def test_packs_complementary_examples_together(spark):
    """Two examples of the same size exceed the token or loss-token limit, so only mixed pairs fit in ten sequences."""
    rows = [make_example(key, 60, 5) for key in range(10)] + [
        make_example(key, 40, 35) for key in range(10, 20)
    ]
    sequences = pack_sequences(
        create_df(spark, EXAMPLES_SCHEMA, rows), SequenceLimits(100, 8, 40)
    ).collect()
    assert [
        (len(sequence.ids) // 4, build_loss_mask(sequence).sum())
        for sequence in sequences
    ] == [(100, 40)] * 10


def test_keeps_null_and_duplicate_turns_and_splits_long_conversations(spark):
    # Synthetic conversation turns.
    rows = [(None, 1, "assistant", None, 0)] * 2 + [(None, None, None, "", 0)]
    rows += [(1, turn, "user", "", 0) for turn in range(9)]
    turns_df = create_df(
        spark, "conv_id bigint, turn int, role string, text string, place int", rows
    )
    vocab_path = vocabulary_path(queries.PACKING_VOCABULARY)
    eos_bytes = np.array(2, ID_TYPE).tobytes()

    examples = build_conversation_examples(
        turns_df, vocab_path, part_tokens=4
    ).collect()
    assert {tuple(key): (bytes(ids), spans) for key, ids, spans in examples} == {
        (None, 0): (eos_bytes * 3, [(1, 2), (2, 3)]),
        (1, 0): (eos_bytes * 4, []),
        (1, 1): (eos_bytes * 4, []),
        (1, 2): (eos_bytes, []),
    }
    assert pack_sequences(
        build_conversation_examples(turns_df.limit(0), vocab_path)
    ).isEmpty()


def test_packing_ties_duplicates_and_nulls_is_independent_of_partitioning(spark):
    rows = [make_example(1, 5, 5)] * 30 + [
        make_example(None, 5, 5),
        (2, None, None),
        (3, b"", []),
        (4, b"\0\0\0\0", None),
    ]
    examples_df = create_df(spark, EXAMPLES_SCHEMA, rows)
    first, second = (
        pack_sequences(examples_df.repartition(n), SequenceLimits(16), 8).collect()
        for n in (1, 5)
    )
    assert sorted(first) == sorted(second)
    assert sum(len(sequence.ids) // 4 for sequence in first) == 31 * 5 + 1


def test_limits_must_be_positive():
    with pytest.raises(ValueError, match="positive"):
        SequenceLimits(segments=0)
