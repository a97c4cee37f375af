import json
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallywing.llm import queries
from tallywing.llm.grammar import compress
from tallywing.llm.token_files import read_token_files, write_token_files
from tallywing.llm.tokens import ID_TYPE, text_encoder, vocabulary_path

WHITE_SPACE = " \n\t\r\x1c \u0085   　"
FRAGMENTS = [*WHITE_SPACE, *"aZ9'.,-=<|>é×İΣ語😀̸́", "'s", "'ll", "  ", "<|endoftext|>"]


def unpack_token_ids(ids):
    return np.frombuffer(ids, ID_TYPE).tolist()


def test_prefix_space_tokenizer_encodes_text_without_splitting(spark, tmp_path):
    config = json.loads(Path(vocabulary_path(queries.EXPORT_VOCABULARY)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (path := tmp_path / "prefixed.json").write_text(json.dumps(config))
    (ids,) = text_encoder(spark, str(path), None)(pa.array(["One, two."])).to_pylist()
    assert (
        unpack_token_ids(ids)
        == Tokenizer.from_file(str(path))
        .encode("One, two.", add_special_tokens=False)
        .ids
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from([0, 1, 2, 2**32 - 1]), max_size=200))
def test_grammar_compression_round_trips(tokens):
    grammar, symbols = compress(np.array(tokens, ID_TYPE), min_uses=2)
    assert grammar.expand(symbols).tolist() == tokens
    assert grammar.lengths()[symbols].sum() == len(tokens)


@pytest.mark.parametrize("period", [1, 2, 50])
def test_nested_rules_compress_periodic_input(period):
    grammar, symbols = compress(np.arange(20_000, dtype=ID_TYPE) % period)
    assert len(symbols) + 2 * len(grammar.rules) < 400


def test_large_vocabulary_uses_32_bit_symbols():
    tokens = np.tile(np.arange(70_000, dtype=ID_TYPE), 7)
    grammar, symbols = compress(tokens)
    assert symbols.itemsize == 4 and np.array_equal(grammar.expand(symbols), tokens)
    assert len(symbols) < len(tokens) / 100
