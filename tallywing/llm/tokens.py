"""Tokenize text with the `tokenizers` library, packing the ids as little-endian unsigned 32-bit integers."""

import os
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tallywing.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    match_bytes,
    to_byte_buffer,
    map_text_batches,
    slice_texts,
)

ID_TYPE = np.dtype("<u4")
END_ID = 2

_CACHE_BYTES = 48 << 20
_CALL_BYTES = 2 << 10
_JOINED_WORDS = 128
_PROBE_TEXT = "It's one  (1), two.\n\nThree-four:\tfive_6 é.g. 'll!? \r\n end "


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _word_breaks(data: np.ndarray) -> np.ndarray:
    """Return a word boundary mask: whitespace after non-whitespace, or punctuation after a letter or digit."""
    breaks = np.zeros(len(data) + 1, bool)
    breaks[1:-1] = ((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) & (
        data[:-1] > ord(" ")
    )
    # Every non-ASCII whitespace character starts with one of these UTF-8 lead bytes.
    breaks[2:-1] &= data[:-2] != 0xC2
    breaks[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    breaks[1:-1] |= match_bytes(data[1:], r"[!-/:-@\[-`{-~]") & match_bytes(
        data[:-1], r"[A-Za-z0-9]"
    )
    return breaks


def _word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    is_start = _word_breaks(data)
    is_start[offsets] = True
    return np.flatnonzero(is_start)


def _token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return each token's byte length, indexed by id, or None unless the tokenizer is byte-level and lossless."""
    if tokenizer.normalizer is not None or not isinstance(
        tokenizer.pre_tokenizer, ByteLevel
    ):
        return None
    vocabulary = tokenizer.get_vocab()
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    preserves_length = lengths[
        tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
    ].sum() == len(_PROBE_TEXT.encode())
    return (
        lengths
        if preserves_length and vocabulary.keys() >= set(ByteLevel.alphabet())
        else None
    )


class _Encoder:
    """Tokenizer wrapper that caches token ids per distinct word, since nearly all words in a corpus repeat.

    Falls back to encoding full texts if tokens can span words or the tokenizer treats the start of a text specially.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word, self._widths = self._keeps_words_apart(), _token_byte_lengths(
            self._tokenizer
        )
        self._words = self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        data, offsets = to_byte_buffer(texts)
        if not self._by_word:
            return self._encode_each(binary_array(data, offsets))
        word_offsets = _word_starts(data, offsets)
        words = binary_array(data, word_offsets).dictionary_encode()
        ids, id_offsets = to_byte_buffer(
            self._recall(words.dictionary).take(words.indices)
        )
        return binary_array(ids, id_offsets[np.searchsorted(word_offsets, offsets)])

    def _keeps_words_apart(self) -> bool:
        tokenizer = self._tokenizer
        if tokenizer.pre_tokenizer is None or not all(
            t.special for t in tokenizer.get_added_tokens_decoder().values()
        ):
            return False

        def pre_tokenize(text: str) -> list[str]:
            normalized = (
                tokenizer.normalizer.normalize_str(text)
                if tokenizer.normalizer is not None
                else text
            )
            return [
                pre_token
                for pre_token, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
            ]

        data, offsets = to_byte_buffer(pa.array([_PROBE_TEXT]))
        words = binary_array(data, _word_starts(data, offsets)).to_pylist()
        return pre_tokenize(_PROBE_TEXT) == [
            pre_token for word in words for pre_token in pre_tokenize(word.decode())
        ]

    def _recall(self, words: pa.Array) -> pa.Array:
        # Frequent words tend to be cached first, so evict the newest entries.
        while self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            num_retained = len(self._words) * 7 // 8
            self._words, self._ids = (
                self._words[:num_retained],
                self._ids[:num_retained],
            )
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        cache_misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(cache_misses)
        )
        self._words = pa.concat_arrays([self._words, cache_misses])
        self._ids = pa.concat_arrays([self._ids, self._encode_words(cache_misses)])
        return self._ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, concatenating them to amortize per-text overhead where the ids can be split back by word."""
        if self._widths is None:
            return self._encode_each(words)
        data, offsets = to_byte_buffer(words)
        split_mask = ~_word_breaks(data)[offsets]
        split_mask[::_JOINED_WORDS] = True
        ids = to_byte_buffer(
            self._encode_each(binary_array(data, offsets[split_mask]))
        )[0].view(ID_TYPE)
        return binary_array(
            ids, np.searchsorted(lengths_to_offsets(self._widths[ids]), offsets)
        )

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.large_string())
        ids = array("I")
        lengths = []
        for row_slice in slice_texts(texts, _CALL_BYTES):
            for encoding in self._tokenizer.encode_batch_fast(
                texts[row_slice].to_pylist(), add_special_tokens=False
            ):
                ids.fromlist(encoding.ids)
                lengths.append(len(encoding))
        return binary_array(
            np.array(ids, ID_TYPE), lengths_to_offsets(np.array(lengths, np.int64))
        )


def text_encoder(
    spark: SparkSession, tokenizer_path: str, end_id: int | None
) -> Callable[[pa.Array], pa.Array]:
    """Return an executor-side function that encodes texts as packed ids, appending `end_id` to each unless it is None.

    No special tokens are added, and special token strings in the input are encoded as ordinary text. The vocabulary
    file is broadcast, so executors don't need a local copy.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        broadcast_state = spark.sparkContext.broadcast({"definition": file.read()})
    suffix = b"" if end_id is None else np.array(end_id, ID_TYPE).tobytes()

    def encode(texts: pa.Array) -> pa.Array:
        # Workers reuse broadcast values across tasks, so storing the encoder here preserves its word cache.
        state = broadcast_state.value
        if "encoder" not in state:
            state["encoder"] = _Encoder(state["definition"])
        ids = state["encoder"].encode(texts)
        return pc.binary_join_element_wise(
            ids, pa.scalar(suffix, ids.type), pa.scalar(b"", ids.type)
        )

    return encode


def token_ids(
    spark: SparkSession,
    text: Column | str,
    tokenizer_path: str,
    end_id: int | None = END_ID,
) -> Column:
    """Return each text's packed token ids, without truncation; see `text_encoder`. Null text is treated as empty."""
    return map_text_batches(text_encoder(spark, tokenizer_path, end_id), "binary", text)


def token_count(ids: Column | str) -> Column:
    """Return the number of token ids in each packed value."""
    return (F.octet_length(ids) / ID_TYPE.itemsize).cast("long")
