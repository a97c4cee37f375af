"""Score documents with a Katz backoff n-gram model (Katz, "Estimation of probabilities from sparse data", 1987).

    P(w | h) = d(r) * r / total(h)      if the n-gram h w was seen r > 0 times
             = backoff(h) * P(w | h')   otherwise, where h' is h without its first word

d is the Good-Turing discount. backoff(h) redistributes exactly the discounted probability mass to unseen words, so
every distribution sums to one. For unigrams, the discounted mass is assigned to the unknown word.

The corpus is materialized once as *blocks* of dictionary-encoded words. N-grams are 64-bit hashes and are never pruned.
The count and backoff tables are sharded by hash range; each block receives only the entries for its own n-grams.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywing.llm.arrays import (
    WHITESPACE_DELIMITED_WORD,
    extend_hashes,
    retain_freed_memory,
    list_array,
    sanitize_utf8,
    split_words,
    slice_texts,
)
from tallywing.llm.frames import materialize_bucketed
from tallywing.llm.key_totals import (
    MESSAGE_SCHEMA,
    distinct_keys,
    lookup_by_key,
    pack_rows,
    build_shard_messages,
    sum_by_key,
    unpack_rows,
)
from tallywing.session import overridden
from tallywing.sources.tasks import pickle_by_value

# Counts above this threshold are considered reliable and are not discounted.
_DISCOUNT_THRESHOLD = 5
_CHUNK_SIZE = 1 << 14
# End-of-text token, also used as the history of each text's first word.
_END_TOKEN_HASH = np.uint64(xxhash.xxh3_64_intdigest(" end"))

_BLOCK_SCHEMA = "block long, size long, doc_ids array<long>, learns array<boolean>, bounds binary, words binary, codes binary"
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, unigram_score double, score double"
)

_SPARK_CONF = {
    # Every step materializes its output, so its shuffle files can be deleted afterwards.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    # Each row is megabytes in size.
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
    # Disabling the vectorized reader instead would break scans that other threads have already planned.
    "spark.sql.parquet.columnarReaderBatchSize": "1",
}


class ModelSummary(NamedTuple):
    """Model metadata stored outside the tables. `discounts[n - 1][r]` is d(r) for n-grams."""

    shard_count: int
    train_tokens: int = 0
    vocabulary_size: int = 0
    freed_tokens: float = 0.0
    discounts: tuple[list[float], ...] = ()


class KatzModel(NamedTuple):
    """A fitted model, with tables `counts-n` for each order n and `histories-n` (total, backoff) for n >= 2."""

    summary: ModelSummary
    tables: dict[str, DataFrame]

    def save(self, folder: str) -> None:
        """Write the model to a new folder."""
        tables_df = _union_tables(self.tables)
        tables_df.write.partitionBy("table").parquet(f"{folder}/tables")
        summary_df = tables_df.sparkSession.range(1, numPartitions=1).select(
            F.lit(json.dumps(self.summary))
        )
        summary_df.write.text(f"{folder}/summary")

    @staticmethod
    def load(spark: SparkSession, folder: str) -> "KatzModel":
        """Read a saved model."""
        summary = ModelSummary(
            *json.loads(spark.read.text(f"{folder}/summary").first()[0])
        )
        tables_df = spark.read.schema(
            "shard long, keys binary, values binary, table string"
        ).parquet(f"{folder}/tables")
        orders = range(1, len(summary.discounts) + 1)
        names = [
            *(f"counts-{order}" for order in orders),
            *(f"histories-{order}" for order in orders[1:]),
        ]
        return KatzModel(
            summary,
            {
                name: tables_df.filter(F.col("table") == name).drop("table")
                for name in names
            },
        )


def good_turing_discounts(counts_of_counts: dict[int, int]) -> list[float]:
    """Compute the discounts d(0), d(1), ... from the counts of counts. The last one applies to all higher counts.

    If any discount falls outside (0, 1], the discount threshold is lowered. If no threshold works, as in a tiny
    corpus, fall back to an absolute discount of 0.5 for each small count.
    """
    n = [counts_of_counts.get(count, 0) for count in range(_DISCOUNT_THRESHOLD + 2)]
    for k in range(_DISCOUNT_THRESHOLD, 1, -1):
        if all(n[1 : k + 1]) and (correction := (k + 1) * n[k + 1] / n[1]) < 1:
            discounts = [
                ((r + 1) * n[r + 1] / (r * n[r]) - correction) / (1 - correction)
                for r in range(1, k + 1)
            ]
            if all(0 < discount <= 1 for discount in discounts):
                return [1.0, *discounts, 1.0]
    return [1.0, *(1 - 0.5 / r for r in range(1, _DISCOUNT_THRESHOLD + 1)), 1.0]


class _Block:
    """A block's tokens and its lookup responses from the model tables."""

    def __init__(self, row: pa.Table, responses: pa.Table | None = None):
        retain_freed_memory()
        self.number = row["block"][0].as_py()
        self._answers = responses
        self._received = {}
        self.doc_ids = row["doc_ids"][0].values
        self.bounds = unpack_rows(row["bounds"], np.int64)
        self.learns = np.repeat(
            row["learns"][0].values.to_numpy(zero_copy_only=False), np.diff(self.bounds)
        )
        self._words = unpack_rows(row["words"], np.uint64)
        self._codes = unpack_rows(row["codes"], np.int32)

    def by_stretch(self, func: Callable[[slice], Sequence[np.ndarray]]) -> np.ndarray:
        """Apply `func` to the tokens in chunks that fit in the CPU cache, and return the combined output columns."""
        columns = None
        for start in range(0, len(self._codes), _CHUNK_SIZE):
            chunk_columns = func(chunk := slice(start, start + _CHUNK_SIZE))
            if columns is None:
                columns = np.empty(
                    (len(chunk_columns), len(self._codes)), chunk_columns[0].dtype
                )
            columns[:, chunk] = chunk_columns
        return columns

    def keys(self, table_name: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the block's sorted distinct lookup keys for a table, and each token's index into them."""
        if table_name == "counts-1":
            return self._words, self._codes
        if table_name == "histories-2":
            return self._words, np.roll(self._codes, 1)
        kind, order = table_name.split("-")
        ngrams = self._words[self._codes]
        for _ in range(1, int(order)):
            histories = np.roll(ngrams, 1)
            histories[self.bounds[:-1]] = _END_TOKEN_HASH
            (ngrams,) = self.by_stretch(
                lambda chunk: [
                    extend_hashes(histories[chunk], self._words[self._codes[chunk]])
                ]
            )
        return distinct_keys(ngrams if kind == "counts" else histories)

    def send(self, table_name: str, shard_count: int, *weights: np.ndarray) -> pa.Table:
        """Build the shard messages for a table, with the training token count and the sums of `weights` per key."""
        keys, key_indices = self.keys(table_name)
        sums = np.column_stack(
            [np.bincount(key_indices, weight) for weight in (self.learns, *weights)]
        )
        return build_shard_messages(self.number, keys, sums, shard_count)

    def values(self, table_name: str, chunk: slice) -> np.ndarray:
        """Return a table's value columns, with one entry per token in `chunk`."""
        if table_name not in self._received:
            responses = self._answers.filter(
                pc.equal(self._answers["table"], table_name)
            ).sort_by("shard")
            rows = unpack_rows(
                responses["values"], np.float64, _value_width(table_name)
            ).reshape(-1, _value_width(table_name))
            self._received[table_name] = rows, self.keys(table_name)[1]
        rows, key_indices = self._received[table_name]
        return rows.take(key_indices[chunk], axis=0).T


def _value_width(table_name: str) -> int:
    return 1 if table_name.startswith("counts") else 2


def _lookup_discounts(
    counts: np.ndarray, summary: ModelSummary, order: int
) -> np.ndarray:
    return np.take(summary.discounts[order - 1], counts.astype(np.int64), mode="clip")


def _compute_probabilities(
    block: _Block, summary: ModelSummary, order: int, chunk: slice
) -> np.ndarray:
    """Return each token's probability given the preceding `order - 1` tokens."""
    (counts,) = block.values(f"counts-{order}", chunk)
    discounted = counts * _lookup_discounts(counts, summary, order)
    if order == 1:
        total, unknown_prob = _total_and_backoff(
            np.array([[summary.train_tokens, summary.freed_tokens, 0]])
        )[0]
        return np.where(counts > 0, discounted / total, unknown_prob)
    lower_order_probs = _compute_probabilities(block, summary, order - 1, chunk)
    totals, backoffs = block.values(f"histories-{order}", chunk)
    return np.where(
        counts > 0,
        discounted / np.maximum(totals, 1),
        np.where(totals > 0, backoffs, 1) * lower_order_probs,
    )


def _build_history_messages(
    block: _Block, summary: ModelSummary, order: int
) -> pa.Table:
    """Sum per history the token count, the count freed by discounting, and the lower-order mass of its continuations.

    Each occurrence of an n-gram seen r times contributes 1/r of its term, so the term counts once across the corpus.
    """

    def compute_backoff_terms(chunk: slice) -> list[np.ndarray]:
        lower_order_probs = _compute_probabilities(block, summary, order - 1, chunk)
        is_train = block.learns[chunk]
        (counts,) = block.values(f"counts-{order}", chunk)
        return [
            is_train * (1 - _lookup_discounts(counts, summary, order)),
            is_train * lower_order_probs / np.maximum(counts, 1),
        ]

    return block.send(
        f"histories-{order}",
        summary.shard_count,
        *block.by_stretch(compute_backoff_terms),
    )


def _total_and_backoff(sums: np.ndarray) -> np.ndarray:
    """Compute each history's total count and backoff weight.

    If all its continuations are too frequent to be discounted, add one to the total to reserve mass for unseen words.
    """
    token_counts, freed_counts, seen_mass = sums.T
    pseudocount = freed_counts == 0
    totals = token_counts + pseudocount
    return np.column_stack(
        [
            totals,
            (freed_counts + pseudocount)
            / totals
            / np.maximum(1 - seen_mass, np.finfo(float).eps),
        ]
    )


def _score_block(block: _Block, summary: ModelSummary) -> pa.Table:
    def score_tokens(chunk: slice) -> list[np.ndarray]:
        (counts,) = block.values("counts-1", chunk)
        unigram_probs = (counts + 0.5) / (
            summary.train_tokens + 0.5 * (summary.vocabulary_size + 1)
        )
        katz_probs = _compute_probabilities(
            block, summary, len(summary.discounts), chunk
        )
        return [np.sign(counts), np.log10(unigram_probs), np.log10(katz_probs)]

    n_known, unigram_score, score = np.add.reduceat(
        block.by_stretch(score_tokens), block.bounds[:-1], axis=1
    )
    count_columns = {
        "n_tokens": np.diff(block.bounds),
        "n_known": n_known.astype(np.int64),
    }
    return pa.table(
        {
            "doc_id": block.doc_ids,
            **count_columns,
            "unigram_score": unigram_score,
            "score": score,
        }
    )


def _encode_block(block_id: int, documents: pa.RecordBatch) -> pa.RecordBatch:
    words, offsets = split_words(documents["text"], WHITESPACE_DELIMITED_WORD)
    encoded = words.dictionary_encode()
    hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        ),
        np.uint64,
    )
    hashes, hash_indices = distinct_keys(np.append(hashes, _END_TOKEN_HASH))
    codes = np.insert(
        hash_indices.astype(np.int32).take(encoded.indices),
        offsets[1:],
        hash_indices[-1],
    )
    return pa.record_batch(
        {
            "block": [block_id],
            "size": [len(codes)],
            "doc_ids": list_array(documents["doc_id"], [0, len(documents)]),
            "learns": list_array(documents["learns"], [0, len(documents)]),
            "bounds": pack_rows(offsets + np.arange(len(offsets))),
            "words": pack_rows(hashes),
            "codes": pack_rows(codes),
        }
    )


def _materialize_blocks(
    documents: DataFrame, is_train: Column, block_bytes: int
) -> tuple[DataFrame, int]:
    """Encode and materialize the documents as blocks. Return the blocks and the total token count."""

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[rows]
            for batch in batches
            for rows in slice_texts(batch["text"], block_bytes)
        )
        for block_id, chunk in enumerate(chunks, TaskContext.get().partitionId() << 32):
            yield _encode_block(block_id, chunk)

    texts = documents.select(
        F.col("doc_id").cast("long"),
        sanitize_utf8("text").alias("text"),
        is_train.eqNullSafe(True).alias("learns"),
    )
    blocks = materialize_bucketed(
        texts.mapInArrow(pickle_by_value(encode_partition), _BLOCK_SCHEMA),
        "blocks",
        "block",
    )
    return blocks, blocks.agg(F.sum("size")).first()[0] or 0


def _union_tables(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.union,
        (df.withColumn("table", F.lit(name)) for name, df in tables.items()),
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    return (
        pa.table(batch.slice(index, 1))
        for batch in batches
        for index in range(len(batch))
    )


def _map_blocks(
    blocks: DataFrame,
    responses: dict[str, DataFrame],
    schema: str,
    func: Callable[..., pa.Table],
    *args: object,
) -> DataFrame:
    """Call `func(block, *args)` for every block. Only the `responses` are shuffled, not the blocks."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            yield from func(_Block(row), *args).to_batches()

    def map_cogroup(row: pa.Table, block_responses: pa.Table) -> pa.Table:
        return func(_Block(row, block_responses), *args)

    if not responses:
        return blocks.mapInArrow(pickle_by_value(map_partition), schema)
    return (
        blocks.groupBy("block")
        .cogroup(_union_tables(responses).groupBy("block"))
        .applyInArrow(pickle_by_value(map_cogroup), schema)
    )


def _counts_of_counts(counts: DataFrame) -> tuple[dict[int, int], int]:
    """Return a histogram of a table's n-gram counts, with all large counts in one bin, and the sum of the counts."""

    def compute_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in _iter_rows(batches):
            values = unpack_rows(shard["values"], np.float64)
            bins = np.minimum(values, _DISCOUNT_THRESHOLD + 2).astype(np.int64)
            ngram_counts = np.bincount(bins)
            token_counts = np.bincount(bins, values).astype(np.int64)
            yield pa.record_batch(
                {
                    "count": np.arange(len(ngram_counts)),
                    "grams": ngram_counts,
                    "tokens": token_counts,
                }
            )

    histograms = counts.select("values").mapInArrow(
        pickle_by_value(compute_histograms), "count long, grams long, tokens long"
    )
    rows = histograms.groupBy("count").sum("grams", "tokens").collect()
    return {count: ngram_count for count, ngram_count, _ in rows}, sum(
        token_count for _, _, token_count in rows
    )


def fit_and_score(
    documents: DataFrame,
    train_filter: Column | None = None,
    order: int = 2,
    block_bytes: int = 8 << 20,
    shard_tokens: int = 1 << 20,
) -> tuple[KatzModel, DataFrame]:
    """Fit a model on the rows (`doc_id`, `text`) where `train_filter` is true (default: all), and score every row.

    Returns the model and the same scores as `score_documents`, at little more than the cost of fitting.
    A task holds one block of about `block_bytes` of text, or one shard with the n-grams of about `shard_tokens` tokens.
    If there are no training rows, every token is the unknown word and has probability 1.
    """
    if order < 1:
        raise ValueError("The order must be at least 1.")
    with overridden(documents.sparkSession, _SPARK_CONF):
        blocks, total_tokens = _materialize_blocks(
            documents,
            F.lit(True) if train_filter is None else train_filter,
            block_bytes,
        )
        summary, tables, responses = (
            ModelSummary(shard_count=total_tokens // shard_tokens + 1),
            {},
            {},
        )
        for n in range(1, order + 1):
            name = f"counts-{n}"
            messages = _map_blocks(
                blocks, {}, MESSAGE_SCHEMA, _Block.send, name, summary.shard_count
            )
            tables[name], responses[name] = sum_by_key(messages, 1, name)
            counts_of_counts, train_tokens = _counts_of_counts(tables[name])
            discounts = good_turing_discounts(counts_of_counts)
            summary = summary._replace(discounts=(*summary.discounts, discounts))
            if n == 1:
                freed_tokens = sum(
                    (1 - discount) * r * counts_of_counts.get(r, 0)
                    for r, discount in enumerate(discounts)
                )
                vocab_size = sum(counts_of_counts.values())
                summary = summary._replace(
                    train_tokens=train_tokens,
                    vocabulary_size=vocab_size,
                    freed_tokens=freed_tokens,
                )
            else:
                name = f"histories-{n}"
                messages = _map_blocks(
                    blocks,
                    responses,
                    MESSAGE_SCHEMA,
                    _build_history_messages,
                    summary,
                    n,
                )
                tables[name], responses[name] = sum_by_key(
                    messages, 3, name, _total_and_backoff
                )
    return KatzModel(summary, tables), _map_blocks(
        blocks, responses, _SCORE_SCHEMA, _score_block, summary
    )


def score_documents(
    model: KatzModel, documents: DataFrame, block_bytes: int = 8 << 20
) -> DataFrame:
    """Score each row's full `text`, tokenized on ASCII whitespace with A-Z lowercased and an end token appended.

    Returns for each row `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `score` (the log10 probability of
    the text) and `unigram_score`, a unigram baseline with add-0.5 smoothing. A null text has only the end token.
    Rows with null or duplicate ids are scored like any other, and other columns are ignored.
    """
    with overridden(documents.sparkSession, _SPARK_CONF):
        blocks, _ = _materialize_blocks(documents, F.lit(False), block_bytes)
        responses = {}
        for name, table in model.tables.items():
            messages = _map_blocks(
                blocks, {}, MESSAGE_SCHEMA, _Block.send, name, model.summary.shard_count
            )
            responses[name] = lookup_by_key(messages, table, _value_width(name), name)
    return _map_blocks(blocks, responses, _SCORE_SCHEMA, _score_block, model.summary)
