"""Vector bin packing of training examples into sequences.

A sequence has three capacity limits: tokens, segments, and loss tokens. Chunks are assigned using the
dot-product heuristic of Panigrahy, Talwar, Uyeda and Wieder, "Heuristics for vector bin packing", 2011.

An *example* has `example_id`, packed `ids` and `loss_spans`, the disjoint token ranges (`start`, `end`) that
contribute to the training loss.
"""

from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywing.llm.frames import unique_column_name, with_exclusive_prefix_sum
from tallywing.llm.tokens import END_ID, ID_TYPE, token_count, token_ids
from tallywing.operators.joins import null_safe_join
from tallywing.sources.scratch import materialize
from tallywing.sources.tasks import pickle_by_value


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for one packed sequence."""

    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError(f"Every limit must be positive: {self}")


def _span(start: Column, end: Column) -> Column:
    return F.struct(start.cast("long").alias("start"), end.cast("long").alias("end"))


def _map_span_offsets(spans: Column, offset_fn: Callable[[Column], Column]) -> Column:
    return F.transform(
        spans, lambda span: _span(offset_fn(span["start"]), offset_fn(span["end"]))
    )


def _total_span_length(spans_col: str) -> Column:
    return F.aggregate(
        spans_col,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def _concat_token_ids(ids_col: str) -> Column:
    return F.aggregate(ids_col, F.lit(b""), lambda acc, ids: F.concat(acc, ids))


def build_document_examples(
    documents: DataFrame, tokenizer_path: str, eos_id: int = END_ID
) -> DataFrame:
    """Tokenize documents (`doc_id`, `text`) into examples with loss on every token. Null text yields only EOS."""
    ids = token_ids(documents.sparkSession, "text", tokenizer_path, eos_id)
    examples = documents.select(F.col("doc_id").alias("example_id"), ids.alias("ids"))
    return examples.withColumn(
        "loss_spans", F.array(_span(F.lit(0), token_count("ids")))
    )


def build_instruction_examples(
    pairs: DataFrame, tokenizer_path: str, eos_id: int = END_ID
) -> DataFrame:
    """Tokenize (`example_id`, `prompt`, `response`) rows into examples with loss only on the response and EOS token."""
    encoded = pairs.select(
        "example_id",
        token_ids(pairs.sparkSession, "prompt", tokenizer_path, None).alias("prompt"),
        token_ids(pairs.sparkSession, "response", tokenizer_path, eos_id).alias(
            "response"
        ),
    )
    spans = F.array(
        _span(token_count("prompt"), token_count("prompt") + token_count("response"))
    )
    return encoded.select(
        "example_id",
        F.concat("prompt", "response").alias("ids"),
        spans.alias("loss_spans"),
    )


def build_conversation_examples(
    turns: DataFrame,
    tokenizer_path: str,
    loss_roles: Sequence[str] = ("assistant",),
    part_tokens: int = 16_384,
    eos_id: int = END_ID,
) -> DataFrame:
    """Tokenize chats (`conv_id`, `turn`, `role`, `text`) into examples with loss only on turns from `loss_roles`.

    Each turn ends with the EOS token, and `example_id` is a struct of `conv_id` and `part`. Turns that start in the
    same window of `part_tokens` tokens form a part, so no task has to hold an arbitrarily long conversation.

    Null text yields only EOS, null roles are excluded from the loss, and null `conv_id`s form one conversation. Null
    turn numbers sort first, ties are broken by a hash of role and text, and duplicate rows are preserved.
    """
    encoded = turns.select(
        "conv_id",
        "turn",
        F.xxhash64("role", "text").alias("digest"),
        F.monotonically_increasing_id().alias("row"),
        F.col("role").isin(list(loss_roles)).alias("bears_loss"),
        token_ids(turns.sparkSession, "text", tokenizer_path, eos_id).alias("ids"),
    )
    sort_keys = ["conv_id", "turn", "digest", "row"]
    turns_with_offsets = with_exclusive_prefix_sum(
        materialize(encoded, "turns"), sort_keys, token_count("ids"), "place"
    )
    conversation_starts = turns_with_offsets.groupBy("conv_id").agg(
        F.min("place").alias("opening")
    )

    def turn_to_span(turn: Column) -> Column:
        start = turn["place"] - F.col("first")
        return _span(start, start + token_count(turn["ids"]))

    return (
        null_safe_join(turns_with_offsets, conversation_starts, ["conv_id"])
        .groupBy(
            "conv_id",
            F.floor((F.col("place") - F.col("opening")) / part_tokens).alias("part"),
        )
        .agg(
            F.min("place").alias("first"),
            F.sort_array(F.collect_list(F.struct("place", "bears_loss", "ids"))).alias(
                "turns"
            ),
        )
        .select(
            F.struct("conv_id", "part").alias("example_id"),
            _concat_token_ids("turns.ids").alias("ids"),
            F.transform(
                F.filter("turns", lambda turn: turn["bears_loss"]), turn_to_span
            ).alias("loss_spans"),
        )
    )


def split_oversized_examples(
    examples: DataFrame, limits: SequenceLimits = SequenceLimits()
) -> DataFrame:
    """Split examples that exceed `limits` into chunks. An example that fits becomes a single chunk.

    A chunk has `example_id`, `start`, `length`, `loss_tokens`, and its own `ids` and `loss_spans`. Examples with
    null or empty ids are dropped, and null spans are treated as empty.
    """
    spans = F.coalesce(
        "loss_spans", F.array().cast("array<struct<start: long, end: long>>")
    )
    chunk_size = F.when(
        _total_span_length("loss_spans") <= limits.loss_tokens, limits.tokens
    ).otherwise(min(limits.tokens, limits.loss_tokens))
    start, length = F.col("start"), F.col("length")
    chunk_spans = _map_span_offsets(
        F.col("loss_spans"),
        lambda offset: F.least(F.greatest(offset - start, F.lit(0)), length),
    )
    chunk_token_ids = F.substring(
        "ids",
        (start * ID_TYPE.itemsize + 1).cast("int"),
        (length * ID_TYPE.itemsize).cast("int"),
    )
    total_tokens = F.coalesce(token_count("ids"), F.lit(0))
    return (
        examples.select(
            "example_id",
            "ids",
            spans.alias("loss_spans"),
            total_tokens.alias("example_tokens"),
        )
        .withColumn("step", chunk_size.cast("long"))
        .withColumn(
            "start", F.explode(_chunk_offsets(F.col("example_tokens"), F.col("step")))
        )
        .withColumn("length", F.least("step", F.col("example_tokens") - start))
        .withColumns(
            {
                "ids": chunk_token_ids,
                "loss_spans": F.filter(
                    chunk_spans, lambda span: span["end"] > span["start"]
                ),
            }
        )
        .withColumn("loss_tokens", _total_span_length("loss_spans"))
        .select(
            "example_id",
            "example_tokens",
            "start",
            "length",
            "loss_tokens",
            "ids",
            "loss_spans",
        )
    )


def _chunk_offsets(total_tokens: Column, chunk_size: Column) -> Column:
    return F.when(
        total_tokens > 0,
        F.sequence(F.lit(0).cast("long"), total_tokens - 1, chunk_size),
    )


def _pack_bins(
    demands: np.ndarray, capacity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin and its offset along that bin's first dimension.

    Bins are filled one at a time. Among the items that fit, the one whose demand has the largest dot product with the
    remaining capacity is added, until none fits. Dimensions are weighted by mean demand, so the scarcest dominates.
    """
    normalized = demands / capacity[:, None]
    weighted = normalized * (normalized.mean(axis=1) / capacity)[:, None]
    bins, offsets = np.zeros((2, demands.shape[1]), np.int64)
    unassigned = np.ones(demands.shape[1], bool)
    bin_id = 0
    while unassigned.any():
        remaining = capacity.copy()
        candidates = np.flatnonzero(unassigned)
        while len(candidates):
            best = candidates[np.argmax(remaining @ weighted.take(candidates, axis=1))]
            bins[best], offsets[best], unassigned[best] = (
                bin_id,
                capacity[0] - remaining[0],
                False,
            )
            remaining -= demands[:, best]
            candidates = candidates[
                unassigned[candidates]
                & (demands.take(candidates, axis=1) <= remaining[:, None]).all(axis=0)
            ]
        bin_id += 1
    return bins, offsets


def assign_to_sequences(
    chunks: DataFrame, limits: SequenceLimits = SequenceLimits(), pool_size: int = 2048
) -> DataFrame:
    """Assign each chunk from `split_oversized_examples` a `sequence_id` and an `offset`, packed contiguously from 0.

    Chunks are sorted by a hash of their id and start to mix the examples, then split into pools of `pool_size` that
    are packed independently. Only chunk sizes are shuffled to the pools; all other columns are joined back.
    Chunks with null or duplicate ids are assigned like any other. Sequence ids are unique but not consecutive.
    """
    join_key = unique_column_name(chunks, "piece")
    capacity = np.array(astuple(limits))
    keyed = chunks.drop("sequence_id", "offset").withColumn(
        join_key, F.monotonically_increasing_id()
    )
    materialized = materialize(keyed, "pieces")
    sizes = materialized.select(
        F.xxhash64("example_id", "start").alias("lot"),
        "length",
        "loss_tokens",
        join_key,
    )
    ranked = with_exclusive_prefix_sum(sizes, sizes.columns, F.lit(1), "rank")

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("rank")
        demands = np.array(
            [
                pool["length"].to_numpy(),
                np.ones(len(pool), np.int64),
                pool["loss_tokens"].to_numpy(),
            ]
        )
        if (demands > capacity[:, None]).any():
            raise ValueError(
                "A piece is larger than a sequence: cut and place under the same limits."
            )
        bins, offsets = _pack_bins(demands, capacity)
        return pa.table(
            {
                join_key: pool[join_key],
                "sequence_id": pool["rank"][0].as_py() + bins,
                "offset": offsets,
            }
        )

    pools = ranked.withColumn("pool", F.floor(F.col("rank") / pool_size)).groupBy(
        "pool"
    )
    assignments = pools.applyInArrow(
        pickle_by_value(pack_pool), f"{join_key} long, sequence_id long, offset long"
    )
    return materialized.join(assignments, join_key).drop(join_key)


def pack_sequences(
    examples: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    pool_size: int = 2048,
) -> DataFrame:
    """Pack examples and return the unpadded sequences: `sequence_id`, `ids`, `loss_spans` and `segments`.

    `segments` records each chunk's offset and source example range, for building position ids and attention masks.
    """
    assigned = assign_to_sequences(
        split_oversized_examples(examples, limits), limits, pool_size
    )
    chunk = F.struct(
        F.struct("offset", "length", "example_id", "start").alias("segment"),
        _map_span_offsets(
            F.col("loss_spans"), lambda span_offset: span_offset + F.col("offset")
        ).alias("loss_spans"),
        "ids",
    )
    return (
        assigned.groupBy("sequence_id")
        .agg(F.sort_array(F.collect_list(chunk)).alias("pieces"))
        .select(
            "sequence_id",
            _concat_token_ids("pieces.ids").alias("ids"),
            F.flatten("pieces.loss_spans").alias("loss_spans"),
            F.col("pieces.segment").alias("segments"),
        )
    )
