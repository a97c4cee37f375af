"""Re-Pair compression of token sequences (Larsson and Moffat, "Off-line dictionary-based compression", 2000).

Re-Pair repeatedly replaces the most frequent adjacent pair with a new symbol. This variant replaces many frequent
pairs per pass, resolving overlaps in favour of the more frequent pair, so a shard needs only a few passes.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallywing.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    to_byte_buffer,
    extend_hashes,
)

_MIN_RULE_BUDGET = 1 << 12
_MIN_GAIN = 0.02


class Grammar(NamedTuple):
    """Maps a terminal s to the token `terminals[s]` and a nonterminal s to the pair `rules[s - len(terminals)]`."""

    terminals: np.ndarray
    rules: np.ndarray
    rule_lengths: np.ndarray

    def lengths(self) -> np.ndarray:
        """Return the number of tokens that each symbol expands to."""
        return np.concatenate(
            [np.ones(len(self.terminals), np.uint32), self.rule_lengths]
        )

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """Decode a sequence of symbols into tokens, expanding each distinct symbol only once."""
        distinct, codes = _factorize(symbols)
        lengths = self.lengths()
        offsets = lengths_to_offsets(lengths[distinct])
        tokens = np.empty(offsets[-1], self.terminals.dtype)
        pending, positions = distinct, offsets[:-1]
        while len(pending):
            is_terminal = pending < len(self.terminals)
            tokens[positions[is_terminal]] = self.terminals[pending[is_terminal]]
            left, right = self.rules[pending[~is_terminal] - len(self.terminals)].T
            pending = np.concatenate([left, right])
            positions = np.concatenate(
                [positions[~is_terminal], positions[~is_terminal] + lengths[left]]
            )
        return to_byte_buffer(binary_array(tokens, offsets).take(codes))[0].view(
            tokens.dtype
        )


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode `values`, returning the distinct values and each input's index into them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def _select_non_overlapping_pairs(ranks: np.ndarray, sentinel_rank: int) -> np.ndarray:
    """Return the positions of non-overlapping pairs, preferring lower ranks and skipping `sentinel_rank`."""
    # All ranks tie in a run of one repeated symbol, so break ties by taking every other position.
    outranks_next = np.zeros(len(ranks) + 1, bool)
    outranks_next[1:-1] = ranks[:-1] < ranks[1:]
    outranks_next[1:-1:2] |= ranks[:-1:2] == ranks[1::2]
    outranks_left = ~outranks_next[:-1]
    outranks_right = outranks_next[1:]
    available, selected = np.zeros((2, len(ranks) + 2), bool)
    available[1:-1] = ranks < sentinel_rank
    for _ in range(3):
        selected[1:-1] |= (
            available[1:-1]
            & (outranks_left | ~available[:-2])
            & (outranks_right | ~available[2:])
        )
        available[1:-1] &= ~(selected[:-2] | selected[1:-1] | selected[2:])
    return np.flatnonzero(selected[1:-1])


def _replace_frequent_pairs(
    symbols: np.ndarray, next_symbol: int, max_rules: int, min_uses: int
) -> tuple[np.ndarray, np.ndarray]:
    """Replace the most frequent pairs with new symbols and return the compressed sequence and the new rules."""
    bits = 8 * symbols.itemsize
    pair_dtype = np.dtype(f"u{2 * symbols.itemsize}")
    adjacent_pairs = symbols[:-1].astype(pair_dtype) << bits | symbols[1:]
    pairs, counts = np.unique(adjacent_pairs, return_counts=True)
    pairs = pairs[counts >= min_uses]
    counts = counts[counts >= min_uses]
    # Pairs in a repeated passage have equal counts. Breaking ties by hash lets many of them outrank both neighbours.
    tiebreakers = extend_hashes(pairs.astype(np.uint64), np.uint64(0))
    pairs = pairs[np.lexsort((tiebreakers, -counts))[:max_rules]]

    ranks = (
        pc.index_in(adjacent_pairs, pa.array(pairs)).fill_null(len(pairs)).to_numpy()
    )
    positions = _select_non_overlapping_pairs(ranks, len(pairs))
    ranks = ranks[positions]
    meets_min_uses = np.bincount(ranks, minlength=len(pairs)) >= min_uses
    replace_mask = meets_min_uses[ranks]
    positions = positions[replace_mask]
    ranks = ranks[replace_mask]

    replaced = symbols.copy()
    keep_mask = np.ones(len(symbols), bool)
    replaced[positions] = (next_symbol + np.cumsum(meets_min_uses) - 1).astype(
        symbols.dtype
    )[ranks]
    keep_mask[positions + 1] = False
    rules = np.column_stack([pairs >> bits, pairs]).astype(symbols.dtype)
    return pa.array(replaced).filter(keep_mask).to_numpy(), rules[meets_min_uses]


def compress(tokens: np.ndarray, min_uses: int = 6) -> tuple[Grammar, np.ndarray]:
    """Return a grammar and the symbols that expand to `tokens`.

    A rule costs as much storage as four symbols, so it must replace at least `min_uses` pairs. Symbols are 16-bit
    unless the distinct tokens alone nearly fill that range. Stops once a pass saves less than a `_MIN_GAIN` fraction.
    """
    terminals, codes = _factorize(tokens)
    symbols = codes.astype(
        "<u2" if len(terminals) + _MIN_RULE_BUDGET <= 1 << 16 else "<u4"
    )
    rules = np.empty((0, 2), symbols.dtype)
    lengths = np.ones(len(terminals), np.uint32)
    while len(symbols) > 1:
        # Reserve half of the unused symbol ids so later passes can pair the symbols created in this one.
        rule_budget = (np.iinfo(symbols.dtype).max - len(lengths)) // 2
        prev_length = len(symbols)
        symbols, new_rules = _replace_frequent_pairs(
            symbols, len(lengths), rule_budget, min_uses
        )
        rules = np.concatenate([rules, new_rules])
        lengths = np.concatenate(
            [lengths, lengths[new_rules].sum(axis=1, dtype=np.uint32)]
        )
        if len(symbols) > (1 - _MIN_GAIN) * prev_length:
            break
    return Grammar(terminals, rules, lengths[len(terminals) :]), symbols
