"""Re-Pair compression of one shard's token ids (Larsson and Moffat, 2000), replacing many pairs per pass."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from reelwright.llm.words import sizes_to_offsets, take_runs

# Storing a rule costs as much as four symbols, so it only saves space from its fifth use.
_MIN_PAIR_COUNT = 5
_MAX_PAIRS_PER_PASS = 2048
_MIN_GAIN = 0.02
_TABLE_BITS = 17
# Small enough for a lookup's temporary arrays to fit in the CPU cache.
_PAIRS_PER_BLOCK = 2**16


def symbol_dtype(num_terminals: int) -> np.dtype:
    """Return uint16 if it has room for rule symbols in addition to the token ids, otherwise uint32."""
    return np.dtype(
        "<u2" if num_terminals + 4 * _MAX_PAIRS_PER_PASS <= 2**16 else "<u4"
    )


@dataclass(frozen=True)
class Grammar:
    """Token ids encoded as a sequence of `symbols`. Symbols below `terminals` are token ids; symbol
    `terminals + i` represents the symbol pair `rules[i]` and expands to `lengths[i]` token ids.
    """

    terminals: int
    rules: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray

    def decode(self, start: int, stop: int) -> np.ndarray:
        """Decode the token ids at positions [`start`, `stop`), expanding only the symbols that overlap that range."""
        symbol_lengths = np.concatenate(
            [np.ones(self.terminals, np.int64), self.lengths]
        )
        offsets = sizes_to_offsets(symbol_lengths[self.symbols])
        low = np.searchsorted(offsets, start, side="right") - 1
        high = np.searchsorted(offsets, stop)
        selected = self.symbols[low:high]
        ids, symbol_starts = self._expand(
            np.flatnonzero(np.bincount(selected)), symbol_lengths
        )
        return take_runs(ids, symbol_starts, symbol_lengths, selected)[
            start - offsets[low] : stop - offsets[low]
        ]

    def _expand(
        self, symbols: np.ndarray, symbol_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand distinct symbols, returning their concatenated token ids and each symbol's start offset."""
        offsets = sizes_to_offsets(symbol_lengths[symbols])
        symbol_starts = np.zeros(len(symbol_lengths), np.int64)
        positions = symbol_starts[symbols] = offsets[:-1]
        ids = np.empty(offsets[-1], "<u4")
        while len(symbols):
            ids[positions] = symbols
            is_rule = symbols >= self.terminals
            positions, (left, right) = (
                positions[is_rule],
                self.rules[symbols[is_rule] - self.terminals].T,
            )
            positions = np.concatenate([positions, positions + symbol_lengths[left]])
            symbols = np.concatenate([left, right])
        return ids, symbol_starts


def _most_frequent_pairs(pairs: np.ndarray, limit: int) -> np.ndarray:
    sorted_pairs = np.sort(pairs)
    is_frequent = (
        sorted_pairs[_MIN_PAIR_COUNT - 1 :] == sorted_pairs[: 1 - _MIN_PAIR_COUNT]
    )
    starts, stops = (
        np.flatnonzero(np.diff(is_frequent, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    # Sort runs by descending length, then position, using one integer key. This is much cheaper than a stable argsort.
    return sorted_pairs[
        np.sort((starts - stops) * len(sorted_pairs) + starts)[:limit]
        % len(sorted_pairs)
    ]


def _find_pair_occurrences(
    pairs: np.ndarray, top_pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return positions and ranks of non-overlapping `top_pairs` occurrences. On overlap, keep the more frequent pair."""
    bits = 8 * pairs.itemsize

    def hash_to_slot(values: np.ndarray) -> np.ndarray:
        return values * pairs.dtype.type(0x9E3779B97F4A7C15 >> (64 - bits)) >> (
            bits - _TABLE_BITS
        )

    # On a hash collision, the less frequent pair is deferred to the next pass.
    rank_table = np.zeros(2**_TABLE_BITS, np.uint16)
    rank_table[hash_to_slot(top_pairs)[::-1]] = np.arange(len(top_pairs))[::-1]
    pair_table = top_pairs.take(rank_table)
    blocks = np.split(pairs, range(_PAIRS_PER_BLOCK, len(pairs), _PAIRS_PER_BLOCK))
    positions = np.flatnonzero(
        np.concatenate(
            [pair_table.take(hash_to_slot(block)) == block for block in blocks]
        )
    )
    ranks = rank_table.take(hash_to_slot(pairs.take(positions)))
    priorities = ranks * 2 + (positions.astype(np.uint16) & 1)
    keep_mask = np.ones(len(positions), bool)
    is_disjoint = np.diff(positions) > 1
    keep_mask[1:] &= is_disjoint | (priorities[1:] < priorities[:-1])
    keep_mask[:-1] &= is_disjoint | (priorities[:-1] < priorities[1:])
    return positions.compress(keep_mask), ranks.compress(keep_mask).astype(np.int64)


def compress(ids: np.ndarray, num_terminals: int) -> Grammar:
    """Repeatedly replace the most frequent adjacent symbol pairs with new symbols until the gain is too small."""
    dtype = symbol_dtype(num_terminals)
    pair_dtype = np.dtype(f"u{2 * dtype.itemsize}")
    bits = 8 * dtype.itemsize
    symbols = ids.astype(dtype)
    rules = np.empty((0, 2), dtype)
    symbol_lengths = np.ones(num_terminals, "<u4")
    while True:
        pairs = symbols[:-1].astype(pair_dtype) << bits | symbols[1:]
        top_pairs = _most_frequent_pairs(
            pairs, min(_MAX_PAIRS_PER_PASS, 2**bits - len(symbol_lengths))
        )
        if not len(top_pairs):
            break
        positions, ranks = _find_pair_occurrences(pairs, top_pairs)
        is_used = np.bincount(ranks, minlength=len(top_pairs)) > 0
        new_rules = np.column_stack([top_pairs >> bits, top_pairs]).astype(dtype)[
            is_used
        ]
        symbols[positions] = (len(symbol_lengths) - 1 + np.cumsum(is_used)).astype(
            dtype
        )[ranks]
        keep_mask = np.ones(len(symbols), bool)
        keep_mask[positions + 1] = False
        symbols = symbols.compress(keep_mask)
        rules = np.concatenate([rules, new_rules])
        symbol_lengths = np.concatenate(
            [symbol_lengths, symbol_lengths[new_rules].sum(axis=1, dtype="<u4")]
        )
        if len(positions) < _MIN_GAIN * len(symbols):
            break
    return Grammar(num_terminals, rules, symbol_lengths[num_terminals:], symbols)
