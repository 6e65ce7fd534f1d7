"""Multi-pattern matching on byte strings (Wu and Manber, 1994).

A cursor reads the last few bytes (a block) of a search window sized to the shortest pattern. The
shift table gives how far the window can advance before that block aligns with a matching block in
any pattern. When the shift is zero, the hashes of the block and the window's prefix select a bucket
of candidate patterns, each of which is verified against the text.

The scan is vectorised: many cursors advance in lockstep, each over its own stripe of the text.
"""

from collections.abc import Iterator

import numpy as np

from loanloom.llm.batches import sliding_uint64

STRIPE_BYTES = 512
MAX_FRAME_BYTES = 64
# Lower bounds of length classes, searched separately so a short pattern cannot limit every shift.
LENGTH_CLASSES = (8, 16, 32)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class PatternSet:
    """A searchable set of non-empty patterns ``source[start:end]``, indexed in input order."""

    def __init__(self, source: bytes, starts: np.ndarray, ends: np.ndarray):
        self._source = source
        self._starts = starts
        self._ends = ends
        words = sliding_uint64(np.frombuffer(source, np.uint8))
        lengths = ends - starts
        classes = np.searchsorted(LENGTH_CLASSES, lengths, "right")
        ids_by_class = (
            np.flatnonzero(classes == class_id) for class_id in np.unique(classes)
        )
        self._tables = [
            _PatternTables(words, starts[ids], int(lengths[ids].min()), ids)
            for ids in ids_by_class
        ]

    def search(self, text: bytes) -> Iterator[tuple[int, int]]:
        """Yield ``(position, pattern_id)`` for every match, including overlapping matches."""
        words = sliding_uint64(np.frombuffer(text, np.uint8))
        for tables in self._tables:
            for position, pattern_id in tables.candidates(words):
                pattern = self._source[
                    self._starts[pattern_id] : self._ends[pattern_id]
                ]
                if text.startswith(pattern, position):
                    yield position, pattern_id


class _PatternTables:
    """Shift table and hash buckets for the patterns in one length class."""

    def __init__(
        self,
        words: np.ndarray,
        starts: np.ndarray,
        min_length: int,
        pattern_ids: np.ndarray,
    ):
        self.frame = min(min_length, MAX_FRAME_BYTES)
        self.block = min(8, (self.frame + 1) // 2)
        self.last_block = self.frame - self.block
        self.hash_bits = min(24, max(12, (8 * len(starts) * self.frame).bit_length()))
        self.shifts = np.full(1 << self.hash_bits, self.last_block + 1, np.uint8)
        for offset in range(self.last_block + 1):
            self.shifts[self._hash(words[starts + offset])] = self.last_block - offset
        keys = self._bucket_keys(words, starts)
        sort_order = np.argsort(keys)
        self.keys = keys[sort_order]
        self.patterns = pattern_ids[sort_order]

    def candidates(self, words: np.ndarray) -> Iterator[tuple[int, int]]:
        positions = self._stops(words)
        keys = self._bucket_keys(words, positions)
        lows, highs = (
            np.searchsorted(self.keys, keys, side) for side in ("left", "right")
        )
        for position, low, high in np.stack([positions, lows, highs], 1)[
            lows < highs
        ].tolist():
            for pattern_id in self.patterns[low:high].tolist():
                yield position, pattern_id

    def _stops(self, words: np.ndarray) -> np.ndarray:
        """Scan the text and return the window positions where the shift is zero."""
        n_windows = len(words) - self.frame + 1
        cursors = np.arange(0, n_windows, STRIPE_BYTES)
        stripe_ends = np.minimum(cursors + STRIPE_BYTES, n_windows)
        positions = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._hash(words[cursors + self.last_block])]
            positions.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            in_bounds = cursors < stripe_ends
            cursors = cursors[in_bounds]
            stripe_ends = stripe_ends[in_bounds]
        return np.concatenate(positions)

    def _hash(self, words: np.ndarray) -> np.ndarray:
        """Hash the leading block of each 64-bit word."""
        blocks = words & np.uint64((1 << 8 * self.block) - 1)
        return (blocks * _HASH_MULTIPLIER >> np.uint64(64 - self.hash_bits)).view(
            np.int64
        )

    def _bucket_keys(self, words: np.ndarray, positions: np.ndarray) -> np.ndarray:
        suffix, prefix = (
            self._hash(words[positions + offset]) for offset in (self.last_block, 0)
        )
        return suffix << self.hash_bits | prefix
