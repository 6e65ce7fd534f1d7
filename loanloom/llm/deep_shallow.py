"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorised across buckets.

Multikey quicksort orders the suffixes by their first few bytes, which resolves most of them. Each
group that is still tied shares a long prefix and is sorted with a blind trie. The trie stores only
branching positions, so a suffix is compared in full with one other suffix rather than many.

Both phases process all groups together, using array operations instead of a loop over suffixes.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from numpy.random import Generator

from loanloom.llm.batches import concat_index_ranges, sizes_to_offsets, sliding_uint64

# Number of bytes per quicksort key.
KEY_BYTES = 8
SHALLOW_BYTES = 16
COMPARISON_BATCH_SIZE = 2048


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, bucket_sizes: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes in each bucket of ``starts`` by their first ``depth`` bytes.

    Every suffix must have at least ``depth`` bytes in ``data``. Returns the suffix array in bucket
    order, and a mask of entries that equal their predecessor in the bucket up to ``depth``.
    """
    rng = np.random.default_rng(0)
    shallow_depth = min(SHALLOW_BYTES, depth - depth % KEY_BYTES)
    order, tied_offsets, tied_sizes = _multikey_quicksort(
        data, starts, bucket_sizes, shallow_depth, rng
    )
    tied_indices = concat_index_ranges(tied_offsets, tied_sizes)
    equals_previous = np.zeros(len(order), bool)
    if len(tied_indices):
        tries = _BlindTries(data, order[tied_indices], tied_sizes, depth)
        tries.insert_all(rng)
        order[tied_indices], equals_previous[tied_indices] = tries.in_order()
    return order, equals_previous


def _multikey_quicksort(
    data: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    shallow_depth: int,
    rng: Generator,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the suffix order up to ``shallow_depth``, and the offset and size of each tied group.

    Each pass does a three-way partition of every group; the equal partition advances one key.
    """
    keys_by_offset = sliding_uint64(data, ">").astype(np.uint64)
    order = np.empty_like(starts)
    output_offsets = sizes_to_offsets(sizes)[:-1]
    depths = np.zeros_like(sizes)
    tied_offsets, tied_sizes = [], []
    while True:
        done = (sizes <= 1) | (depths >= shallow_depth)
        tied_offsets.append(output_offsets[done & (sizes > 1)])
        tied_sizes.append(sizes[done & (sizes > 1)])
        is_placed = np.repeat(done, sizes)
        order[concat_index_ranges(output_offsets[done], sizes[done])] = starts.compress(
            is_placed
        )
        starts = starts.compress(~is_placed)
        output_offsets = output_offsets[~done]
        sizes = sizes[~done]
        depths = depths[~done]
        if not len(starts):
            return order, np.concatenate(tied_offsets), np.concatenate(tied_sizes)

        group_offsets = sizes_to_offsets(sizes)[:-1]
        keys = keys_by_offset[starts + np.repeat(depths, sizes)]
        pivots = np.repeat(keys[group_offsets + rng.integers(sizes)], sizes)
        less, greater = keys < pivots, keys > pivots
        n_less, n_greater = (
            np.add.reduceat(mask, group_offsets, dtype=np.int64)
            for mask in (less, greater)
        )
        starts = np.concatenate(
            [starts.compress(mask) for mask in (less, ~(less | greater), greater)]
        )
        output_offsets = np.concatenate(
            [
                output_offsets,
                output_offsets + n_less,
                output_offsets + sizes - n_greater,
            ]
        )
        sizes = np.concatenate([n_less, sizes - n_less - n_greater, n_greater])
        depths = np.concatenate([depths, depths + KEY_BYTES, depths])


class _BlindTries:
    """One binary blind trie per suffix group, stored in shared arrays.

    ``links`` holds all roots, followed by the two children of each internal node. A link is either
    an internal node index or, for a leaf, the bitwise complement of a suffix index. An internal
    node stores only the position of the bit it branches on.
    """

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, depth: int
    ):
        self.data = data
        self.starts = starts
        self.n_bits = 8 * depth
        self.prefixes = sliding_window_view(data, depth)
        self.firsts = sizes_to_offsets(sizes)[:-1]
        self.n_tries = len(sizes)
        self.trie_of = np.repeat(np.arange(len(sizes)), sizes)
        self.links = np.concatenate([~self.firsts, np.empty(2 * len(starts), np.int64)])
        self.parting_bit = np.empty(len(starts), np.int64)
        self.n_nodes = 0
        # Equal suffixes share the leaf of the one that was inserted first.
        self.leaf_of = np.arange(len(starts))

    def insert_all(self, rng: Generator) -> None:
        """Descend to a leaf for each pending suffix and insert it at the first differing bit.

        If several suffixes contend for the same link, one is inserted and the rest are retried.
        """
        pending = np.delete(np.arange(len(self.starts)), self.firsts)
        while len(pending):
            leaves = ~self.links[
                self._descend(pending, np.full(len(pending), self.n_bits))
            ]
            branch_bits = self._first_difference(pending, leaves)
            is_equal = branch_bits == self.n_bits
            self.leaf_of[pending[is_equal]] = leaves[is_equal]
            mismatched = rng.permutation(np.flatnonzero(~is_equal))
            pending = pending[mismatched]
            branch_bits = branch_bits[mismatched]
            link_indices, selected = np.unique(
                self._descend(pending, branch_bits), return_index=True
            )
            self._branch(link_indices, pending[selected], branch_bits[selected])
            pending = np.delete(pending, selected)

    def in_order(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix offsets of each trie in leaf order, and a mask of duplicates."""
        levels = [np.arange(self.n_tries)]
        while len(internal := levels[-1][self.links[levels[-1]] >= 0]):
            left = self._child(self.links[internal], 0)
            levels[-1:] = [internal, np.concatenate([left, left + 1])]
        links = self.links[: self.n_tries + 2 * self.n_nodes]
        is_leaf = links < 0
        subtree_sizes = np.zeros_like(links)
        offsets = np.zeros_like(links)
        subtree_sizes[is_leaf] = np.bincount(self.leaf_of)[~links[is_leaf]]
        for internal in reversed(levels[:-1]):
            left = self._child(links[internal], 0)
            subtree_sizes[internal] = subtree_sizes[left] + subtree_sizes[left + 1]
        offsets[: self.n_tries] = self.firsts
        for internal in levels[:-1]:
            left = self._child(links[internal], 0)
            offsets[left], offsets[left + 1] = (
                offsets[internal],
                offsets[internal] + subtree_sizes[left],
            )

        leaf_rank = np.empty_like(self.leaf_of)
        leaf_rank[~links[is_leaf]] = offsets[is_leaf]
        ranks, suffixes = np.divmod(
            np.sort(leaf_rank[self.leaf_of] << 32 | np.arange(len(self.starts))),
            1 << 32,
        )
        return self.starts[suffixes], ranks != np.arange(len(ranks))

    def _child(self, nodes: np.ndarray, side: np.ndarray | int) -> np.ndarray:
        return self.n_tries + 2 * nodes + side

    def _bit(self, suffixes: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return (
            self.data[self.starts[suffixes] + (positions >> 3)] >> (7 - (positions & 7))
            & 1
        )

    def _descend(self, suffixes: np.ndarray, bit_limits: np.ndarray) -> np.ndarray:
        """Return the link index each suffix reaches via nodes that branch before its bit limit."""
        link_indices = self.trie_of[suffixes]
        active = np.arange(len(suffixes))
        while len(active := active[self.links[link_indices[active]] >= 0]):
            active = active[
                self.parting_bit[self.links[link_indices[active]]] < bit_limits[active]
            ]
            nodes = self.links[link_indices[active]]
            sides = self._bit(suffixes[active], self.parting_bit[nodes])
            link_indices[active] = self._child(nodes, sides)
        return link_indices

    def _first_difference(
        self, suffixes: np.ndarray, other_suffixes: np.ndarray
    ) -> np.ndarray:
        """Return the position of each pair's first differing bit, or ``n_bits`` if equal."""
        starts = self.starts[suffixes]
        other_starts = self.starts[other_suffixes]
        byte_offsets = np.empty_like(starts)
        for batch_start in range(0, len(starts), COMPARISON_BATCH_SIZE):
            batch = slice(batch_start, batch_start + COMPARISON_BATCH_SIZE)
            byte_offsets[batch] = (
                self.prefixes[starts[batch]] != self.prefixes[other_starts[batch]]
            ).argmax(axis=1)
        diff_bits = (
            self.data[starts + byte_offsets] ^ self.data[other_starts + byte_offsets]
        )
        leading_zeros = np.array([8 - value.bit_length() for value in range(256)])
        return np.where(
            diff_bits, 8 * byte_offsets + leading_zeros[diff_bits], self.n_bits
        )

    def _branch(
        self, link_indices: np.ndarray, suffixes: np.ndarray, branch_bits: np.ndarray
    ) -> None:
        """Insert a node at each link, with the new suffix and the existing subtree as children."""
        nodes = self.n_nodes + np.arange(len(link_indices))
        sides = self._bit(suffixes, branch_bits)
        self.links[self._child(nodes, sides)] = ~suffixes
        self.links[self._child(nodes, 1 - sides)] = self.links[link_indices]
        self.links[link_indices], self.parting_bit[nodes] = nodes, branch_bits
        self.n_nodes += len(link_indices)
