"""Per-node histogram aggregation for decision trees, optimized for data with many rows per day.

All rows of a day take the same branch at calendar splits, so the tree can be pruned to a much smaller one on row-level
predictors. Rows traverse the pruned tree, and each leaf's total is added once to the calendar predictors' histograms.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

# A row's bins are packed into this many low bits of a 64-bit integer. The high bits hold its pruned-tree slot.
_BIN_BITS = 40
_BIN_MASK = 2**_BIN_BITS - 1
# Break-even point: building one slot costs about as much time as pruning saves on this many rows.
_ROWS_PER_PLACE = 4


@dataclass(frozen=True)
class DayTrees:
    """Per-day pruned copies of one tree, flattened to one array slot per node. A day's index is its root slot.

    Attributes:
        steps: Packed transitions. A split holds its left child's slot in the high bits and, in the low bits, an offset
            that makes bins above the threshold overflow. A leaf points to itself.
        depths: The depth of each day's tree.
        ends, nodes, days: The slot of each leaf, its node in the full tree, and its day index.
    """

    steps: np.ndarray
    depths: np.ndarray
    ends: np.ndarray
    nodes: np.ndarray
    days: np.ndarray


class DayRows:
    """Blocks of binned rows sorted by day. A day that spans blocks is treated as a separate day in each.

    Each block is a pair of the bins, by predictor, and the row offset of each day. `daily_mask` marks the day-level
    predictors. Row-level bins are packed into one word per row, each with a guard bit to catch overflow.
    """

    def __init__(
        self,
        blocks: Sequence[tuple[np.ndarray, np.ndarray]],
        daily_mask: np.ndarray,
        n_bins: int,
    ):
        self._daily = daily_mask
        self._n_bins = n_bins
        self._top_bin = 2 ** (n_bins - 1).bit_length() - 1
        self._shifts = np.where(
            daily_mask, 0, np.cumsum(~daily_mask) - 1
        ) * self._bits_per_bin(n_bins)
        self._spare_bits = int(np.sum((self._top_bin + 1) << self._shifts[~daily_mask]))
        self._words = [
            (1 << self._shifts[~daily_mask]) @ bins[~daily_mask] for bins, _ in blocks
        ]
        self._starts = [starts for _, starts in blocks]
        self._day_bins = np.hstack([bins[:, starts] for bins, starts in blocks])

    @staticmethod
    def _bits_per_bin(n_bins: int) -> int:
        return (n_bins - 1).bit_length() + 1

    @classmethod
    def can_pack(cls, daily_mask: np.ndarray, n_bins: int) -> bool:
        """Return whether the bins of all row-level predictors fit in one word."""
        return np.count_nonzero(~daily_mask) * cls._bits_per_bin(n_bins) <= _BIN_BITS

    def prune(self, tree: np.ndarray) -> DayTrees | None:
        """Prune the tree for each day. Return None if the result needs too many slots to be worthwhile."""
        n_slots = self._day_bins.shape[1]
        max_slots = min(
            sum(map(len, self._words)) // _ROWS_PER_PLACE, 2 ** (63 - _BIN_BITS)
        )
        predictor, threshold, left = (
            tree[name].astype(int) for name in ("predictor", "cut", "left")
        )
        # Each frontier column is a branch still to be expanded: (slot, day, depth, node).
        frontier, splits, leaves = np.outer([1, 1, 0, 0], np.arange(n_slots)), [], []
        while frontier.size:
            is_leaf = left[frontier[3]] == frontier[3]
            leaves.append(frontier.compress(is_leaf, axis=1))
            is_daily = self._daily[predictor[frontier[3]]]
            day_splits, row_splits = (
                frontier.compress(~is_leaf & mask, axis=1)
                for mask in (is_daily, ~is_daily)
            )
            _, days, _, nodes = day_splits
            day_splits[3] = left[nodes] + (
                self._day_bins[predictor[nodes], days] > threshold[nodes]
            )

            slots, _, _, nodes = row_splits
            children = row_splits.repeat(2, axis=1)
            children[0], children[3] = (
                n_slots + np.arange(2 * len(nodes)),
                (left[nodes, None] + [0, 1]).ravel(),
            )
            children[2] += 1
            overflow_offsets = (self._top_bin - threshold[nodes]) << self._shifts[
                predictor[nodes]
            ]
            splits.append((slots, (children[0, ::2] << _BIN_BITS) + overflow_offsets))
            frontier, n_slots = np.hstack([day_splits, children]), n_slots + 2 * len(
                nodes
            )
            if n_slots > max_slots:
                return None
        transitions = np.arange(n_slots) << _BIN_BITS
        depths = np.zeros(self._day_bins.shape[1], int)
        for slots, split_transitions in splits:
            transitions[slots] = split_transitions
        slots, days, leaf_depths, nodes = np.hstack(leaves)
        np.maximum.at(depths, days, leaf_depths)
        return DayTrees(transitions, depths, slots, nodes, days)

    def cell_sums(
        self,
        trees: DayTrees,
        first_node: int,
        candidates: np.ndarray,
        samples: Iterable[tuple[np.ndarray, np.ndarray]],
    ) -> np.ndarray:
        """Build a histogram for each node from `first_node` on, summing row statistics by candidate predictor and bin.

        For each block, `samples` yields the sorted indices of the sampled rows and their complex-valued statistics.
        """
        is_active = trees.nodes >= first_node
        leaves = trees.ends[is_active]
        nodes = trees.nodes[is_active] - first_node
        days = trees.days[is_active]
        predictors = candidates[nodes].astype(int)
        offsets = (
            nodes[:, None] * candidates.shape[1] + np.arange(candidates.shape[1])
        ) * self._n_bins
        is_daily = self._daily[predictors]
        n_cells = candidates.size * self._n_bins
        # Each pass handles one row-level candidate per leaf. Leaves with none write to padding cells at the end.
        leaf, candidate = np.nonzero(~is_daily)
        passes = np.cumsum(~is_daily, axis=1)[leaf, candidate] - 1
        shape = passes.max(initial=0) + 1, len(trees.steps)
        pass_offsets = np.full(shape, n_cells)
        pass_shifts = np.zeros(shape, int)
        pass_offsets[passes, leaves[leaf]] = offsets[leaf, candidate]
        pass_shifts[passes, leaves[leaf]] = self._shifts[predictors[leaf, candidate]]
        pass_masks = pass_offsets < n_cells

        sums = np.zeros(n_cells + self._top_bin + 1, complex)
        slot_totals = np.zeros(len(trees.steps), complex)
        first_day = 0
        for words, starts, (row_indices, stats) in zip(
            self._words, self._starts, samples
        ):
            roots, words = first_day + np.arange(len(starts)), words.take(
                row_indices, mode="wrap"
            )
            first_day += len(starts)
            slots = roots.repeat(
                np.diff(np.append(row_indices.searchsorted(starts), len(row_indices)))
            )
            slots = self._descend(trees.steps, slots, words, trees.depths[roots].max())
            np.add.at(slot_totals, slots, stats)
            for pass_index in range(len(pass_masks)):
                if pass_index:
                    active_rows = (
                        pass_masks[pass_index].take(slots, mode="wrap").nonzero()[0]
                    )
                    slots, words, stats = (
                        column.take(active_rows, mode="wrap")
                        for column in (slots, words, stats)
                    )
                cells = pass_shifts[pass_index].take(slots, mode="wrap")
                np.right_shift(words, cells, out=cells)
                cells &= self._top_bin
                cells += pass_offsets[pass_index].take(slots, mode="wrap")
                np.add.at(sums, cells, stats)
        leaf, candidate = np.nonzero(is_daily)
        np.add.at(
            sums,
            offsets[leaf, candidate]
            + self._day_bins[predictors[leaf, candidate], days[leaf]],
            slot_totals[leaves[leaf]],
        )
        return sums[:n_cells].reshape(len(candidates), -1)

    def _descend(
        self, transitions: np.ndarray, slots: np.ndarray, words: np.ndarray, depth: int
    ) -> np.ndarray:
        for _ in range(depth):
            slots = transitions.take(slots, mode="wrap")
            slots += words
            # Any guard bit that is now set carries into the slot index, selecting the right child instead of the left.
            slots &= ~_BIN_MASK | self._spare_bits
            slots += _BIN_MASK
            slots >>= _BIN_BITS
        return slots
