"""Standard gradient boosting, for models in which every split must be auditable.

Each node has its own split, and each tree is fitted to the exact gradients from all previous trees. This takes one
pass per level of each tree, whereas the pipelined symmetric trees of ``boosting`` take one per tree. Below the root,
a pass builds histograms only for the smaller child of each split; its sibling is derived by histogram subtraction.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np

from auscult.functions.arrays import expit
from auscult.models.binary_trees import BinaryTree, SplitLimits
from auscult.models.binning import BinnedRows, Block
from auscult.models.bundles import bundled, histograms, of_rows
from auscult.models.gradient_sums import COUNT_BITS
from auscult.models.passes import grow_in_passes

# Gradients are quantised to multiples of 1 / scale, so sums over millions of rows do not depend on summation order.
QUANTISATION_SCALE = 2.0**32

# Features share one histogram as long as the product of their bin counts and the node count is within this limit.
MAX_SHARED_CELLS = 4096


def boost_sequentially(
    binned: BinnedRows,
    train_parts: Sequence,
    limits: SplitLimits,
    n_trees: int,
    max_depth: int = 4,
    learning_rate: float = 0.05,
    l2: float = 3.0,
) -> list[BinaryTree]:
    """Train trees whose outputs sum to log odds, with zero bias. Split gain is the increase in total G^2 / (H + l2)."""
    model = _SequentialModel(limits, n_trees, max_depth, learning_rate, l2)
    aggregate_fn = partial(
        _compute_level_histograms, binned.mask(train_parts), binned.widths
    )
    max_elements = 3 * len(binned.widths) * max(binned.widths) << max(max_depth - 2, 0)
    grow_in_passes(
        binned,
        [model],
        aggregate_fn,
        lambda _, hist: hist,
        max_elements,
        passes_per_tree=max_depth,
    )
    return [tree.unbinned(list(binned.borders.values())) for tree in model.trees]


def _compute_level_histograms(
    trains_on: np.ndarray,
    widths: Sequence[int],
    request: tuple,
    block: Block,
    margins: np.ndarray,
) -> np.ndarray:
    """Compute gradient, Hessian and row count histograms, each indexed by requested node, feature and bin."""
    tree, level, nodes = request
    hist = np.zeros((3, len(nodes), len(widths), max(widths)))
    node_to_slot = np.full(2 << level, len(nodes), np.min_scalar_type(len(nodes)))
    node_to_slot[nodes] = np.arange(len(nodes))
    slots = node_to_slot.take(tree.nodes(block.bins, level))
    rows = np.flatnonzero((slots < len(nodes)) & trains_on.take(block.parts))

    probs = expit(of_rows(margins, rows))
    gradients = np.rint(
        (probs - of_rows(block.labels, rows)) * QUANTISATION_SCALE
    ).astype(np.int64)
    packed_hessians = (
        np.rint(probs * (1 - probs) * QUANTISATION_SCALE).astype(np.uint64)
        << COUNT_BITS
    ) + 1
    bundles = bundled(
        block.bins, rows, dict(enumerate(widths)), MAX_SHARED_CELLS // len(nodes)
    )
    build_hists = partial(histograms, bundles, of_rows(slots, rows), len(nodes))
    for (feature, grad), packed in zip(
        build_hists(gradients).items(), build_hists(packed_hessians).values()
    ):
        stats = (
            grad / QUANTISATION_SCALE,
            (packed >> COUNT_BITS) / QUANTISATION_SCALE,
            packed & (2**COUNT_BITS - 1),
        )
        hist[:, :, feature, : widths[feature]] = np.swapaxes(stats, 1, 2)
    return hist


class _SequentialModel:
    """Training state that grows one tree level per pass."""

    def __init__(
        self,
        limits: SplitLimits,
        n_trees: int,
        max_depth: int,
        learning_rate: float,
        l2: float,
    ):
        self.limits = limits
        self.n_trees = n_trees
        self.max_depth = max_depth
        self.learning_rate, self.l2 = learning_rate, l2
        self.trees = []
        self.tree = BinaryTree.unsplit(max_depth)
        self.level = 0
        self.parent_sums = None

    @property
    def done(self) -> bool:
        """Whether all trees have been trained."""
        return len(self.trees) >= self.n_trees

    def request(self) -> tuple[BinaryTree, int, np.ndarray]:
        """Return the current tree, the level to split, and the nodes at that level that need histograms."""
        return self.tree, self.level, self._summed_nodes()

    def advance(self, node_hist: np.ndarray) -> None:
        """Apply the best valid split to each node at the current level. If there are none, finish the tree."""
        offsets = self._summed_nodes() - (1 << self.level)
        level_hist = np.zeros((3, 1 << self.level, *node_hist.shape[2:]))
        level_hist[:, offsets] = node_hist
        if self.level:
            level_hist[:, offsets ^ 1] = self.parent_sums[:, offsets // 2] - node_hist
        self.parent_sums = level_hist
        left = level_hist.cumsum(axis=-1)
        total = left[..., -1:]
        right = total - left
        if self.level == 0:
            self.tree.n_rows[1], self.tree.values[1] = self._rows_and_value(
                total[:, 0, 0, 0]
            )
        gains = self._merit(left) + self._merit(right) - self._merit(total)
        gains[~self.tree.exists(np.arange(1 << self.level, 2 << self.level))] = 0
        positions, *splits = best = self.limits.best(gains, left[2], right[2])
        self.tree.grow(
            self.level,
            positions,
            splits,
            [self._rows_and_value(side[:, *best]) for side in (left, right)],
        )
        self.level += 1
        while self.level < self.max_depth and not len(positions):
            self.tree.grow(
                self.level, positions, splits, []
            )  # propagate leaf values to the last level
            self.level += 1
        if self.level == self.max_depth:
            self.trees.append(self.tree)
            self.tree, self.level = BinaryTree.unsplit(self.max_depth), 0

    def _summed_nodes(self) -> np.ndarray:
        """Return the nodes to aggregate: the root, or the smaller child of each split at the previous level."""
        if self.level == 0:
            return np.array([1])
        left_nodes = np.arange(1 << self.level, 2 << self.level, 2)
        left_nodes = left_nodes[self.tree.exists(left_nodes)]
        return left_nodes + (
            self.tree.n_rows[left_nodes + 1] < self.tree.n_rows[left_nodes]
        )

    def _merit(self, stats: np.ndarray) -> np.ndarray:
        return stats[0] ** 2 / (stats[1] + self.l2)

    def _rows_and_value(self, stats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return stats[2], -self.learning_rate * stats[0] / (stats[1] + self.l2)
