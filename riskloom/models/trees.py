"""Decision tree inference on Spark executors, for trees stored as a node table.

The trees are broadcast in blocks of bounded size. Every result is a sum over trees, so an ensemble
of any size can be evaluated one block at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, zip_with

from riskloom.functions.arrays import to_list_array, to_matrix
from riskloom.workspace import materialize, register_module_by_value

register_module_by_value(__name__)

LEAF = -1
# A block of this many nodes takes 64 MiB.
NODES_PER_BLOCK = 2**21

_TRAVERSALS_PER_BATCH = 100_000
# Batch sizes chosen so that the points and trees fit in the CPU cache together.
_CACHED_POINTS, _CACHED_TREES = 500, 20
_NODE_COLUMNS = (
    "tree_no node_no input_no split_value left_node right_node leaf_value".split()
)


class Trees(NamedTuple):
    """Multiple trees stored as flat node arrays. A child always comes after its parent.

    ``values`` holds the threshold of a split node or the output of a leaf. A row goes to
    ``children[node, 0]`` if its input is at most the threshold, otherwise to ``children[node, 1]``.
    """

    roots: np.ndarray
    inputs: np.ndarray
    values: np.ndarray
    children: np.ndarray

    def parts(self, points: np.ndarray) -> Iterator[np.ndarray]:
        """Split the points into batches small enough to traverse all trees at once."""
        batch_size = max(_TRAVERSALS_PER_BATCH // len(self.roots), 1)
        return (
            points[start : start + batch_size]
            for start in range(0, len(points), batch_size)
        )

    def leaves(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf that each point reaches in each tree."""
        rows, nodes = self._starts(len(points))
        for _ in self._descend(
            nodes, lambda walks, inputs: points[rows[walks], inputs]
        ):
            pass
        return nodes.reshape(len(points), -1)

    def outputs(self, points: np.ndarray) -> np.ndarray:
        """Return the sum of the tree outputs for each point."""
        sums = [
            self.values[self.leaves(chunk)].sum(axis=1) for chunk in self.parts(points)
        ]
        return np.concatenate(sums)

    def output_changes(
        self, points: np.ndarray, replacements: np.ndarray
    ) -> np.ndarray:
        """Return each point's change in :meth:`outputs` when inputs are replaced one at a time.

        A tree is traversed again only for inputs whose replacement changes the decision path.
        """
        n_inputs = points.shape[1]
        rows, nodes = self._starts(len(points))
        roots = nodes.copy()
        divergences = [np.zeros(0, np.int64)]
        for walks, splits, go_right in self._descend(
            nodes, lambda w, inputs: points[rows[w], inputs]
        ):
            diverged = (
                replacements[self.inputs[splits]] > self.values[splits]
            ) != go_right
            divergences.append(
                walks[diverged] * n_inputs + self.inputs[splits[diverged]]
            )
        origins, replaced = np.divmod(np.unique(np.concatenate(divergences)), n_inputs)
        rows, new_nodes = rows[origins], roots[origins]

        def gather_inputs(walks: np.ndarray, inputs: np.ndarray) -> np.ndarray:
            original = points[rows[walks], inputs]
            return np.where(inputs == replaced[walks], replacements[inputs], original)

        for _ in self._descend(new_nodes, gather_inputs):
            pass
        changes = self.values[new_nodes] - self.values[nodes[origins]]
        totals = np.bincount(rows * n_inputs + replaced, changes, points.size)
        return totals.astype(np.float64).reshape(points.shape)

    def scaled_outputs(
        self, points: np.ndarray, factors: Sequence[float]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return :meth:`outputs` and its change per point when each input is scaled by each factor.

        A traversal is repeated only from the first split where scaling changes the decision path.
        """
        rows, nodes = self._starts(len(points))
        starts = rows * points.shape[1]
        n_inputs = points.shape[1]
        scaled = {n: points * factor for n, factor in enumerate(factors) if factor != 1}
        divergences = {n: [np.zeros((2, 0), np.intp)] for n in scaled}
        for walks, splits, go_right in self._descend(
            nodes, lambda w, i: points.take(starts[w] + i)
        ):
            cells = starts[walks] + self.inputs[splits]
            thresholds = self.values[splits]
            for n, perturbed in scaled.items():
                diverged = np.flatnonzero(
                    (perturbed.take(cells) > thresholds) != go_right
                )
                divergences[n].append(np.array([walks[diverged], splits[diverged]]))
        baseline = self.values[nodes]
        changes = np.zeros((points.size, len(factors)))
        for n, perturbed in scaled.items():
            origins, new_nodes = np.concatenate(divergences[n], axis=1)
            _, first = np.unique(
                origins * n_inputs + self.inputs[new_nodes], return_index=True
            )
            origins = origins[first]
            new_nodes = new_nodes[first]
            cells = starts[origins] + self.inputs[new_nodes]
            gather_inputs = partial(
                _gather_perturbed_inputs,
                points,
                starts[origins],
                cells,
                perturbed.take(cells),
            )
            for _ in self._descend(new_nodes, gather_inputs):
                pass
            changes[:, n] = np.bincount(
                cells, self.values[new_nodes] - baseline[origins], points.size
            )
        return baseline.reshape(len(points), -1).sum(axis=1), changes.reshape(
            *points.shape, -1
        )

    def prediction_changes(self, leaf_counts: np.ndarray, n_inputs: int) -> np.ndarray:
        """Return the squared deviation in tree outputs explained by the splits on each input.

        ``leaf_counts`` holds the row count of every leaf. A split whose children have a and b rows
        with mean outputs u and v explains ``(u - v)**2 * a * b / (a + b)``.
        """
        levels = [self.roots]
        while len(splits := levels[-1][self.inputs[levels[-1]] != LEAF]):
            levels[-1:] = [splits, self.children[splits].ravel()]
        sizes = leaf_counts.astype(np.float64)
        explained = np.zeros(n_inputs)
        totals = sizes * self.values
        for splits in reversed(levels[:-1]):
            (a, b), sums = (
                sizes[self.children[splits]].T,
                totals[self.children[splits]].T,
            )
            sizes[splits], totals[splits] = a + b, sums.sum(axis=0)
            u, v = sums / np.maximum([a, b], 1)
            np.add.at(
                explained,
                self.inputs[splits],
                (u - v) ** 2 * a * b / np.maximum(a + b, 1),
            )
        return explained

    def _starts(self, n_points: int) -> tuple[np.ndarray, np.ndarray]:
        return np.repeat(np.arange(n_points), len(self.roots)), np.tile(
            self.roots, n_points
        )

    def _descend(
        self,
        nodes: np.ndarray,
        gather_inputs: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Advance ``nodes`` to the leaves in place.

        Yields the active traversals, their split nodes and the branches taken at each level.
        """
        walks = np.arange(len(nodes))
        while len(walks := walks[self.inputs[nodes[walks]] != LEAF]):
            splits = nodes[walks]
            go_right = gather_inputs(walks, self.inputs[splits]) > self.values[splits]
            nodes[walks] = self.children[splits, go_right.astype(np.intp)]
            yield walks, splits, go_right


class Ensemble:
    """A tree ensemble backed by a table with one row per node. Trees and nodes are zero-indexed."""

    def __init__(self, nodes: DataFrame, tree_sizes: dict[int, int]):
        self.n_trees = len(tree_sizes)
        self._nodes = nodes
        self._context = nodes.sparkSession.sparkContext
        self._first_trees = []
        block_size = NODES_PER_BLOCK
        for tree_no, size in sorted(tree_sizes.items()):
            if block_size + size > NODES_PER_BLOCK:
                self._first_trees.append(tree_no)
                block_size = 0
            block_size += size
        self._only_block = (
            self._load(0, self.n_trees) if len(self._first_trees) == 1 else None
        )

    def with_sum(
        self,
        df: DataFrame,
        inputs: str,
        output_col: str,
        evaluate: Callable[[Trees, np.ndarray], np.ndarray],
    ) -> DataFrame:
        """Apply ``evaluate`` to ``inputs`` per block and sum the arrays into ``output_col``."""
        for block_index, trees in enumerate(self._blocks()):
            broadcast_trees = self._context.broadcast(tuple(trees))
            total = arrow_udf(
                _make_evaluator(broadcast_trees, evaluate), "array<double>"
            )(inputs)
            if block_index:
                total = zip_with(output_col, total, lambda acc, x: acc + x)
            df = df.withColumn(output_col, total)
            if not self._only_block:
                df = materialize(df)
                broadcast_trees.unpersist()
        return df

    def prediction_changes(
        self, df: DataFrame, inputs: str, n_inputs: int
    ) -> np.ndarray:
        """Compute :meth:`Trees.prediction_changes` over all rows, collecting only leaf counts."""
        explained = np.zeros(n_inputs)
        for trees in self._blocks():
            broadcast_trees = self._context.broadcast(tuple(trees))
            partial_counts = df.select(inputs).mapInArrow(
                _make_leaf_counter(broadcast_trees), "leaf long, n long"
            )
            leaves, counts = partial_counts.groupBy("leaf").sum("n").toArrow().columns
            leaf_counts = np.bincount(
                leaves.to_numpy(), counts.to_numpy(), len(trees.inputs)
            )
            explained += trees.prediction_changes(leaf_counts, n_inputs)
            broadcast_trees.unpersist()
        return explained

    def _blocks(self) -> Iterator[Trees]:
        for start, end in zip(
            self._first_trees, [*self._first_trees[1:], self.n_trees]
        ):
            yield self._only_block or self._load(start, end)

    def _load(self, start: int, end: int) -> Trees:
        block_df = self._nodes.filter(col("tree_no").between(start, end - 1)).select(
            _NODE_COLUMNS
        )
        sorted_nodes = block_df.toArrow().sort_by(
            [("tree_no", "ascending"), ("node_no", "ascending")]
        )
        _, node_no, inputs, thresholds, left, right, outputs = (
            c.to_numpy() for c in sorted_nodes
        )
        root_offsets = np.arange(len(sorted_nodes)) - node_no
        return Trees(
            roots=np.flatnonzero(node_no == 0),
            inputs=inputs.astype(np.intp),
            values=np.where(inputs == LEAF, outputs, thresholds),
            children=np.column_stack([left, right]) + root_offsets[:, None],
        )


def leaf_indices(broadcast_trees: Broadcast, inputs: str) -> Column:
    """Return the leaf that the ``inputs`` array reaches in each tree, as an offset from its root.

    ``broadcast_trees`` holds the :class:`Trees` arrays, in which each leaf must be its own child.
    """
    driver_trees = Trees(*broadcast_trees.value)
    fits_int16 = (
        np.diff(driver_trees.roots, append=len(driver_trees.inputs)).max()
        <= np.iinfo(np.int16).max
    )

    def find_leaves(arrays: pa.Array) -> pa.Array:
        trees = Trees(*broadcast_trees.value)
        points = to_matrix(arrays)
        indices = np.empty(
            (len(points), len(trees.roots)), np.int16 if fits_int16 else np.int32
        )
        for start in range(0, len(points), _CACHED_POINTS):
            chunk = points[start : start + _CACHED_POINTS]
            row_offsets = np.arange(len(chunk))[:, None] * chunk.shape[1]
            for tree in range(0, len(trees.roots), _CACHED_TREES):
                nodes = roots = trees.roots[tree : tree + _CACHED_TREES]
                while (split_inputs := trees.inputs.take(nodes)).max() != LEAF:
                    go_right = chunk.take(
                        row_offsets + split_inputs
                    ) > trees.values.take(nodes)
                    nodes = trees.children.take(2 * nodes + go_right)
                indices[start : start + len(chunk), tree : tree + len(roots)] = (
                    nodes - roots
                )
        return to_list_array(indices)

    return arrow_udf(find_leaves, "array<smallint>" if fits_int16 else "array<int>")(
        inputs
    )


def cumulative_tree_outputs(broadcast_trees: Broadcast, leaves_col: str) -> Column:
    """Return the cumulative sum of tree outputs, given an array from :func:`leaf_indices`."""

    def cumulative_sum(indices: pa.Array) -> pa.Array:
        trees = Trees(*broadcast_trees.value)
        return to_list_array(
            trees.values.take(trees.roots + to_matrix(indices)).cumsum(axis=1)
        )

    return arrow_udf(cumulative_sum, "array<double>")(leaves_col)


def probability_changes(
    df: DataFrame, broadcast_trees: Broadcast, multipliers: Sequence[float]
) -> DataFrame:
    """Sum the absolute ``change`` in probability per partition, ``position`` and ``multiplier``.

    ``df`` must contain only the input array column, and the tree outputs must sum to log odds.
    """
    factors = sorted(set(map(float, multipliers)))

    def sum_changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees, total = Trees(*broadcast_trees.value), 0
        for batch in batches:
            for chunk in trees.parts(to_matrix(batch.column(0))):
                log_odds, changes = trees.scaled_outputs(chunk, factors)
                baseline = log_odds[:, None, None]
                deltas = 1 / (1 + np.exp(-baseline - changes)) - 1 / (
                    1 + np.exp(-baseline)
                )
                total += np.abs(deltas).sum(axis=0, where=changes != 0)
        if np.ndim(total):
            position, multiplier = np.meshgrid(
                np.arange(len(total)), factors, indexing="ij"
            )
            columns = {"position": position, "multiplier": multiplier, "change": total}
            yield pa.record_batch(
                {name: values.ravel() for name, values in columns.items()}
            )

    return df.mapInArrow(sum_changes, "position long, multiplier double, change double")


def _gather_perturbed_inputs(
    points: np.ndarray,
    starts: np.ndarray,
    cells: np.ndarray,
    new_values: np.ndarray,
    walks: np.ndarray,
    inputs: np.ndarray,
) -> np.ndarray:
    """Gather each traversal's input, substituting its new value at its flat index in ``cells``."""
    flat_indices = starts[walks] + inputs
    return np.where(
        flat_indices == cells[walks], new_values[walks], points.take(flat_indices)
    )


def _make_evaluator(
    broadcast_trees: Broadcast, evaluate: Callable[[Trees, np.ndarray], np.ndarray]
) -> Callable:
    def evaluate_batch(arrays: pa.Array) -> pa.Array:
        trees = Trees(*broadcast_trees.value)
        results = np.concatenate(
            [evaluate(trees, chunk) for chunk in trees.parts(to_matrix(arrays))]
        )
        return to_list_array(results.reshape(len(arrays), -1))

    return evaluate_batch


def _make_leaf_counter(broadcast_trees: Broadcast) -> Callable:
    def count_leaf_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = Trees(*broadcast_trees.value)
        counts = np.zeros(len(trees.inputs), np.int64)
        for batch in batches:
            for chunk in trees.parts(to_matrix(batch.column(0))):
                np.add.at(counts, trees.leaves(chunk).ravel(), 1)
        yield pa.record_batch({"leaf": np.flatnonzero(counts), "n": counts[counts > 0]})

    return count_leaf_rows
