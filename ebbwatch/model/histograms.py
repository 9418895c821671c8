"""Feature binning (one byte per value), node histograms and split gains for boosted trees."""

from __future__ import annotations

import gc
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from ebbwatch.model.tree_arrays import Tree, coalesce_batches, input_arrays

PACKED = "bins binary, labels binary, keys binary"
# With many small blocks, a task often stalls on the last one. Much larger blocks aggregate slower.
_ROWS_PER_BLOCK = 100_000
_MANY_OBJECTS = 20_000

# A batch of rows: (bin indices per feature, labels, random sampling keys, margins).
Block = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
# A sparse histogram: flat indices of non-empty (node, feature, bin) cells, row counts per label and
# residual sums. Many cells are empty in deep levels, and smaller task results transfer faster.
Histogram = tuple[np.ndarray, np.ndarray, np.ndarray]


def compute_bin_edges(
    values: np.ndarray, weights: np.ndarray, max_bins: int
) -> np.ndarray:
    """Return edges, at midpoints between adjacent values, for bins of roughly equal weight."""
    distinct, inverse = np.unique(values.astype(float), return_inverse=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= max_bins:
        return midpoints
    cumsum = np.cumsum(np.bincount(inverse, weights))
    steps = np.arange(1, max_bins)
    nearest = np.searchsorted(
        (cumsum[:-1] + cumsum[1:]) / 2, steps * cumsum[-1] / max_bins
    )
    # Shift duplicate edges caused by a frequent value to the next distinct values.
    edge_indices = np.maximum.accumulate(nearest - steps) + steps
    return midpoints[edge_indices[edge_indices < len(midpoints)]]


def pack(
    edges: list[np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bin `inputs` and serialize them with `churn_label` and `key`, one `PACKED` row per block."""
    for batch in coalesce_batches(batches, _ROWS_PER_BLOCK):
        labels = batch["churn_label"].to_numpy()
        if not np.isin(labels, (0, 1)).all():
            raise ValueError("churn_label must be 0 or 1 in every row")
        bins = map(np.searchsorted, edges, input_arrays(batch))
        yield pa.record_batch(
            {
                "bins": [
                    b"".join(column.astype(np.uint8).tobytes() for column in bins)
                ],
                "labels": [labels.astype(np.uint8).tobytes()],
                "keys": [batch["key"].to_numpy().astype("<u4").tobytes()],
            }
        )


def unpack(packed: Sequence[bytes]) -> Block:
    """Deserialize a `PACKED` row into a block with margins initialized to zero."""
    bins, labels, keys = map(np.frombuffer, packed, (np.uint8, np.uint8, "<u4"))
    return bins.reshape(-1, len(labels)), labels, keys, np.zeros(len(labels))


def add_trees(trees: Sequence[Tree], blocks: Iterator[Block]) -> Iterator[Block]:
    """Add the outputs of `trees` to each block's margins. Tree thresholds must be bin indices."""
    return (_update_margins(trees, block) for block in blocks)


def node_histograms(
    blocks: Iterator[Block],
    *,
    tree: Tree,
    nodes: list[int],
    pending: Sequence[Tree],
    is_first: bool,
    scramble: int,
    row_sample: float,
    class_weights: np.ndarray,
    unit: float,
    n_inputs: int,
    n_bins: int,
) -> Iterator[Histogram]:
    """Aggregate label counts and weighted residuals of sampled rows by node, feature and bin.

    `pending` holds completed trees not yet included in the margins. `scramble` is an odd hash
    multiplier that determines which keys are sampled. Residuals are quantized to integer multiples
    of `unit`, so their sums are order-independent.
    """
    _freeze_gc()
    node_slots = np.full(len(tree.value), -1, np.int16)
    node_slots[nodes] = range(len(nodes))
    n_cells = 2 * len(nodes) * n_bins
    max_hash = np.uint32(row_sample * (2**32 - 1))
    counts, sums = np.zeros((n_inputs, n_cells), np.int64), np.zeros(
        (n_inputs, n_cells)
    )
    for block in blocks:
        bins, _, keys, _ = block
        row_slots = node_slots.take(tree.leaves(bins))
        sample = np.flatnonzero(
            (row_slots >= 0) & (keys * np.uint32(scramble) <= max_hash)
        )
        bins, labels, _, margins = _update_margins(
            pending, [arr.take(sample, -1) for arr in block]
        )
        signs = 2.0 * labels - 1
        with np.errstate(over="ignore"):
            residuals = (
                signs if is_first else 4 * signs / (1 + np.exp(2 * signs * margins))
            )
        weighted_residuals = np.rint(residuals * (class_weights / unit).take(labels))
        cell_offsets = (
            labels.astype(np.intp) * len(nodes) + row_slots[sample]
        ) * n_bins
        for feature, feature_bins in enumerate(bins):
            cells = cell_offsets + feature_bins
            counts[feature] += np.bincount(cells, minlength=n_cells)
            sums[feature] += np.bincount(cells, weighted_residuals, n_cells)
    counts, sums = (
        arr.reshape(n_inputs, 2, len(nodes), n_bins)
        .transpose(1, 2, 0, 3)
        .reshape(2, -1)
        for arr in (counts, sums)
    )
    yield _to_sparse_histogram(counts, sums.sum(0) * unit)


def in_all_cells(n_cells: int, histograms: Sequence[Histogram]) -> np.ndarray:
    """Sum sparse histograms into a dense array of label counts and residual sums per cell."""
    cells, counts, residuals = (
        np.concatenate(arrays, -1) for arrays in zip(*histograms)
    )
    return np.array(
        [np.bincount(cells, stat, n_cells) for stat in (*counts, residuals)], float
    )


def added(n_cells: int, *histograms: Histogram) -> Histogram:
    """Merge several `node_histograms` results into one sparse histogram."""
    sums = in_all_cells(n_cells, histograms)
    return _to_sparse_histogram(sums[:2].astype(np.int64), sums[2])


def compute_split_gains(
    cumsum: np.ndarray, class_weights: np.ndarray, min_rows: int
) -> np.ndarray:
    """Return the reduction in a node's weighted residual variance for a split after each bin.

    `cumsum` holds both label counts and the residual sums, accumulated over bins. A split with
    fewer than `min_rows` rows on either side has zero gain.
    """
    sides = np.stack([cumsum, cumsum[..., -1:] - cumsum], axis=1)
    weights = class_weights[0] * sides[0] + class_weights[1] * sides[1]
    with np.errstate(divide="ignore", invalid="ignore"):
        left_mean, right_mean = sides[2] / weights
        gains = weights.prod(0) * ((left_mean - right_mean) / weights.sum(0)) ** 2
    return np.where((sides[0] + sides[1]).min(0) >= min_rows, gains, 0)


def _to_sparse_histogram(counts: np.ndarray, residuals: np.ndarray) -> Histogram:
    cells = np.flatnonzero(counts.any(0)).astype(np.min_scalar_type(len(residuals)))
    return (
        cells,
        counts[:, cells].astype(np.min_scalar_type(counts.max())),
        residuals[cells],
    )


def _update_margins(trees: Sequence[Tree], block: Block) -> Block:
    bins, labels, keys, margins = block
    for tree in trees:
        margins = margins + np.multiply(tree.weight, tree.value).take(tree.leaves(bins))
    return bins, labels, keys, margins


def _freeze_gc() -> None:
    """Exclude a worker's loaded modules from the garbage collection that runs after each task.

    Traversing them takes longer than building the histograms for a tree level.
    """
    if len(gc.get_objects()) > _MANY_OBJECTS:
        gc.collect()
        gc.freeze()
