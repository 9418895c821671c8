"""Exact ranking metrics for many boosting rounds at once, without a Spark row per user and round.

Each task sorts its partition's scores, counts ties, and range-partitions them into slices with
roughly equal user counts. Spark groups the packed rows by round and slice. Each packed row also
records how many users in its batch score above the slice, so slices can be evaluated independently
and then summed to give a round's metrics.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from decimal import Decimal
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.numbers import safe_divide
from ebbwatch.model.tree_arrays import Tree, coalesce_batches, input_arrays

_USERS_AT_ONCE = 60_000
_USERS_PER_SLICE = 500_000
_DRAWS_PER_SLICE = 100
# Precisions are summed in fixed point (units of 1 / _STEP ** 2), so sums are order-independent.
_STEP = 2**30

_PARTS = (
    "round long, slice long, churn_label long, above long, keys binary, counts binary"
)
_SUMS = "round long, positives long, negatives long, twice_losses long, precisions decimal(38, 0)"


def pack_round_scores(
    users: DataFrame, count: int, trees: Sequence[Tree], after: int
) -> DataFrame:
    """Score users in each round past `after`, packing scores by `round`, `slice` and `churn_label`.

    `users` has `count` rows with columns `churn_label` and `inputs`. Slice boundaries are estimated
    from a sample. They balance the load and do not affect the metrics.
    """
    boundaries = [np.zeros(0)] * (len(trees) - after)
    if count > _USERS_PER_SLICE:
        sample = users.sample(_DRAWS_PER_SLICE / _USERS_PER_SLICE, seed=0).toArrow()
        stride = slice(_DRAWS_PER_SLICE, None, _DRAWS_PER_SLICE)
        boundaries = [
            np.unique(np.sort(keys)[stride]) for keys in _keys(sample, trees, after)
        ]
    return users.mapInArrow(partial(_pack_scores, trees, after, boundaries), _PARTS)


def metrics_by_round(packed_df: DataFrame) -> DataFrame:
    """Compute `auc` and `average_precision` per `round` from the output of `pack_round_scores`.

    Both metrics match their definitions in `ranking_metrics`.
    """
    n_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    precision_sum = F.sum("precisions").cast("double") / _STEP**2
    return (
        packed_df.groupBy("round", "slice")
        .applyInArrow(_evaluate_slice, _SUMS)
        .groupBy("round")
        .agg(
            safe_divide(n_pairs - F.sum("twice_losses") / 2, n_pairs).alias("auc"),
            safe_divide(precision_sum, F.sum("positives")).alias("average_precision"),
        )
    )


def _keys(users: pa.Table, trees: Sequence[Tree], after: int) -> Iterator[np.ndarray]:
    """Yield the margins for each round past `after`, negated so that the highest sorts first."""
    inputs = input_arrays(users)
    margins = np.zeros(len(users))
    for round_num, tree in enumerate(trees, 1):
        margins += np.multiply(tree.weight, tree.value).take(tree.leaves(inputs))
        if round_num > after:
            yield -margins


def _pack_scores(
    trees: Sequence[Tree],
    after: int,
    bounds: list[np.ndarray],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for users in coalesce_batches(batches, _USERS_AT_ONCE):
        labels = users["churn_label"].to_numpy()
        indices_by_label = [np.flatnonzero(labels == label) for label in (0, 1)]
        rounds = enumerate(zip(_keys(users, trees, after), bounds), after + 1)
        for round_num, (keys, edges) in rounds:
            for label, indices in enumerate(indices_by_label):
                distinct, counts = np.unique(keys[indices], return_counts=True)
                cuts, slices = np.searchsorted(distinct, edges), np.arange(
                    len(edges) + 1
                )
                yield pa.record_batch(
                    {
                        "round": np.full_like(slices, round_num),
                        "slice": slices,
                        "churn_label": np.full_like(slices, label),
                        "above": np.append(0, np.cumsum(counts))[np.append(0, cuts)],
                        "keys": [part.tobytes() for part in np.split(distinct, cuts)],
                        "counts": [
                            part.astype("<i4").tobytes()
                            for part in np.split(counts, cuts)
                        ],
                    }
                )


def _merge_label_counts(group: pa.Table, label: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a label's sorted distinct keys in a slice and its cumulative user counts.

    The counts have one entry before each key and a final entry after the last key.
    """
    label_rows = group.filter(group["churn_label"].to_numpy() == label)
    keys = np.frombuffer(b"".join(label_rows["keys"].to_pylist()))
    counts = np.frombuffer(b"".join(label_rows["counts"].to_pylist()), "<i4")
    order = np.argsort(keys, kind="stable")
    run_ends = np.flatnonzero(np.diff(keys[order], append=np.inf))
    cum_counts = np.cumsum(counts[order], dtype=np.int64)[run_ends]
    return keys[order[run_ends]], sum(label_rows["above"].to_pylist()) + np.append(
        0, cum_counts
    )


def _evaluate_slice(group: pa.Table) -> pa.Table:
    """Compute one slice's partial sums for AUC and average precision.

    A positive-negative pair counts as one loss if the negative scores higher, and half if tied.
    """
    (pos_keys, tp), (neg_keys, fp) = _merge_label_counts(group, 1), _merge_label_counts(
        group, 0
    )
    fp_gt, fp_ge = (
        fp[np.searchsorted(neg_keys, pos_keys, side)] for side in ("left", "right")
    )
    positives = np.diff(tp)
    precision_sum = _exact_sum(positives * (tp[1:] / (tp[1:] + fp_ge)))
    return pa.table(
        {
            "round": group["round"][:1],
            "positives": [tp[-1] - tp[0]],
            "negatives": [fp[-1] - fp[0]],
            "twice_losses": [positives @ (fp_gt + fp_ge)],
            "precisions": pa.array([Decimal(precision_sum)], pa.decimal128(38, 0)),
        }
    )


def _exact_sum(terms: np.ndarray) -> int:
    total = 0
    for _ in range(3):
        integer_parts = terms.astype(np.int64)
        total = total * _STEP + int(integer_parts.sum())
        terms = (terms - integer_parts) * _STEP
    return total
