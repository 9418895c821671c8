"""Trees in a form that tasks apply to many users at once, where each tree's own output matters."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class Tree:
    """A tree's `weight` in its model, and one list per property of its nodes.

    Nodes are numbered from the root, each before its children and left before right. A leaf has no
    `feature`.
    """

    weight: float
    feature: list[int | None]
    threshold: list[float]
    left: list[int]
    right: list[int]
    value: list[float]

    def add_leaf(self, value: float) -> int:
        """Add a node without children, and return its number."""
        lists = self.feature, self.threshold, self.left, self.right, self.value
        for own, entry in zip(lists, (None, 0, -1, -1, value)):
            own.append(entry)
        return len(self.value) - 1

    def leaves(self, inputs: list[np.ndarray]) -> np.ndarray:
        """The node that each user ends in, given one array of values for each input."""
        number = np.min_scalar_type(len(self.value)).type
        return np.broadcast_to(self._leaves_under(0, inputs, number), len(inputs[0]))

    def effects(self, n_inputs: int) -> np.ndarray:
        """For each node, how far the splits on each input moved the value on the way down to it."""
        effects = np.zeros((len(self.value), n_inputs))
        for node, feature in enumerate(self.feature):
            for child in () if feature is None else (self.left[node], self.right[node]):
                effects[child] = effects[node]
                effects[child, feature] += self.value[child] - self.value[node]
        return effects

    def _leaves_under(
        self, node: int, inputs: list[np.ndarray], number: type
    ) -> np.ndarray:
        if self.feature[node] is None:
            return number(node)
        left = self._leaves_under(self.left[node], inputs, number)
        right = self._leaves_under(self.right[node], inputs, number)
        values = inputs[self.feature[node]]
        goes_right = values > values.dtype.type(self.threshold[node])
        return left + goes_right.view(np.uint8) * (right - left)


def rounded_down(thresholds: np.ndarray) -> np.ndarray:
    """Single-precision thresholds that divide single-precision inputs exactly as these do."""
    nearest = thresholds.astype(np.float32)
    return np.where(
        nearest > thresholds, np.nextafter(nearest, np.float32("-inf")), nearest
    )


def input_arrays(users: pa.Table) -> list[np.ndarray]:
    """One array for each field of the users' `inputs`."""
    return [column.to_numpy() for column in users["inputs"].flatten()]


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], rows: int
) -> Iterator[pa.Table]:
    """Consecutive batches, joined until they have so many rows."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= rows:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)
