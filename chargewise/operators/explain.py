"""Exact shares of a prediction: how much each input raises or lowers it.

With some inputs of a stay known and the others left open, the model's expected prediction is
its mean over all stays whose known inputs are replaced by the stay's. An input's share is the
mean change of that expectation when the input becomes known, over all orders (Shapley value).

No stay is paired with another for this. A leaf of a tree is reached if each input satisfies the
leaf's tests on it, so what counts of the other stays is, per leaf, how many satisfy the tests on
which inputs: 16 numbers for four inputs. They are summed once over the distinct inputs."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargewise.operators.model import trees_of


@dataclass
class Leaves:
    """The tests of all trees (``feature`` in ``left[i]`` or at most ``threshold[i]`` goes left) and,
    per leaf and input, how often a test must go left or right."""

    feature: np.ndarray
    threshold: np.ndarray
    left: list[np.ndarray | None]
    goes_left: np.ndarray
    goes_right: np.ndarray
    value: np.ndarray
    inputs: int

    @classmethod
    def of(cls, model: PipelineModel, owner: Sequence[int]) -> Leaves:
        """``owner`` names the input to which each slot of the feature vector belongs."""
        tests: list[tuple[int, float, np.ndarray | None]] = []
        paths: list[tuple[float, list[tuple[int, bool]]]] = []
        ensemble = trees_of(model)

        def walk(node, weight: float, path: list[tuple[int, bool]]) -> None:
            if node.getClass().getSimpleName() == "LeafNode":
                paths.append((weight * node.prediction(), path))
                return
            split = node.split()
            if split.getClass().getSimpleName() == "ContinuousSplit":
                tests.append((split.featureIndex(), split.threshold(), None))
            else:
                tests.append((split.featureIndex(), np.nan, np.array(list(split.leftCategories()))))
            at = len(tests) - 1
            walk(node.leftChild(), weight, [*path, (at, True)])
            walk(node.rightChild(), weight, [*path, (at, False)])

        for tree, weight in zip(ensemble.trees, ensemble.treeWeights):
            walk(tree._call_java("rootNode"), weight, [])
        inputs = max(owner) + 1
        needs = np.zeros((2, len(tests), len(paths) * inputs), np.float32)
        for leaf, (_, path) in enumerate(paths):
            for at, left in path:
                needs[0 if left else 1, at, leaf * inputs + owner[tests[at][0]]] += 1
        feature, threshold, left = zip(*tests) if tests else ((), (), ())
        return cls(np.array(feature, int), np.array(threshold), list(left), *needs, np.array([v for v, _ in paths]), inputs)

    def satisfied(self, features: np.ndarray) -> np.ndarray:
        """Per row and leaf, the inputs (as bits) that satisfy the leaf's tests on them."""
        x = features[:, self.feature]
        left = x <= self.threshold
        for i, values in enumerate(self.left):
            if values is not None:
                left[:, i] = np.isin(x[:, i], values)
        failed = (~left).astype(np.float32) @ self.goes_left + left.astype(np.float32) @ self.goes_right
        return (failed.reshape(len(x), len(self.value), self.inputs) == 0) @ (1 << np.arange(self.inputs))

    def expectations(self, counts: np.ndarray) -> np.ndarray:
        """From how many rows satisfy which inputs of a leaf (``counts``, leaf by bits): what a leaf
        adds to the expected prediction, per set of known inputs, if these satisfy its tests."""
        sets = np.arange(1 << self.inputs)
        covers = (sets[:, None] & sets[None, :]) == sets[None, :]  # satisfied, needed
        return self.value[:, None] * (counts @ covers)[:, sets[::-1]] / counts.sum(axis=1, keepdims=True)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            yield part, part.column("_features").flatten().to_numpy().reshape(part.num_rows, -1)


def explain_predictions(stays: DataFrame, model: PipelineModel, inputs: Sequence[str]) -> DataFrame:
    """``stays`` with ``prediction``, ``base``, the mean prediction over all of them, and ``parts``,
    an array with the share of each input; base and parts add up to the prediction. ``inputs`` are
    the columns of the model in the order of its feature vector, the numeric one first.

    Stays alike in all inputs are explained once. A NULL or unseen category is an input like others."""
    encoders = PipelineModel(stages=model.stages[:-1])
    labels = next(s for s in model.stages if hasattr(s, "labelsArray")).labelsArray
    width = trees_of(model).numFeatures
    owner = [0, *[i for i, values in enumerate(labels, 1) for _ in values]]
    if len(owner) != width:
        raise ValueError(f"the model has {width} feature slots, its encoders {len(owner)}")
    leaves = Leaves.of(model, owner)
    n_leaf = len(leaves.value)
    kinds = stays.groupBy(*inputs).agg(F.count("*").alias("_rows"))
    encoded = encoders.transform(kinds).select(*inputs, "_rows", vector_to_array("features").alias("_features"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_leaf << leaves.inputs)
        for part, features in _slices(batches):
            cell = (np.arange(n_leaf) << leaves.inputs) + leaves.satisfied(features)
            rows = np.repeat(part.column("_rows").to_numpy().astype(float), n_leaf)
            total += np.bincount(cell.ravel(), rows, minlength=len(total))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["cell", "n"])

    counts = np.zeros(n_leaf << leaves.inputs)
    cells = encoded.select("_rows", "_features").mapInArrow(counted, "cell long, n double")
    for row in cells.groupBy("cell").agg(F.sum("n").alias("n")).collect():  # at most 16 per leaf
        counts[row["cell"]] = row["n"]
    if not counts.any():
        return stays.select("*", *[F.lit(None).cast("double").alias(c) for c in ("prediction", "base")], F.lit(None).cast("array<double>").alias("parts"))
    adds = leaves.expectations(counts.reshape(n_leaf, -1))
    k = leaves.inputs
    weight = [factorial(s) * factorial(k - 1 - s) / factorial(k) for s in range(k)]

    def explained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, features in _slices(batches):
            found = leaves.satisfied(features)
            expected = np.stack([((found & s) == s) @ adds[:, s] for s in range(1 << k)], axis=1)
            shares = np.zeros((len(features), k))
            for s in range(1 << k):
                for i in range(k):
                    if not s >> i & 1:
                        shares[:, i] += weight[s.bit_count()] * (expected[:, s | 1 << i] - expected[:, s])
            parts = pa.ListArray.from_arrays(pa.array(np.arange(0, shares.size + 1, k), pa.int32()), pa.array(shares.ravel()))
            columns = [*[part.column(c) for c in inputs], pa.array(expected[:, -1]), pa.array(expected[:, 0]), parts]
            yield pa.RecordBatch.from_arrays(columns, [*inputs, "prediction", "base", "parts"])

    types = ", ".join(f"{c} {stays.schema[c].dataType.simpleString()}" for c in inputs)
    known = encoded.select(*inputs, "_features").mapInArrow(explained, f"{types}, prediction double, base double, parts array<double>")
    renamed = known.select(*[F.col(c).alias(f"_{c}") for c in inputs], "prediction", "base", "parts")
    alike = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in inputs]
    return stays.join(renamed, alike).drop(*[f"_{c}" for c in inputs])
