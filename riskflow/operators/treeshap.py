"""Exact path-dependent TreeSHAP (Lundberg et al., 2020) for MLlib tree ensembles.

The fitted ensemble is saved and its node table read back with Spark; node arrays (sized by
the model, not the data) are shipped with the task function. Each Arrow batch of rows is
explained as a whole in NumPy inside ``mapInPandas``, so rows never leave their partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: Leaves, and array cells, that are worked on at once.
_LEAVES, _CELLS = 4096, 1 << 21
#: Values are looked up by pattern where a leaf has at most so many patterns for each row.
_PATTERNS_PER_ROW = 8


@dataclass
class Tree:
    left: np.ndarray
    right: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    cover: np.ndarray

    def base(self) -> float:
        leaves = self.left < 0
        return float(np.sum(self.value[leaves] * self.cover[leaves]) / self.cover[0])

    def predict(self, x: np.ndarray) -> float:
        j = 0
        while self.left[j] >= 0:
            j = self.left[j] if x[self.feature[j]] <= self.threshold[j] else self.right[j]
        return float(self.value[j])


def forest_trees(spark: SparkSession, model, folder: str) -> tuple[list[Tree], list[float]]:
    """Node arrays of every tree of a saved MLlib forest; leaf value = positive-class share."""
    model.write().save(folder)
    data = spark.read.parquet(f"{folder}/data").select(
        "treeID", F.col("nodeData.id").alias("id"), F.col("nodeData.impurityStats").alias("stats"),
        F.col("nodeData.leftChild").alias("l"), F.col("nodeData.rightChild").alias("r"),
        F.col("nodeData.split.featureIndex").alias("f"),
        F.col("nodeData.split.leftCategoriesOrThreshold").alias("t"))
    weights = {r[0]: r[2] for r in spark.read.parquet(f"{folder}/treesMetadata").collect()}
    by_tree: dict[int, list] = {}
    for r in data.collect():
        by_tree.setdefault(r["treeID"], []).append(r)
    trees, ws = [], []
    for tid in sorted(by_tree):
        rows = sorted(by_tree[tid], key=lambda r: r["id"])
        n = len(rows)
        left = np.full(n, -1, dtype=np.int64)
        right = np.full(n, -1, dtype=np.int64)
        feat = np.zeros(n, dtype=np.int64)
        thr = np.zeros(n)
        val = np.zeros(n)
        cov = np.zeros(n)
        for r in rows:
            i = r["id"]
            stats = np.array(r["stats"], dtype=float)
            total = stats.sum()
            cov[i] = total
            val[i] = stats[1] / total if total > 0 and len(stats) > 1 else 0.0
            if r["l"] >= 0:
                left[i], right[i], feat[i] = r["l"], r["r"], r["f"]
                thr[i] = r["t"][0]
        trees.append(Tree(left, right, feat, thr, val, cov))
        ws.append(float(weights.get(tid, 1.0)))
    return trees, ws


@dataclass
class Leaves:
    """Leaves whose paths test the same number of inputs, one row per leaf and one column per input.

    An input that a path tests several times has one interval (``low`` excluded, ``high`` included) and one ``share``: the
    part of the training rows at its tests that went towards the leaf.
    """
    feature: np.ndarray
    low: np.ndarray
    high: np.ndarray
    share: np.ndarray
    value: np.ndarray


def leaf_tables(trees: list[Tree], weights: list[float]) -> list[Leaves]:
    """All leaves of the ensemble, with their values weighted by their trees, grouped by how many inputs decide."""
    paths: dict[int, list[tuple[dict, float]]] = {}
    total = sum(weights)
    for tree, weight in zip(trees, weights, strict=True):
        waiting: list[tuple[int, dict]] = [(0, {})]
        while waiting:
            node, tests = waiting.pop()
            if tree.left[node] < 0:
                if tests and tree.value[node]:
                    paths.setdefault(len(tests), []).append((tests, tree.value[node] * weight / total))
                continue
            feature, threshold = int(tree.feature[node]), tree.threshold[node]
            low, high, share = tests.get(feature, (-np.inf, np.inf, 1.0))
            for child, interval in ((tree.left[node], (low, min(high, threshold))), (tree.right[node], (max(low, threshold), high))):
                waiting.append((int(child), {**tests, feature: (*interval, share * tree.cover[child] / tree.cover[node])}))
    tables = []
    for found in paths.values():
        low, high, share = np.moveaxis(np.array([list(tests.values()) for tests, _ in found]), 2, 0)
        tables.append(Leaves(np.array([list(tests) for tests, _ in found]), low, high, share, np.array([v for _, v in found])))
    return tables


def quadrature(inputs: int) -> tuple[np.ndarray, np.ndarray]:
    """Points between 0 and 1, and their weights, that integrate a product of ``inputs - 1`` linear factors exactly."""
    points, weights = np.polynomial.legendre.leggauss((inputs + 1) // 2)
    return (points + 1) / 2, weights / 2


def pattern_values(share: np.ndarray, value: np.ndarray) -> np.ndarray:
    """What every input gains from a leaf, for each of the patterns in which a row can meet the leaf's intervals.

    The result has one table per leaf, with a row per input and a column per pattern; bit j of a pattern says whether
    input j lies in its interval. The inputs are halved: each half has few patterns, and a matrix product joins them.
    """
    points, weights = quadrature(share.shape[1])

    def half(share: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        met = np.arange(1 << share.shape[1]) >> np.arange(share.shape[1])[:, None] & 1
        factors = share[:, :, None, None] * (1 - points[:, None]) + met[:, None] * points[:, None]
        product = factors.prod(axis=1, keepdims=True)
        return product, product / factors * (met - share[:, :, None])[:, :, None]

    middle = share.shape[1] // 2
    (low, low_gains), (high, high_gains) = half(share[:, :middle]), half(share[:, middle:])
    scale = weights[:, None] * value[:, None, None, None]
    tables = [(high * scale).swapaxes(2, 3) @ low_gains, high_gains.swapaxes(2, 3) @ (low * scale)]
    return np.concatenate(tables, axis=1).reshape(*share.shape, -1)


def _add_by_pattern(result: np.ndarray, leaves: Leaves, columns: np.ndarray) -> None:
    """Add the values of all leaves to ``result``, looked up by pattern; both arrays have a row per input."""
    n, inputs = leaves.feature.shape
    bits = (1 << np.arange(inputs)).astype("float32")
    step = max(1, _CELLS // (inputs << inputs))
    for start in range(0, n, step):
        tables = pattern_values(leaves.share[start:start + step], leaves.value[start:start + step])
        for leaf, table in enumerate(tables, start):
            feature = leaves.feature[leaf]
            values = columns[feature]
            inside = (values > leaves.low[leaf, :, None]) & (values <= leaves.high[leaf, :, None])
            result[feature] += table.take((bits @ inside.astype("float32")).astype(np.intp), axis=1)


def _add_by_row(result: np.ndarray, leaves: Leaves, rows: np.ndarray) -> None:
    """Add the values of all leaves to ``result``, worked out for every row; both arrays have a column per input."""
    n, inputs = leaves.feature.shape
    points, weights = quadrature(inputs)
    unknown = leaves.share[:, :, None] * (1 - points)
    for start in range(0, n, _LEAVES):
        part = slice(start, start + _LEAVES)
        feature = leaves.feature[part]
        step = max(1, _CELLS // (feature.size * len(points)))
        for at in range(0, len(rows), step):
            values = rows[at:at + step, feature]
            inside = (values > leaves.low[part]) & (values <= leaves.high[part])
            factors = unknown[part] + inside[..., None] * points
            others = (factors.prod(axis=2, keepdims=True) / factors) @ weights
            gains = (inside - leaves.share[part]) * others * leaves.value[part][:, None]
            cells = np.arange(len(values))[:, None] * rows.shape[1] + feature.ravel()
            result[at:at + step] += np.bincount(cells.ravel(), gains.ravel(), len(values) * rows.shape[1]) \
                .reshape(len(values), -1)


def shapley_values(tables: list[Leaves], rows: np.ndarray) -> np.ndarray:
    """Path-dependent Shapley values of every row and input.

    A leaf counts for a set of known inputs as the product of 1 or 0 for each known one (does the row lie in its interval?) and
    of the training share for each unknown one. The Shapley value of such a product is an integral over the chance ``t`` of
    an input to be known; the integrand is a polynomial in ``t``, for which a few Gauss-Legendre points give the exact integral.

    Rows that lie in the same intervals of a leaf have the same values, so these are worked out once per pattern of intervals
    unless a leaf has far more patterns than there are rows.
    """
    result, by_input = np.zeros(rows.shape), np.zeros(rows.shape[::-1])
    columns = np.ascontiguousarray(rows.T)
    for leaves in tables:
        if 1 << leaves.feature.shape[1] <= _PATTERNS_PER_ROW * len(rows):
            _add_by_pattern(by_input, leaves, columns)
        else:
            _add_by_row(result, leaves, rows)
    return result + by_input.T


def explain(df: DataFrame, trees: list[Tree], weights: list[float], features: list[str],
            key: str = "stay_id") -> DataFrame:
    """(key, position, feature, contribution, base) for every row and input; a missing input counts as 0."""
    tables = leaf_tables(trees, weights)
    base = sum(w * t.base() for t, w in zip(trees, weights, strict=True)) / sum(weights)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            values = shapley_values(tables, np.nan_to_num(pdf[features].to_numpy(dtype="float64", na_value=np.nan), nan=0.0))
            yield pd.DataFrame({key: np.repeat(pdf[key].to_numpy(), len(features)),
                                "position": np.tile(np.arange(len(features), dtype="int32"), len(pdf)),
                                "feature": np.tile(np.array(features, dtype=object), len(pdf)),
                                "contribution": values.ravel(), "base": base})
    schema = f"{key} long, position int, feature string, contribution double, base double"
    return df.select(key, *features).mapInPandas(run, schema)
