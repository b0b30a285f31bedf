"""The two array routines that run inside tasks: growing one tree, and descending trees.

Nodes are numbered like a heap: the root is 1, and node n sends values below its split to 2n and
the others to 2n + 1.
"""

import math

import numpy as np
import pyarrow as pa

_NODE_SCHEMA = pa.schema(
    {
        "node_no": pa.int64(),
        "is_leaf": pa.bool_(),
        "feature_no": pa.int32(),
        "split_value": pa.float64(),
        "n_samples": pa.int32(),
    }
)


def grow_tree(sample: np.ndarray, random: np.random.Generator) -> pa.Table:
    """Split a sample (rows by features) at random until its rows stand alone.

    Growth stops at the depth of a balanced tree, since only short paths mark an anomaly.
    """
    first_at_depth_limit = 2 ** math.ceil(math.log2(len(sample)))
    nodes = []
    unsplit = [(1, sample.tolist())]
    while unsplit:
        node_no, points = unsplit.pop()
        spans = [
            (no, min(values), max(values)) for no, values in enumerate(zip(*points))
        ]
        varying = [(no, low, high) for no, low, high in spans if low < high]
        if not varying or node_no >= first_at_depth_limit:
            nodes.append((node_no, True, 0, 0.0, len(points)))
            continue
        feature_no, low, high = varying[int(random.random() * len(varying))]
        split = _interpolate_split(low, high, random.random())
        nodes.append((node_no, False, feature_no, split, len(points)))
        unsplit.append(
            (2 * node_no, [point for point in points if point[feature_no] < split])
        )
        unsplit.append(
            (2 * node_no + 1, [point for point in points if point[feature_no] >= split])
        )
    return pa.table(list(zip(*nodes)), schema=_NODE_SCHEMA)


def _interpolate_split(low: float, high: float, fraction: float) -> float:
    # A weighted mean cannot overflow, and the clamp leaves rows on both sides.
    split = low * (1 - fraction) + high * fraction
    return min(high, max(math.nextafter(low, high), split))


def mean_path_length(
    trees: list[dict[str, np.ndarray]], points: np.ndarray
) -> np.ndarray:
    """Average, over the trees, the path length of the leaf that each point reaches.

    A tree maps ``is_leaf``, ``feature_no``, ``split_value`` and ``path_length`` to arrays indexed
    by node number.
    """
    values = points.ravel()
    row_starts = np.arange(len(points)) * points.shape[1]
    total = np.zeros(len(points))
    for tree in trees:
        node = np.ones(len(points), dtype=np.int64)
        while not (arrived := tree["is_leaf"][node]).all():
            goes_right = (
                values[row_starts + tree["feature_no"][node]]
                >= tree["split_value"][node]
            )
            node = np.where(arrived, node, 2 * node + goes_right)
        total += tree["path_length"][node]
    return total / len(trees)
