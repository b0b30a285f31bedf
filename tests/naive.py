"""Unoptimized plain-Python reference implementations of the quality checks and the model."""

import json
import math
import random
from collections import defaultdict

import numpy as np

FIELDS = (
    "transaction_id",
    "customer_id",
    "amount",
    "payment_method",
    "location",
    "transaction_timestamp",
    "status",
)


def schema_error(text: str | None) -> str | None:
    """Return the payload's schema error, if any, using Python's strict JSON parser."""
    try:
        document = json.loads(text or "")
    except ValueError:
        document = None
    if not isinstance(document, dict):
        return "Malformed JSON"
    violations = {
        "Missing": set(FIELDS) - set(document),
        "Unexpected": set(document) - set(FIELDS),
    }
    errors = (
        f"{kind} fields: {', '.join(sorted(keys))}"
        for kind, keys in violations.items()
        if keys
    )
    return next(errors, None)


def fields(text: str | None) -> tuple:
    """Parse the seven fields of a double-quoted JSON payload, ignoring any trailing text."""
    try:
        document, _ = json.JSONDecoder().raw_decode((text or "").lstrip(" \t\r\n"))
    except ValueError:
        document = None
    if not isinstance(document, dict):
        document = {}
    return tuple(_coerce_value(name, document.get(name)) for name in FIELDS)


def _coerce_value(name: str, value):
    if name == "amount":
        return float(value) if type(value) in (int, float) else None
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def is_finite(value: float | None) -> bool:
    return value is not None and math.isfinite(value)


def expected_depth(size: int) -> float:
    if size <= 2:
        return float(size == 2)
    return 2 * (math.log(size - 1) + 0.5772156649) - 2 * (size - 1) / size


class NaiveForest:
    """Reference Isolation Forest implementation.

    Each tree maps node numbers to ``(feature_no, split, n_samples)``. A leaf's split is ``None``.
    """

    def __init__(self, trees: list[dict], sample_size: int):
        self.trees = trees
        self.sample_size = sample_size

    @classmethod
    def grow(
        cls,
        points: list[tuple],
        n_trees: int = 100,
        sample_size: int = 256,
        seed: int = 7,
    ):
        rng = random.Random(seed)
        size = min(sample_size, len(points))
        max_depth = math.ceil(math.log2(size))
        return cls(
            [
                _build_tree(rng.sample(points, size), 1, max_depth, rng)
                for _ in range(n_trees)
            ],
            size,
        )

    @classmethod
    def of_nodes(cls, nodes: list[dict], sample_size: int):
        trees = defaultdict(dict)
        for node in nodes:
            split = None if node["is_leaf"] else node["split_value"]
            node_tuple = node.get("feature_no", 0), split, node["n_samples"]
            trees[node["tree_no"]][node["node_no"]] = node_tuple
        return cls(list(trees.values()), sample_size)

    def score(self, *point: float | None) -> float | None:
        if any(value is None or math.isnan(value) for value in point):
            return None
        lengths = [_path_length(tree, point) for tree in self.trees]
        return 2 ** (
            -math.fsum(lengths) / len(lengths) / expected_depth(self.sample_size)
        )


def _build_tree(
    points: list[tuple], node_no: int, remaining_depth: int, rng: random.Random
) -> dict:
    splittable_features = [
        i for i, values in enumerate(zip(*points)) if min(values) < max(values)
    ]
    if not splittable_features or remaining_depth == 0:
        return {node_no: (0, None, len(points))}
    feature = rng.choice(splittable_features)
    values = [point[feature] for point in points]
    split = rng.uniform(min(values), max(values))
    left_points = [point for point in points if point[feature] < split]
    right_points = [point for point in points if point[feature] >= split]
    return (
        {node_no: (feature, split, len(points))}
        | _build_tree(left_points, 2 * node_no, remaining_depth - 1, rng)
        | _build_tree(right_points, 2 * node_no + 1, remaining_depth - 1, rng)
    )


def _path_length(tree: dict, point: tuple) -> float:
    node_no, depth = 1, 0
    while True:
        feature, split, n_samples = tree[node_no]
        if split is None:
            return depth + expected_depth(n_samples)
        node_no = 2 * node_no + (point[feature] >= split)
        depth = depth + 1


def threshold(scored_rows: list[dict]) -> float:
    """Return the interpolated 95th percentile of ``score``, weighted by ``n_rows`` if present."""
    weights = [row.get("n_rows", 1) for row in scored_rows]
    return float(
        np.percentile(np.repeat([row["score"] for row in scored_rows], weights), 95)
    )
