"""Naive reference implementations of computations that cannot be expressed in SQL."""

from datetime import datetime, timedelta
from itertools import combinations
from math import comb


def coalition_value(
    model: dict, features: dict, coalition: set[str] | None = None
) -> float:
    """Return a stored model's output given only the features in ``coalition`` (default: all)."""
    feature_names = model["feature_names"]
    scaler_params = zip(feature_names, model["scaler_mean"], model["scaler_scale"])
    scaled = [(features[name] - mean) / scale for name, mean, scale in scaler_params]
    feature_mask = [coalition is None or name in coalition for name in feature_names]
    nodes = {(node["tree_no"], node["node_no"]): node for node in model["nodes"]}

    def evaluate_node(node: dict) -> float:
        if node.get("leaf_value") is not None:
            return node["leaf_value"]
        left, right = (
            nodes[node["tree_no"], node[side]] for side in ("left_no", "right_no")
        )
        if feature_mask[node["feature_no"]]:
            return evaluate_node(
                left if scaled[node["feature_no"]] <= node["threshold"] else right
            )
        return (
            left["cover"] * evaluate_node(left) + right["cover"] * evaluate_node(right)
        ) / node["cover"]

    tree_sum = sum(
        evaluate_node(node) for node in model["nodes"] if node["node_no"] == 0
    )
    linear_sum = sum(
        w * z
        for w, z, included in zip(model["coefficients"], scaled, feature_mask)
        if included
    )
    return model["intercept"] + linear_sum + model["tree_weight"] * tree_sum


def shapley_values(model: dict, features: dict) -> dict[str, float]:
    """Compute each feature's Shapley value from its marginal contribution to every coalition."""
    names = model["feature_names"]
    coalitions = [
        frozenset(c)
        for size in range(len(names) + 1)
        for c in combinations(names, size)
    ]
    values = {
        coalition: coalition_value(model, features, coalition)
        for coalition in coalitions
    }
    return {
        name: sum(
            (values[subset | {name}] - values[subset])
            / (len(names) * comb(len(names) - 1, len(subset)))
            for subset in coalitions
            if name not in subset
        )
        for name in names
    }


def expected_fired_ids(
    events: list[tuple[int, object, datetime]], cooldown: timedelta
) -> set[int]:
    """Return the IDs of (id, key, time) events that fire, in input order with per-key cooldown."""
    last_fired_at, fired_ids = {}, set()
    for event_id, key, ts in events:
        if key not in last_fired_at or ts - last_fired_at[key] > cooldown:
            last_fired_at[key] = ts
            fired_ids.add(event_id)
    return fired_ids
