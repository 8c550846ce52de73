"""Single-machine reference implementations used to validate the Spark jobs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np


def find_connected_components(edges: Iterable[Sequence]) -> set[frozenset]:
    """Return the connected components of a graph given as an edge list."""
    component_by_node = {}
    for src, dst in edges:
        smaller, larger = sorted(
            (component_by_node.setdefault(node, {node}) for node in (src, dst)), key=len
        )
        if smaller is not larger:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return {
        frozenset(component)
        for component in {id(c): c for c in component_by_node.values()}.values()
    }


def solve_ridge_effects(
    observations: list[tuple[str, str, float]], penalty: float
) -> list[tuple]:
    """Estimate seller and state effects by solving the full ridge regression normal equations."""
    if not observations:
        return []
    level_pairs = [
        (("seller", seller), ("state", state)) for seller, state, _ in observations
    ]
    levels = sorted({level for pair in level_pairs for level in pair})
    design = np.array(
        [[level in pair for level in levels] for pair in level_pairs], dtype=float
    )
    days = np.array([outcome for _, _, outcome in observations])
    normal_matrix = design.T @ design + penalty * np.eye(len(levels))
    effects = np.linalg.solve(normal_matrix, design.T @ (days - days.mean()))
    return [
        (*level, int(column.sum()), column @ days / column.sum(), days.mean() + effect)
        for level, column, effect in zip(levels, design.T, effects)
    ]


def area_under_roc(labels: Sequence[bool], scores: Sequence[float]) -> float:
    """Compute ROC AUC as the probability that a positive outscores a negative, counting ties as 0.5."""
    labels, scores = np.array(labels), np.array(scores)
    negative_scores = np.sort(scores[~labels])
    doubled_ranks = sum(
        np.searchsorted(negative_scores, scores[labels], side)
        for side in ("left", "right")
    )
    return doubled_ranks.mean() / 2 / len(negative_scores)


def is_within_rank_error(
    values: Sequence[float], estimate: float, quantile: float, relative_error: float
) -> bool:
    """Check that ``estimate`` occurs in ``values`` at a rank within ``relative_error * n + 1`` of ``quantile * n``."""
    ranks = [rank for rank, value in enumerate(sorted(values), 1) if value == estimate]
    return any(
        abs(rank - quantile * len(values)) <= relative_error * len(values) + 1
        for rank in ranks
    )
