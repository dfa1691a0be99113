"""Brute-force reference implementations of the library's distributed algorithms."""

from collections import defaultdict

import numpy as np


def connected_components(nodes, memberships) -> set[frozenset]:
    """Return the connected components of `nodes`, given (node, key) pairs. Nodes that share a key are connected."""
    nodes_by_key = defaultdict(list)
    for node, key in memberships:
        nodes_by_key[key].append(node)
    component_by_node = {node: frozenset([node]) for node in nodes}
    for members in nodes_by_key.values():
        merged = frozenset().union(*(component_by_node[node] for node in members))
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def edit_distance(a: str, b: str) -> int:
    """Return the Levenshtein distance between two strings."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[j - 1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def exact_bootstrap_quantile(values, level: float) -> float:
    """Return an exact quantile of the bootstrap distribution of the mean of `values`, by repeated convolution."""
    sample_pmf = np.bincount(values) / len(values)
    sum_pmf = np.ones(1)
    for _ in values:
        sum_pmf = np.convolve(sum_pmf, sample_pmf)
    return int(np.argmax(np.cumsum(sum_pmf) >= level - 1e-12)) / len(values)
