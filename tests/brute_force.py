"""Brute-force reference implementations of the distributed algorithms, for small inputs."""

from __future__ import annotations

import math
import re
from collections import Counter
from statistics import NormalDist

import numpy as np


def pairwise_distances(points: np.ndarray) -> np.ndarray:
    return np.array([np.linalg.norm(points - point, axis=1) for point in points])


def inertia(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        ((points[labels == c] - points[labels == c].mean(axis=0)) ** 2).sum()
        for c in np.unique(labels)
    )


def nearest_centroid_accuracy(points: np.ndarray, labels: np.ndarray) -> float:
    cluster_ids, cluster_indices = np.unique(labels, return_inverse=True)
    distances = np.column_stack(
        [
            np.linalg.norm(points - points[labels == c].mean(axis=0), axis=1)
            for c in cluster_ids
        ]
    )
    return float(
        np.mean(
            distances[np.arange(len(points)), cluster_indices]
            <= distances.min(axis=1) + 1e-12
        )
    )


def best_kmeans_inertia(points: np.ndarray, k: int, runs: int = 20) -> float:
    rng = np.random.default_rng(1)
    unique_points = np.unique(points, axis=0)
    costs = []
    for _ in range(runs):
        centroids = rng.choice(unique_points, k, replace=False)
        labels = None
        while True:
            new_labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            if np.array_equal(new_labels, labels):
                break
            labels = new_labels
            centroids = np.array(
                [points[new_labels == c].mean(axis=0) for c in np.unique(new_labels)]
            )
        costs.append(inertia(points, labels))
    return min(costs)


def silhouettes(points: np.ndarray, labels: np.ndarray, power: int = 1) -> np.ndarray:
    _, cluster_indices = np.unique(labels, return_inverse=True)
    sizes, scores = np.bincount(cluster_indices), []
    for distances, cluster in zip(pairwise_distances(points) ** power, cluster_indices):
        sums = np.bincount(cluster_indices, distances)
        a = sums[cluster] / max(sizes[cluster] - 1, 1)
        b = np.delete(sums / sizes, cluster).min()
        scores.append(
            (b - a) / max(a, b) if sizes[cluster] > 1 and max(a, b) > 0 else 0.0
        )
    return np.array(scores)


def ward_merge_costs(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the increase in inertia from merging each pair of clusters."""
    cluster_ids, sizes = np.unique(labels, return_counts=True)
    centroids = np.array([points[labels == c].mean(axis=0) for c in cluster_ids])
    return pairwise_distances(centroids) ** 2 * np.outer(sizes, sizes) / np.add.outer(
        sizes, sizes
    ) + np.diag([np.inf] * len(cluster_ids))


def ward_partitions(points: np.ndarray) -> dict[int, np.ndarray]:
    labels = np.unique(points, axis=0, return_inverse=True)[1]
    partitions = {}
    while len(cluster_ids := np.unique(labels)) > 1:
        partitions[len(cluster_ids)] = labels
        i, j = np.unravel_index(
            ward_merge_costs(points, labels).argmin(), (len(cluster_ids),) * 2
        )
        labels = np.where(labels == cluster_ids[j], cluster_ids[i], labels)
    return partitions


def ward_inertias(points: np.ndarray) -> dict[int, float]:
    """Return the inertia of exact Ward clustering for each cluster count, computed from cumulative merge costs."""
    centroids, sizes, costs, current = points.copy(), np.ones(len(points)), [], 0

    def find_nearest_cluster(cluster: int) -> tuple[int, float]:
        merge_costs = ((centroids - centroids[cluster]) ** 2).sum(axis=1) / (
            1 / sizes + 1 / sizes[cluster]
        )
        merge_costs[cluster] = np.inf
        return merge_costs.argmin(), merge_costs.min()

    while len(centroids) > 1:
        nearest, cost = find_nearest_cluster(current)
        if find_nearest_cluster(nearest)[1] < cost:
            current = nearest
            continue
        centroids[current] = np.average(
            centroids[[current, nearest]], axis=0, weights=sizes[[current, nearest]]
        )
        sizes[current] += sizes[nearest]
        centroids, sizes, current = (
            np.delete(centroids, nearest, axis=0),
            np.delete(sizes, nearest),
            current - (nearest < current),
        )
        costs.append(cost)
    return dict(zip(range(len(points) - 1, 0, -1), np.cumsum(sorted(costs))))


def dbscan(ids: list, points: np.ndarray, radius: float, min_points: int) -> dict:
    adjacency = pairwise_distances(points) <= radius
    core_mask = adjacency.sum(axis=1) >= min_points
    clusters = {}
    for start in sorted(np.flatnonzero(core_mask), key=ids.__getitem__):
        stack = [start]
        while stack:
            if (index := stack.pop()) not in clusters:
                clusters[index] = ids[start]
                stack.extend(np.flatnonzero(adjacency[index] & core_mask))
    labels = [
        min(
            (clusters[neighbor] for neighbor in np.flatnonzero(row & core_mask)),
            default=None,
        )
        for row in adjacency
    ]
    return {
        point_id: (
            "core" if is_core else "noise" if cluster is None else "border",
            cluster,
        )
        for point_id, is_core, cluster in zip(ids, core_mask, labels)
    }


def principal_axes(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sample variances and the principal axes as rows, each with its largest-magnitude loading positive."""
    _, singular_values, axes = np.linalg.svd(
        points - points.mean(axis=0), full_matrices=False
    )
    signs = np.sign([axis[np.abs(axis).argmax()] for axis in axes])
    return singular_values**2 / (len(points) - 1), axes * signs[:, None]


def best_gini_gain(features: np.ndarray, labels: np.ndarray, min_leaf: int) -> float:
    def weighted_gini(node_labels: np.ndarray) -> float:
        return len(node_labels) - sum(
            n * n for n in Counter(node_labels).values()
        ) / len(node_labels)

    splits = [column <= threshold for column in features.T for threshold in set(column)]
    valid_splits = [
        left for left in splits if min(left.sum(), (~left).sum()) >= min_leaf
    ]
    return max(
        (
            weighted_gini(labels)
            - weighted_gini(labels[left])
            - weighted_gini(labels[~left])
            for left in valid_splits
        ),
        default=0.0,
    )


def predict_forest_proba(nodes: list[dict], records: list[dict]) -> np.ndarray:
    """Return class probabilities per record by traversing each tree and averaging the leaf class proportions."""
    nodes_by_id = {(node["tree_no"], node["node_id"]): node for node in nodes}

    def predict_tree_proba(tree: int, record: dict) -> np.ndarray:
        node = nodes_by_id[tree, 1]
        while not node["is_leaf"]:
            node = nodes_by_id[
                tree,
                node[
                    (
                        "left_id"
                        if record[node["feature"]] <= node["threshold"]
                        else "right_id"
                    )
                ],
            ]
        return np.array(node["class_rows"]) / sum(node["class_rows"])

    trees = {tree for tree, _ in nodes_by_id}
    return np.array(
        [
            np.mean([predict_tree_proba(tree, record) for tree in trees], axis=0)
            for record in records
        ]
    )


def irr(cash_flows: list[float]) -> float:
    roots = np.roots(cash_flows) if np.isfinite(cash_flows).all() else []
    rates = [root.real - 1 for root in roots if abs(root.imag) < 1e-9 and root.real > 0]
    return min(rates, key=lambda rate: (round(abs(rate), 10), -rate), default=math.nan)


def fit_logistic(x: np.ndarray, y: np.ndarray, c: float) -> np.ndarray:
    design = np.column_stack([np.ones(len(x)), x])
    coefficients = np.zeros(x.shape[1] + 1)
    ridge = np.diag([0.0] + [1 / c] * x.shape[1])
    for _ in range(300):
        p = predict_logistic_proba(x, coefficients)
        hessian = design.T @ (design * (p * (1 - p))[:, None]) + ridge
        coefficients -= (
            np.linalg.solve(hessian, design.T @ (p - y) + ridge @ coefficients) / 4
        )
    return coefficients


def predict_logistic_proba(x: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    return (1 + np.tanh((coefficients[0] + x @ coefficients[1:]) / 2)) / 2


def shapiro_wilk_statistic(values: np.ndarray) -> float:
    n = len(values)
    scores = np.array(
        [NormalDist().inv_cdf((i - 0.375) / (n + 0.25)) for i in range(1, n + 1)]
    )
    weights = scores / np.linalg.norm(scores)
    corrections = [
        np.polyval([-2.706056, 4.434685, -2.07119, -0.147981, 0.221157, 0], n**-0.5),
        np.polyval([-3.582633, 5.682633, -1.752461, -0.293762, 0.042981, 0], n**-0.5),
    ]
    n_tail = 0 if n == 3 else 1 if n <= 5 else 2
    for index in range(n_tail):
        weights[index] -= corrections[index]
        weights[-1 - index] += corrections[index]
    middle = slice(n_tail, n - n_tail)
    weights[middle] *= math.sqrt(
        1 - 2 * (weights[:n_tail] ** 2).sum()
    ) / np.linalg.norm(weights[middle])
    return float((weights @ np.sort(values)) ** 2 / (n * np.var(values)))


def words(text: str) -> list[str]:
    return re.findall(r"\w{2,}", text.lower())


def fit_naive_bayes(
    texts: list[str], labels: list[bool], alpha: float, min_doc_freq: int
):
    """Fit multinomial naive Bayes and return a function that maps a text to its log-odds."""
    doc_freqs = Counter(word for text in texts for word in set(words(text)))
    vocabulary = {word for word, count in doc_freqs.items() if count >= min_doc_freq}
    log_probs = {}
    for class_label in (True, False):
        class_text = " ".join(
            text for text, label in zip(texts, labels) if label == class_label
        )
        word_counts = Counter(word for word in words(class_text) if word in vocabulary)
        smoothed_total = word_counts.total() + alpha * len(vocabulary)
        log_probs[class_label] = {
            word: math.log((word_counts[word] + alpha) / smoothed_total)
            for word in vocabulary
        }
    prior = math.log(sum(labels) / (len(labels) - sum(labels)))
    return lambda text: prior + sum(
        log_probs[True][word] - log_probs[False][word]
        for word in words(text)
        if word in vocabulary
    )
