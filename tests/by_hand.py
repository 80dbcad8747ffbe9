"""Naive NumPy reference implementations used to validate the distributed clustering code."""

import numpy as np


def pairwise_distances(points, other_points):
    return np.linalg.norm(
        np.asarray(points)[:, None] - np.asarray(other_points)[None], axis=2
    )


def assign_clusters(points, centroids):
    return pairwise_distances(points, centroids).argmin(axis=1)


def compute_centroids(points, labels):
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def inertia(points, labels):
    return sum(
        ((points[labels == c] - points[labels == c].mean(axis=0)) ** 2).sum()
        for c in np.unique(labels)
    )


def calinski_harabasz(points, labels):
    n = len(points)
    k = len(set(labels))
    within_ss = inertia(points, labels)
    between_ss = ((points - points.mean(axis=0)) ** 2).sum() - within_ss
    return (between_ss / (k - 1)) / (within_ss / (n - k))


def davies_bouldin(points, labels):
    centroids = compute_centroids(points, labels)
    scatter = [
        pairwise_distances(points[labels == label], [centroid]).mean()
        for label, centroid in zip(np.unique(labels), centroids)
    ]
    separation = pairwise_distances(centroids, centroids)
    clusters = range(len(centroids))
    return np.mean(
        [
            max(
                (scatter[i] + scatter[j]) / separation[i, j] for j in clusters if j != i
            )
            for i in clusters
        ]
    )


def silhouettes(points, labels):
    cluster_masks = {label: labels == label for label in set(labels)}
    scores = []
    for distances, point_label in zip(pairwise_distances(points, points), labels):
        n_other_members = cluster_masks[point_label].sum() - 1
        a = distances[cluster_masks[point_label]].sum() / max(n_other_members, 1)
        b = min(
            distances[mask].mean()
            for label, mask in cluster_masks.items()
            if label != point_label
        )
        scores.append((b - a) / max(a, b) if n_other_members and max(a, b) else 0.0)
    return np.array(scores)


def adjusted_rand_index(left, right):
    pair_mask = np.triu(np.ones((len(left), len(left)), bool), 1)
    same_left, same_right = (
        (np.asarray(labels)[:, None] == np.asarray(labels))[pair_mask]
        for labels in (left, right)
    )
    a = float(same_left.sum())
    b = float(same_right.sum())
    expected_index = a * b / pair_mask.sum()
    return ((same_left & same_right).sum() - expected_index) / (
        (a + b) / 2 - expected_index
    )


def run_lloyd_kmeans(points, centroids, tolerance=1e-4):
    """Run Lloyd's algorithm and return the final centroids and the iteration count."""
    centroids = np.array(centroids, float)
    for iteration in range(1, 301):
        labels = assign_clusters(points, centroids)
        prev_centroids = centroids.copy()
        centroids[np.unique(labels)] = compute_centroids(points, labels)
        if ((centroids - prev_centroids) ** 2).sum() <= tolerance:
            break
    return centroids, iteration


def best_inertia(points, k, n_init=20):
    rng = np.random.default_rng(0)
    fits = (
        run_lloyd_kmeans(points, points[rng.choice(len(points), k, replace=False)])[0]
        for _ in range(n_init)
    )
    return min(
        inertia(points, assign_clusters(points, centroids)) for centroids in fits
    )


def best_kmeans_plus_plus_inertia(points, k, n_init=10):
    """Return the lowest inertia across k-means++ restarts. Fast enough for large inputs."""
    rng = np.random.default_rng(0)
    points_t = points.T.copy()
    inertias = []

    def squared_distances(centroids):
        return (
            (centroids**2).sum(axis=1)[:, None]
            - 2 * centroids @ points_t
            + (points_t**2).sum(axis=0)
        )

    for _ in range(n_init):
        centroids, prev_centroids = points[[rng.integers(len(points))]], np.inf
        while len(centroids) < k:
            costs = squared_distances(centroids).min(axis=0).clip(0)
            centroids = np.vstack(
                [centroids, rng.choice(points, p=costs / costs.sum())]
            )
        while ((centroids - prev_centroids) ** 2).sum() > 1e-4:
            prev_centroids, labels = centroids, squared_distances(centroids).argmin(
                axis=0
            )
            centroids = np.column_stack(
                [
                    np.bincount(labels, feature) / np.bincount(labels)
                    for feature in points_t
                ]
            )
        inertias.append(squared_distances(centroids).min(axis=0).sum())
    return min(inertias)
