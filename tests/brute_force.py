"""Brute-force reference implementations of the algorithms: slow, but short enough to verify."""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict

import numpy as np


def build_adjacency(edges) -> dict:
    """Map each source node to the set of its out-neighbors."""
    adjacency = defaultdict(set)
    for src, dst, *_ in edges:
        adjacency[src].add(dst)
    return adjacency


def to_undirected(edges) -> list:
    """Return the edges in both directions."""
    return [*edges, *((dst, src, *rest) for src, dst, *rest in edges)]


def bfs_distances(adjacency: dict, source, excluded=None) -> dict:
    """Return the hop count to every node reachable from ``source``, avoiding ``excluded``."""
    distances, queue = {source: 0}, [source]
    for node in queue:
        for neighbor in adjacency.get(node, ()):
            if neighbor not in distances and neighbor != excluded:
                distances[neighbor] = distances[node] + 1
                queue.append(neighbor)
    return distances


def weak_components(nodes, edges) -> dict:
    """Map each node to the smallest id in its weakly connected component."""
    adjacency = build_adjacency(to_undirected(edges))
    return {node: min(bfs_distances(adjacency, node)) for node in nodes}


def strong_components(nodes, edges) -> dict:
    """Map each node to the smallest id in its strongly connected component."""
    adjacency = build_adjacency(edges)
    reachable = {node: bfs_distances(adjacency, node) for node in nodes}
    return {
        node: min(other for other in reachable[node] if node in reachable[other])
        for node in nodes
    }


def betweenness(edges) -> dict:
    """Sum, over all node pairs, the fraction of shortest paths through each intermediate node."""
    adjacency = build_adjacency(edges)
    distances = {}
    path_counts = {}
    centrality = defaultdict(float)
    for source in list(adjacency):
        distances[source], path_counts[source] = bfs_distances(
            adjacency, source
        ), defaultdict(int, {source: 1})
        for node, distance in distances[source].items():
            for neighbor in adjacency.get(node, ()):
                path_counts[source][neighbor] += path_counts[source][node] * (
                    distances[source][neighbor] == distance + 1
                )
    for src in distances:
        for via in distances[src].keys() & distances.keys() - {src}:
            for dst in distances[via].keys() - {via}:
                if distances[src][via] + distances[via][dst] == distances[src][dst]:
                    centrality[via] += (
                        path_counts[src][via]
                        * path_counts[via][dst]
                        / path_counts[src][dst]
                    )
    return centrality


def assert_valid_feedback_arc_set(edges, marked_arcs) -> None:
    """Assert that ``src, dst, component, is_cut`` rows form a minimal feedback arc set that preserves reachability."""
    arcs = {(src, dst) for src, dst, *_ in edges if src != dst}
    scc = strong_components({node for arc in arcs for node in arc}, arcs)
    assert [r[:3] for r in marked_arcs] == sorted(
        (a, b, scc[a]) for a, b in arcs if scc[a] == scc[b]
    )
    arcs |= {("supply", source) for source in scc.keys() - {dst for _, dst in arcs}}
    remaining = build_adjacency(arcs - {row[:2] for row in marked_arcs if row[3]})
    assert all(
        is_cut == (src in bfs_distances(remaining, dst))
        for src, dst, _, is_cut in marked_arcs
    )
    assert (
        bfs_distances(remaining, "supply").keys()
        == bfs_distances(build_adjacency(arcs), "supply").keys()
    )


def shortest_path(edges, source, targets, excluded=None) -> tuple:
    """Return the best ``(cost, path)`` to any of ``targets`` by cost, length and ids, or ``(None, None)``."""
    heap = [(0.0, 1, [source])]
    visited = {excluded}
    out_edges = defaultdict(list)
    for src, dst, weight in edges:
        out_edges[src].append((dst, weight))
    while heap:
        cost, length, path = heapq.heappop(heap)
        if path[-1] in visited:
            continue
        if path[-1] in targets:
            return cost, path
        visited.add(path[-1])
        for dst, weight in out_edges[path[-1]]:
            heapq.heappush(heap, (cost + weight, length + 1, [*path, dst]))
    return None, None


def dominators(nodes, edges) -> list:
    """Return ``(node, is_reachable, n_dominated, n_dominators, immediate_dominator)`` by removing each node in turn."""
    arcs = [(src, dst) for src, dst, *_ in edges if src != dst]
    adjacency = build_adjacency(arcs) | {
        "supply": set(nodes) - {dst for _, dst in arcs}
    }
    distances = bfs_distances(adjacency, "supply")
    dominators_of = defaultdict(list)
    dominated = {
        n: distances.keys() - bfs_distances(adjacency, "supply", n).keys() - {n}
        for n in nodes
    }
    for node in nodes:
        for other in dominated[node]:
            dominators_of[other].append(node)
    immediate_dominator = {
        node: max(dominators_of[node], key=distances.get, default=None)
        for node in nodes
    }
    return [
        (
            n,
            n in distances,
            len(dominated[n]),
            len(dominators_of[n]),
            immediate_dominator[n],
        )
        for n in sorted(nodes)
    ]


def articulation_points(edges) -> list:
    """Return ``(node, n_components, n_disconnected_nodes)`` by removing each node in turn."""
    adjacency = build_adjacency(to_undirected(edges))
    results = []
    for node, neighbors in adjacency.items():
        components = {
            frozenset(bfs_distances(adjacency, neighbor, node))
            for neighbor in neighbors - {node}
        }
        if len(components) > 1:
            results.append(
                (
                    node,
                    len(components),
                    sum(map(len, components)) - max(map(len, components)),
                )
            )
    return results


def pagerank(nodes, edges, damping=0.85, updates=20) -> dict:
    """Compute PageRank with synchronous updates over ``(src, dst, weight)`` edges."""
    out_weight = Counter()
    for src, _, weight in edges:
        out_weight[src] += weight
    scores = dict.fromkeys(nodes, 1 - damping)
    for _ in range(updates):
        prev_scores = scores
        scores = dict.fromkeys(nodes, 1 - damping)
        for src, dst, weight in edges:
            scores[dst] += damping * prev_scores[src] * weight / out_weight[src]
    return scores


def fastrp(initial_vectors: dict, edges, level_weights=(0, 1, 1)) -> dict:
    """Compute FastRP embeddings from the given initial vectors."""
    adjacency = defaultdict(list)
    for src, dst, *_ in edges:
        adjacency[src].append(dst)
    level = {node: np.array(vector) for node, vector in initial_vectors.items()}
    embedding = {node: 0 * vector for node, vector in level.items()}
    for level_weight in level_weights:
        prev_level, level = level, {}
        for node, prev_vector in prev_level.items():
            mean = np.mean(
                [prev_level[neighbor] for neighbor in adjacency[node]]
                or [0 * prev_vector],
                axis=0,
            )
            norm = np.linalg.norm(mean)
            level[node] = mean / norm if norm >= 1e-12 else 0 * prev_vector
            embedding[node] = embedding[node] + level_weight * level[node]
    return {node: vector.tolist() for node, vector in embedding.items()}


def jaccard(a: set, b: set) -> float:
    """Return the Jaccard index of two sets."""
    return len(a & b) / len(a | b)


def most_similar_sets(sets: dict, k: int) -> list:
    """Return each set's top-k ``(src, rank, dst, similarity)`` by all-pairs Jaccard similarity."""
    results = []
    for src, src_set in sets.items():
        scored = sorted(
            (-jaccard(src_set, dst_set), dst)
            for dst, dst_set in sets.items()
            if dst != src
        )
        results += [
            (src, rank, dst, -neg_score)
            for rank, (neg_score, dst) in enumerate(scored[:k], 1)
            if neg_score
        ]
    return results


def cosine(a, b) -> float:
    """Return the cosine similarity of two vectors."""
    return float(np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b))


def nearest_vectors(vectors: dict, k: int) -> list:
    """Return the exact k-NN ``(src, rank, dst, similarity)`` of non-zero vectors of equal dimension."""
    ids = sorted(vectors)
    unit_vectors = np.array([vectors[key] for key in ids], float)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    results = []
    for row, similarities in enumerate(unit_vectors @ unit_vectors.T):
        top_k = [
            j
            for j in np.argsort(-similarities.round(9), kind="stable")[: k + 1]
            if j != row
        ][:k]
        results += [
            (ids[row], rank, ids[j], float(similarities[j]))
            for rank, j in enumerate(top_k, 1)
        ]
    return results


def recall_at_k(vectors: np.ndarray, scores: list[list[float]]) -> float:
    """Return the fraction of reported similarities that reach their vector's true k-th best."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    thresholds = [
        np.sort(unit_vectors @ query)[-len(top_scores) - 1]
        for query, top_scores in zip(unit_vectors, scores)
    ]
    return np.mean(
        [
            score > threshold - 1e-6
            for top_scores, threshold in zip(scores, thresholds)
            for score in top_scores
        ]
    )


def modularity(edges, community: dict) -> float:
    """Return the modularity of a community assignment over undirected ``(a, b, weight)`` edges."""
    total_weight = sum(weight for _, _, weight in edges)
    internal_weight = 0
    volumes = Counter()
    for a, b, weight in edges:
        internal_weight += weight * (community[a] == community[b])
        volumes[community[a]] += weight
        volumes[community[b]] += weight
    return (
        internal_weight / total_weight
        - sum(volume**2 for volume in volumes.values()) / (2 * total_weight) ** 2
    )


def louvain(edges) -> dict:
    """Run sequential Louvain: move nodes until convergence, contract the graph, and repeat."""
    total_volume = 2 * sum(e[2] for e in edges)
    adjacency = defaultdict(Counter)
    strength = Counter()
    for a, b, weight in to_undirected(edges):
        strength[a] += weight
        adjacency[a][b] += weight * (a != b)
    community = {node: node for node in strength}
    volumes = strength.copy()
    moved = True
    while moved:
        moved = False
        for node, prev_community in community.items():
            volumes[prev_community] -= strength[node]
            weight_to_community = Counter({prev_community: 0})
            for neighbor, weight in adjacency[node].items():
                weight_to_community[community[neighbor]] += weight
            gains = {
                c: total_volume * w - strength[node] * volumes[c]
                for c, w in weight_to_community.items()
            }
            community[node] = max(gains, key=gains.get)
            volumes[community[node]] += strength[node]
            moved |= community[node] != prev_community
    if len(set(community.values())) == len(community):
        return community
    parent_community = louvain(
        [(community[a], community[b], weight) for a, b, weight in edges]
    )
    return {node: parent_community[label] for node, label in community.items()}


def kmeans_cost(points: np.ndarray, k: int, runs: int = 10) -> float:
    """Return the lowest sum of squared distances over several k-means++ runs."""

    def squared_distances(centroids) -> np.ndarray:
        return ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)

    rng, costs = np.random.default_rng(0), []
    for _ in range(runs):
        centroids = [rng.choice(points)]
        while len(centroids) < k:
            min_sq_distances = squared_distances(centroids).min(axis=1)
            centroids.append(
                rng.choice(points, p=min_sq_distances / min_sq_distances.sum())
            )
        for _ in range(50):
            assignments = squared_distances(centroids).argmin(axis=1)
            centroids = [
                points[assignments == cluster].mean(axis=0)
                for cluster in set(assignments)
            ]
        costs.append(squared_distances(centroids).min(axis=1).sum())
    return min(costs)


def area_under_roc(scores, labels) -> float:
    """Return the probability that a positive scores above a negative; ties count as half."""
    scores = np.array(scores, float)
    labels = np.array(labels) == 1
    return float((np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2)
