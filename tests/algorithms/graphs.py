"""Generators for small test graphs that cover algorithm edge cases."""

from __future__ import annotations

import random

LOWEST_ID, HIGHEST_ID = -(2**63), 2**63 - 1


def make_random_graph(
    seed: int, size: int = 40, density: float = 1.5
) -> tuple[list[int], list[tuple]]:
    """Return the nodes and weighted edges of a random graph.

    The graph also contains a separate triangle, a pair, a self-loop and an isolated node. Ids span
    the full 64-bit range, and the weights include zeros and many ties.
    """
    rng = random.Random(seed)
    nodes = [
        LOWEST_ID,
        HIGHEST_ID,
        *(rng.randrange(-(2**63), 2**63) for _ in range(size + 5)),
    ]
    core_nodes, (a, b, c, d, e, loop_node, _) = nodes[:size], nodes[size:]
    pairs = [tuple(rng.choices(core_nodes, k=2)) for _ in range(int(size * density))]
    pairs += [*pairs[:3], (a, b), (b, c), (c, a), (d, e), (loop_node, loop_node)]
    return nodes, [(src, dst, float(rng.randrange(4))) for src, dst in pairs]


def make_path_edges(ids) -> list[tuple]:
    """Return a unit-weight edge from each id to the next."""
    ids = list(ids)
    return [(src, dst, 1.0) for src, dst in zip(ids, ids[1:])]


def with_unit_weights(edges) -> list[tuple]:
    """Return the edges with every weight set to 1."""
    return [(src, dst, 1.0) for src, dst, _ in edges]


def make_grid_edges(side_length: int, seed: int) -> list[tuple]:
    """Return a bidirectional square grid with shuffled ids and a weight of 1 or 2 per direction."""
    rng = random.Random(seed)
    ids = rng.sample(range(side_length * side_length), side_length * side_length)
    pairs = [(n, n + side_length) for n in range(side_length * (side_length - 1))]
    pairs += [
        (n, n + 1) for n in range(side_length * side_length) if (n + 1) % side_length
    ]
    arcs = [*pairs, *((b, a) for a, b in pairs)]
    return [(ids[a], ids[b], float(rng.randint(1, 2))) for a, b in arcs]
