"""Pure Python reference implementations used to validate the distributed graph algorithms."""

from collections import Counter, defaultdict


def components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for a, b, *_ in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def pagerank(nodes, edges, damping=0.85) -> dict:
    out_weights = Counter()
    for src, _, weight in edges:
        out_weights[src] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(200):
        propagated_mass = damping * sum(scores[node] for node in out_weights)
        next_scores = dict.fromkeys(nodes, (1 - propagated_mass) / len(nodes))
        for src, dst, weight in edges:
            next_scores[dst] += damping * scores[src] * weight / out_weights[src]
        scores = next_scores
    return scores


def modularity(edges, community) -> float:
    total_weight = sum(weight for *_, weight in edges)
    strength = Counter()
    for a, b, weight in edges:
        strength[community[a]] += weight
        strength[community[b]] += weight
    internal_weight = sum(
        weight for a, b, weight in edges if community[a] == community[b]
    )
    return internal_weight / total_weight - sum(
        (value / 2 / total_weight) ** 2 for value in strength.values()
    )


def louvain(edges) -> dict:
    """Map each node to its community, using the sequential Louvain method."""
    total_strength = 2 * sum(weight for *_, weight in edges)
    supernode_of = {node: node for a, b, _ in edges for node in (a, b)}
    while True:
        adjacency = defaultdict(Counter)
        for a, b, weight in edges:
            adjacency[supernode_of[a]][supernode_of[b]] += weight
            adjacency[supernode_of[b]][supernode_of[a]] += weight
        community = {node: node for node in adjacency}
        community_strength = {node: adjacency[node].total() for node in adjacency}
        n_passes, moved = 0, True
        while moved:
            n_passes, moved = n_passes + 1, False
            for node, neighbours in adjacency.items():
                strength = neighbours.total()
                community_strength[community[node]] -= strength
                weight_to_community = Counter({community[node]: 0})
                for neighbour, weight in neighbours.items():
                    weight_to_community[community[neighbour]] += weight * (
                        neighbour != node
                    )
                best = max(
                    weight_to_community,
                    key=lambda c: weight_to_community[c] * total_strength
                    - strength * community_strength[c],
                )
                moved |= best != community[node]
                community[node] = best
                community_strength[best] += strength
        if n_passes == 1:
            return supernode_of
        supernode_of = {
            node: community[supernode] for node, supernode in supernode_of.items()
        }
