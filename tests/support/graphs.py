"""Pure-Python reference graph algorithms, used to verify the Spark jobs."""

from collections import Counter, defaultdict


def build_adjacency(edges) -> dict:
    """Map each vertex to its edge count per neighbour. A self-loop adds only the vertex."""
    adjacency = defaultdict(Counter)
    for edge in edges:
        for src, dst in (edge, edge[::-1]):
            if src is not None:
                adjacency[src].update([dst] if dst not in (src, None) else [])
    return dict(adjacency)


def distances_from(source, adjacency: dict) -> dict:
    distances, queue = {source: 0}, [source]
    for vertex in queue:
        for neighbour in adjacency[vertex].keys() - distances.keys():
            distances[neighbour] = distances[vertex] + 1
            queue.append(neighbour)
    return distances


def components_of(edges) -> dict:
    """Map each vertex to the set of vertices in its connected component."""
    adjacency, components = build_adjacency(edges), {}
    for vertex in adjacency:
        if vertex not in components:
            members = set(distances_from(vertex, adjacency))
            components.update(dict.fromkeys(members, members))
    return components


def modularity(adjacency: dict, community_by_vertex: dict) -> float:
    volumes, internal_weight = Counter(), 0
    for vertex, weights in adjacency.items():
        for neighbour, weight in weights.items():
            volumes[community_by_vertex[vertex]] += weight
            internal_weight += weight * (
                community_by_vertex[vertex] == community_by_vertex[neighbour]
            )
    total_weight = sum(volumes.values())
    return internal_weight / total_weight - sum(
        (volume / total_weight) ** 2 for volume in volumes.values()
    )


def make_league_balls(spark, players: int):
    """Generate deliveries for leagues in which each of 15 batters faces each of 15 bowlers once."""
    return spark.range(players * 15 // 2).selectExpr(
        "concat('a', id DIV 15) AS batter_id",
        "concat('b', id DIV 225, '-', id % 15) AS bowler_id",
        "pmod(hash(id), 7) AS runs_batter",
    )
