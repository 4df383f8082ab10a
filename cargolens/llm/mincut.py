"""Two-way labelling of a graph at minimum cost, by maximum flow."""

from collections import deque


def label(lean: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """True for the nodes on the source side of a minimum cut.

    lean: what it costs to label a node False (or True, if negative). edges:
    what it costs to label both ends differently. A node that leans further
    than all its edges can pull is settled first and pulls its neighbours, so
    that the flow runs over the doubtful nodes only.
    """
    lean, near = list(lean), [{} for _ in lean]
    for a, b, cost in edges:
        near[a][b] = near[b][a] = near[a].get(b, 0.0) + cost
    settled: list[bool | None] = [None] * len(lean)
    todo = deque(range(len(lean)))
    while todo:
        n = todo.popleft()
        if settled[n] is None and abs(lean[n]) >= sum(near[n].values()):
            settled[n] = lean[n] > 0
            for other, cost in near[n].items():
                lean[other] += cost if settled[n] else -cost
                del near[other][n]
                todo.append(other)
            near[n] = {}
    open_nodes = [n for n, s in enumerate(settled) if s is None]
    if open_nodes:
        source_side = _source_side(open_nodes, lean, near)
        for n in open_nodes:
            settled[n] = n in source_side
    return [bool(s) for s in settled]


def _source_side(nodes: list[int], lean: list[float], near: list[dict[int, float]]) -> set[int]:
    """Nodes that the source still reaches once no path can carry more flow."""
    left = {n: dict(near[n]) for n in nodes}
    left["source"], left["sink"] = {}, {}
    for n in nodes:
        left["source"][n], left[n]["source"] = max(lean[n], 0.0), 0.0
        left[n]["sink"], left["sink"][n] = max(-lean[n], 0.0), 0.0
    while True:
        came, queue = {"source": None}, deque(["source"])
        while queue and "sink" not in came:
            here = queue.popleft()
            for there, room in left[here].items():
                if room > 1e-9 and there not in came:
                    came[there] = here
                    queue.append(there)
        if "sink" not in came:
            return set(came) - {"source"}
        path, there = [], "sink"
        while came[there] is not None:
            path.append((came[there], there))
            there = came[there]
        flow = min(left[a][b] for a, b in path)
        for a, b in path:
            left[a][b] -= flow
            left[b][a] += flow
