"""The cheapest way to part the nodes of a graph in two."""

from __future__ import annotations

from collections import deque


def minimum_cut(gains: list[int], edges: list[tuple[int, int, int]]) -> list[bool]:
    """Which nodes to choose.

    Choosing node i gains ``gains[i]``, which may be negative, and every edge (i, j, cost) between a chosen and another
    node costs its cost.  The choice with the highest total is found; of equal ones the one with the fewest nodes.

    A node whose gain or loss outweighs all its edges is settled at once and its edges become gains or losses of its
    neighbours.  What is left is solved by maximum flow.
    """
    gains = list(gains)
    near: list[dict[int, int]] = [{} for _ in gains]
    for i, j, cost in edges:
        if i != j and cost > 0:
            near[i][j] = near[i].get(j, 0) + cost
            near[j][i] = near[j].get(i, 0) + cost
    weight = [sum(x.values()) for x in near]
    chosen: list[bool | None] = [None] * len(gains)
    waiting = deque(range(len(gains)))
    while waiting:
        i = waiting.popleft()
        if chosen[i] is None and (gains[i] > weight[i] or -gains[i] >= weight[i]):
            chosen[i] = gains[i] > 0
            for j, cost in near[i].items():
                if chosen[j] is None:
                    gains[j] += cost if chosen[i] else -cost
                    weight[j] -= cost
                    waiting.append(j)
    rest = [i for i, x in enumerate(chosen) if x is None]
    if rest:
        side = _source_side({i: gains[i] for i in rest}, {i: {j: c for j, c in near[i].items() if chosen[j] is None} for i in rest})
        for i in rest:
            chosen[i] = i in side
    return chosen


def _source_side(gains: dict[int, int], spare: dict[int, dict[int, int]]) -> set[int]:
    """Nodes that the source, which feeds every gain, still reaches after a maximum flow into the losses."""
    supply = {i: g for i, g in gains.items() if g > 0}
    demand = {i: -g for i, g in gains.items() if g < 0}
    while True:
        level = {i: 0 for i, left in supply.items() if left}
        waiting = deque(level)
        while waiting:
            i = waiting.popleft()
            for j, cost in spare[i].items():
                if cost and j not in level:
                    level[j] = level[i] + 1
                    waiting.append(j)
        if not any(demand.get(i) for i in level):
            return set(level)
        untried = {i: iter(list(spare[i])) for i in level}
        for start in [i for i, at in level.items() if at == 0]:
            path = [start]
            while path and supply[start]:
                i = path[-1]
                if demand.get(i):
                    steps = list(zip(path, path[1:]))
                    flow = min([supply[start], demand[i], *(spare[a][b] for a, b in steps)])
                    supply[start] -= flow
                    demand[i] -= flow
                    for a, b in steps:
                        spare[a][b] -= flow
                        spare[b][a] += flow
                    path = path[:next((k + 1 for k, (a, b) in enumerate(steps) if not spare[a][b]), len(path))]
                    continue
                for j in untried[i]:
                    if spare[i][j] and level.get(j) == level[i] + 1:
                        path.append(j)
                        break
                else:
                    path.pop()
