"""Plain, slow versions of the rules, one row at a time."""

import json
import math
import re
from collections import defaultdict
from collections.abc import Iterable


def parse_json_object(text: str | None) -> dict | None:
    def refuse(constant: str):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=refuse)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def parse_number(value) -> float | None:
    is_quoted = isinstance(value, str) and re.fullmatch(
        r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", value
    )
    return float(value) if is_quoted or type(value) in (int, float) else None


def verdicts(messages: Iterable[dict], capacity: int) -> dict[int, str]:
    """The verdict of a per-session memory on each message id."""
    memories, found = defaultdict(dict), {}
    for message in sorted(messages, key=lambda message: message["message_id"]):
        stamp = parse_number(
            (parse_json_object(message["payload"]) or {}).get("timestamp")
        )
        memory = memories[message["session_id"]]
        if stamp is None:
            verdict = "bad"
        elif message["dup"] and message["mid"] in memory:
            verdict = "dropped"
        else:
            verdict = "duplicato" if message["dup"] else "originale"
            if len(memory) == capacity:
                memory = {
                    mid: kept
                    for mid, kept in memory.items()
                    if kept > min(memory.values())
                }
            memories[message["session_id"]] = memory | {message["mid"]: stamp}
        found[message["message_id"]] = verdict
    return found


def route_messages(messages: list[dict]) -> list[tuple[dict, str]]:
    """Each message that the ingest job passes on, with each topic that it goes to."""
    judged = verdicts(messages, capacity=120)
    routed = []
    for message in messages:
        if judged[message["message_id"]] in ("originale", "duplicato"):
            topic = message["topic"].replace("/", ".")
            routed.append((message, topic))
            if "alarm" not in topic:
                *levels, last = topic.replace("telemetry", "processing").split(".")
                routed.append((message, ".".join([*levels, "data", last])))
    return routed


def metres(one: tuple[float, float], other: tuple[float, float]) -> float:
    """The great-circle distance, from the chord between the two points."""

    def on_sphere(latitude: float, longitude: float) -> tuple[float, float, float]:
        north = math.radians(latitude)
        east = math.radians(longitude)
        return (
            math.cos(north) * math.cos(east),
            math.cos(north) * math.sin(east),
            math.sin(north),
        )

    return (
        2
        * 6_371_000
        * math.asin(min(1.0, math.dist(on_sphere(*one), on_sphere(*other)) / 2))
    )


def find_connected_components(
    nodes: Iterable, edges: Iterable[tuple]
) -> set[frozenset]:
    groups = {node: frozenset([node]) for node in nodes}
    for one, other in edges:
        if groups[one] is not groups[other]:
            merged = groups[one] | groups[other]
            groups.update(dict.fromkeys(merged, merged))
    return set(groups.values())


def group_by_label(labels: Iterable[tuple]) -> set[frozenset]:
    """The sets of members that share a label, from pairs of member and label."""
    members = defaultdict(set)
    for member, label in labels:
        members[label].add(member)
    return {frozenset(group) for group in members.values()}


def compute_shortest_path_costs(
    links: list[tuple], origin: tuple
) -> dict[tuple, float]:
    """Relax every link (y, x, to y, to x, cost) until nothing improves."""
    costs, improved = {origin: 0.0}, True
    while improved:
        improved = False
        for y, x, to_y, to_x, cost in links:
            if costs.get((y, x), math.inf) + cost < costs.get((to_y, to_x), math.inf):
                costs[to_y, to_x], improved = costs[y, x] + cost, True
    return costs
