"""Brute-force reference implementations of the library's algorithms."""

import math


def edit_distance(left: str, right: str) -> int:
    previous = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        current = [i]
        for j, right_char in enumerate(right):
            current.append(
                min(
                    previous[j] + (left_char != right_char),
                    previous[j + 1] + 1,
                    current[j] + 1,
                )
            )
        previous = current
    return previous[-1]


def distance_m(lat: float, lng: float, other_lat: float, other_lng: float) -> float:
    lat_term = math.sin(math.radians(other_lat - lat) / 2) ** 2
    lng_term = math.sin(math.radians(other_lng - lng) / 2) ** 2
    haversine = (
        lat_term
        + math.cos(math.radians(lat)) * math.cos(math.radians(other_lat)) * lng_term
    )
    return 2 * 6_371_000 * math.asin(math.sqrt(min(1, haversine)))


def trigrams(text: str) -> set[str]:
    return {text[i : i + 3] for i in range(len(text) - 2)}


def components(edges: list[tuple[int, int]]) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component."""
    component_ids = {node: node for edge in edges for node in edge}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def area_under_roc(labels: list[bool], scores: list[float]) -> float:
    positives = [score for score, label in zip(scores, labels) if label]
    negatives = [score for score, label in zip(scores, labels) if not label]
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return u_statistic / len(positives) / len(negatives)
