"""Brute-force reference implementations of the distributed operators."""

from collections.abc import Iterable
from itertools import combinations


def edit_distance(left: str, right: str) -> int:
    previous = list(range(len(right) + 1))
    for row, left_char in enumerate(left, start=1):
        current = [row]
        for column, right_char in enumerate(right, start=1):
            current.append(
                min(
                    previous[column] + 1,
                    current[-1] + 1,
                    previous[column - 1] + (left_char != right_char),
                )
            )
        previous = current
    return previous[-1]


def find_connected_components(edges: Iterable[tuple[int, int]]) -> dict[int, set[int]]:
    """Map each node to the set of nodes in its connected component, ignoring self-loops."""
    components: dict[int, set[int]] = {}
    for src, dst in edges:
        if src != dst:
            merged = components.get(src, {src}) | components.get(dst, {dst})
            components.update(dict.fromkeys(merged, merged))
    return components


def similar_pairs(
    texts: Iterable[str], threshold: float
) -> dict[tuple[str, str], float]:
    """Return the trigram Jaccard similarity of every pair at or above the threshold."""
    trigrams = {
        text: {text[start : start + 3] for start in range(len(text) - 2)}
        for text in texts
    }
    similarities = {}
    for left, right in combinations(sorted(trigrams), 2):
        overlap = len(trigrams[left] & trigrams[right])
        if (
            overlap
            and (
                similarity := overlap
                / (len(trigrams[left]) + len(trigrams[right]) - overlap)
            )
            >= threshold
        ):
            similarities[left, right] = similarity
    return similarities
