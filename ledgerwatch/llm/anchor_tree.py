"""Score rows against many anchors, pruning with bounds propagated along an anchor spanning tree.

By the Cauchy-Schwarz inequality, a row's scores at two anchors differ by at most the distance
between the anchors times the row's norm. A parent's score bounds therefore also bound the score at
its child, and rows whose bounds overlap none of the child's score windows can be skipped there.
"""

from collections.abc import Iterator, Sequence

import numpy as np

NO_PARENT = -1

# Bounds are widened by this fraction of the maximum possible score, well above any rounding error.
_BOUND_TOLERANCE = 1e-9

ScoreWindow = tuple[int, int]


def build_spanning_tree(anchors: np.ndarray) -> np.ndarray:
    """Return each anchor's parent in a minimum spanning tree, using Prim's algorithm from anchor 0."""
    squared_norms = np.einsum("ij,ij->i", anchors, anchors)
    parents = np.full(len(anchors), NO_PARENT)
    distances = np.full(len(anchors), np.inf)
    is_unvisited = np.ones(len(anchors), bool)
    for _ in anchors:
        nearest = distances.argmin()
        is_unvisited[nearest], distances[nearest] = False, np.inf
        candidate_distances = (
            squared_norms + squared_norms[nearest] - 2 * (anchors @ anchors[nearest])
        )
        is_closer = is_unvisited & (candidate_distances < distances)
        parents[is_closer], distances[is_closer] = (
            nearest,
            candidate_distances[is_closer],
        )
    return parents


def cast_to_exact_dtype(
    anchors: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Cast integer-valued vectors to the narrowest dtype that keeps their inner products exact."""
    max_norms = [
        np.linalg.norm(vectors, axis=1).max(initial=1) for vectors in (anchors, rows)
    ]
    for dtype in (np.float32, np.float64):
        if max_norms[0] * max_norms[1] < 2 ** np.finfo(dtype).nmant:
            return anchors.astype(dtype), rows.astype(dtype)
    to_python_int = np.frompyfunc(int, 1, 1)
    return to_python_int(anchors), to_python_int(rows)


def _group_children_by_parent(parents: np.ndarray) -> dict[int, list[int]]:
    """Map each anchor and `NO_PARENT` to its children, sorted by descending subtree size."""
    children = {anchor: [] for anchor in range(NO_PARENT, len(parents))}
    for anchor, parent in enumerate(parents.tolist()):
        children[parent].append(anchor)
    bfs_order, subtree_sizes = [NO_PARENT], {}
    for anchor in bfs_order:
        bfs_order += children[anchor]
    for anchor in reversed(bfs_order):
        children[anchor].sort(key=subtree_sizes.get, reverse=True)
        subtree_sizes[anchor] = 1 + sum(map(subtree_sizes.get, children[anchor]))
    return children


def rescore_along_tree(
    anchors: np.ndarray,
    parents: np.ndarray,
    windows: Sequence[Sequence[ScoreWindow]],
    rows: np.ndarray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each anchor with the indices and exact scores of rows whose bounds overlap its windows.

    Every row that scores inside a window is included. Rescored rows propagate their exact score to
    child anchors; other rows propagate their bounds. The root's parent is the origin, where every
    score is 0. The largest subtree is visited last, so bounds for at most log2(anchors) parents
    are held in memory at a time.
    """
    row_norms = np.linalg.norm(rows, axis=1)
    anchor_norms = np.linalg.norm(anchors, axis=1)
    has_parent = parents != NO_PARENT
    edge_lengths = np.linalg.norm(
        anchors - anchors[parents] * has_parent[:, None], axis=1
    )
    edge_lengths += _BOUND_TOLERANCE * (
        anchor_norms + anchor_norms[parents] * has_parent
    )
    anchors, rows = cast_to_exact_dtype(anchors, rows)

    children = _group_children_by_parent(parents)
    zeros = np.zeros(len(rows))
    stack = [(root, zeros, zeros) for root in children[NO_PARENT]]
    while stack:
        anchor, lower, upper = stack.pop()
        max_delta = edge_lengths[anchor] * row_norms
        lower, upper = lower - max_delta, upper + max_delta
        overlaps = np.zeros(len(rows), bool)
        for low, high in windows[anchor]:
            overlaps |= (upper >= float(low)) & (lower <= float(high))
        candidate_indices = np.flatnonzero(overlaps)
        scores = rows.take(candidate_indices, axis=0) @ anchors[anchor]
        lower[candidate_indices] = upper[candidate_indices] = scores
        yield anchor, candidate_indices, scores
        stack += [(child, lower, upper) for child in children[anchor]]
