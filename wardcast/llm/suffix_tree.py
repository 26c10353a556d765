"""Longest common extension (LCE) queries over a single sequence, using a suffix tree.

The tree is built online in linear time (Ukkonen, 1995). The longest common prefix length of two
suffixes is the string depth of their lowest common ancestor (LCA). The LCA is the shallowest node
between the two leaves in an Euler tour, so each query is a range minimum query that a sparse table
answers with two lookups (Bender and Farach-Colton, 2000).
"""

import numpy as np

_END = -1

# Children of each internal node, keyed by first edge symbol. The leaf for suffix i is stored as ~i.
Children = list[dict[int, int]]


class SuffixTree:
    """Suffix tree over non-negative ``symbols``, including the empty suffix.

    ``places`` holds each suffix's Euler tour position, which orders the suffixes lexicographically.
    """

    def __init__(self, symbols: list[int]):
        positions, tour = _euler_tour(*_build_tree([*symbols, _END]), len(symbols) + 1)
        self.places = np.array(positions)
        self._minima = _sparse_table(tour)

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix length for each pair of distinct suffix offsets."""
        left = self.places[left]
        right = self.places[right]
        low = np.minimum(left, right)
        high = np.maximum(left, right)
        level = np.frexp(high - low)[1] - 1
        return np.minimum(
            self._minima[level, low], self._minima[level, high - (1 << level)]
        )


def _build_tree(text: list[int]) -> tuple[Children, list[int]]:
    """Return the children and string depth of each internal node. Node 0 is the root.

    ``text[start:end]`` is the longest suffix that has no leaf yet, and ``node`` lies on its path.
    Edge labels are read from ``text`` using the start offset of any suffix that follows the edge.
    """
    children = [{}]
    depths = [0]
    suffix_starts = [0]
    suffix_links = [0]
    node = start = 0
    for end, symbol in enumerate(text):
        unlinked_node = 0
        while start <= end:
            edges = children[node]
            first_symbol = text[start + depths[node]]
            child = edges.get(first_symbol)
            if child is None:
                edges[first_symbol], branch_node = ~start, node
            elif child > 0 and depths[child] <= end - start:
                node = child
                continue
            else:
                expected = text[
                    (suffix_starts[child] if child > 0 else ~child) + end - start
                ]
                if expected == symbol:
                    if unlinked_node:
                        suffix_links[unlinked_node] = node
                    break
                edges[first_symbol] = branch_node = len(depths)
                children.append({expected: child, symbol: ~start})
                depths.append(end - start)
                suffix_starts.append(start)
                suffix_links.append(0)
            if unlinked_node:
                suffix_links[unlinked_node] = branch_node
            unlinked_node = branch_node
            node = suffix_links[node]
            start += 1
    return children, depths


def _euler_tour(
    children: Children, depths: list[int], n_leaves: int
) -> tuple[list, list]:
    """Return each leaf's tour position, and the parent's depth for each edge descended."""
    positions, tour = [0] * n_leaves, []
    stack = [(0, iter(sorted(children[0].items())))]
    while stack:
        depth, edges = stack[-1]
        for _, child in edges:
            tour.append(depth)
            if child > 0:
                stack.append((depths[child], iter(sorted(children[child].items()))))
                break
            positions[~child] = len(tour)
        else:
            stack.pop()
    return positions, tour


def _sparse_table(values: list[int]) -> np.ndarray:
    """Build a sparse table whose row k holds the minimum of each window of 2 ** k values."""
    minima = np.empty((len(values).bit_length(), len(values)), np.int32)
    minima[:] = values
    for level in range(1, len(minima)):
        half, prev_row = 1 << level - 1, minima[level - 1]
        np.minimum(prev_row[:-half], prev_row[half:], out=minima[level, :-half])
    return minima
