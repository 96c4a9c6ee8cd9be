"""Links of one task reduced to a spanning forest, which joins the same nodes with fewer rows."""

import numpy as np


def forest(a: np.ndarray, b: np.ndarray):
    """Links (node, root) that join the same nodes as the links a-b."""
    nodes, both = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = both[:len(a)], both[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        for end in (left, right):
            np.minimum.at(new, end, low)
            np.minimum.at(new, root[end], low)
        new = new[new]
        if (new == root).all():
            return nodes, nodes[root]
        root = new
