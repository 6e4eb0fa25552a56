"""Brute-force components, to compare with."""


def components(ids, linked):
    """The smallest id that each id reaches over pairs for which ``linked`` holds."""
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ordered = sorted(ids)
    for n, a in enumerate(ordered):
        for b in ordered[n + 1 :]:
            if linked(a, b):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {i: root(i) for i in ids}
