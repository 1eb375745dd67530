import random
from functools import lru_cache
from types import SimpleNamespace

from marquee.llm.tree_matching import Matching


def random_tree(rng, depth=3):
    return rng.choice("abc"), tuple(random_tree(rng, depth - 1) for _ in range(rng.randrange(4) if depth else 0))


def single_runs(tree):
    """The tree with runs of like children as one child."""
    parts = [single_runs(part) for part in tree[1]]
    return tree[0], tuple(part for n, part in enumerate(parts) if not n or part != parts[n - 1])


@lru_cache(None)
def best(x, y):
    """All ways to pair two lists of trees in order, tried one by one."""
    if not x or not y:
        return 0
    pair = 1 + best(x[0][1], y[0][1]) if x[0][0] == y[0][0] else 0
    return max(best(x[1:], y), best(x, y[1:]), pair + best(x[1:], y[1:]) if pair else 0)


def shape_of(matching, tree):
    return matching.shape(tree[0], [shape_of(matching, part) for part in tree[1]])


def test_pairs_match_as_many_elements_as_can_be():
    rng, matching = random.Random(5), Matching()
    for _ in range(300):
        x, y = (tuple(single_runs(random_tree(rng)) for _ in range(rng.randrange(7))) for _ in "xy")
        a, b = ([SimpleNamespace(at=n, shape=shape_of(matching, tree)) for n, tree in enumerate(trees)] for trees in (x, y))
        pairs = matching.align(a, b)
        places = [(p.at, q.at) for p, q in pairs]
        assert all(i < k and j < m for (i, j), (k, m) in zip(places, places[1:]))
        assert all(p.shape.tag == q.shape.tag for p, q in pairs)
        assert sum(matching.matched(p.shape, q.shape) for p, q in pairs) == best(x, y)


def test_long_lists_and_deep_trees():
    rng, matching = random.Random(6), Matching()
    a, b = ([SimpleNamespace(shape=matching.shape(rng.choice("abcde"), [])) for _ in range(20_000)] for _ in "ab")
    assert len(matching.align(a, b)) > 10_000
    deep, other = matching.shape("a", []), matching.shape("b", [])
    for _ in range(3000):
        deep, other = matching.shape("a", [deep]), matching.shape("a", [other])
    assert matching.matched(deep, other) == 3000
