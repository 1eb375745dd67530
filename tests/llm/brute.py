"""Plain versions of the text measures, written for clarity and not for speed."""

import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower_ascii(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def shingles(text, n):
    words = WORD.findall(lower_ascii(text or ""))
    if len(words) < n:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)}


def similar_components(docs, n, percent):
    """{id: (shingles, smallest id reachable)} by comparing every pair."""
    sets = {}
    for key, text in docs:
        sets.setdefault(key, []).append(shingles(text, n))
    root = {key: key for key in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    items = [(key, s) for key, many in sets.items() for s in many]
    for i, (a, s) in enumerate(items):
        for b, t in items[i + 1:]:
            if s and t and 100 * len(s & t) >= percent * len(s | t):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return sorted((key, len(s), find(key)) for key, s in items)
