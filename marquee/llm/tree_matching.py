"""Simple tree matching: pairs two lists of sibling elements, in order, so that the
most elements of their subtrees match.

An element only matches one with the same tag, and their children match in order.
Elements of one shape are compared once: pages hold thousands of elements but few
shapes. A run of like children counts as one child, so that the length of a list or
of an article says nothing about what it is.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import groupby

import numpy as np


@dataclass(eq=False)
class Shape:
    """A tag with the shapes below it, and how many elements these are in all."""

    tag: str
    parts: tuple[Shape, ...]
    size: int


class Matching:
    """Shapes of a set of pages and how many elements of two shapes match."""

    def __init__(self):
        self.shapes: dict[tuple, Shape] = {}
        self.known: dict[tuple[Shape, Shape], int] = {}

    def shape(self, tag: str, parts: list[Shape]) -> Shape:
        """The one shape with this tag and these parts."""
        parts = tuple(part for part, _ in groupby(parts))
        if (tag, parts) not in self.shapes:
            self.shapes[tag, parts] = Shape(tag, parts, 1 + sum(part.size for part in parts))
        return self.shapes[tag, parts]

    def matched(self, a: Shape, b: Shape) -> int:
        """The number of elements in the best match of two shapes."""
        left = [(a, b)]
        while left:
            x, y = left[-1]
            if self._now(x, y) is None:
                below = [(p, q) for p in set(x.parts) for q in set(y.parts) if self._now(p, q) is None]
                if below:
                    left += below
                    continue
                self.known[x, y] = 1 + int(_most(*self._weights(x.parts, y.parts))[-1])
            left.pop()
        return self._now(a, b)

    def _now(self, a: Shape, b: Shape) -> int | None:
        return a.size if a is b else self.known.get((a, b)) if a.tag == b.tag else 0

    def _weights(self, x, y) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """What pairs of distinct shapes weigh, and the number of each element's shape."""
        rows, columns = {shape: n for n, shape in enumerate(dict.fromkeys(x))}, {shape: n for n, shape in enumerate(dict.fromkeys(y))}
        table = np.array([[self.matched(a, b) for b in columns] for a in rows], np.int64).reshape(len(rows), len(columns))
        return table, np.array([rows[shape] for shape in x], np.int64), np.array([columns[shape] for shape in y], np.int64)

    def align(self, a: list, b: list) -> list[tuple]:
        """Pairs of elements (anything with a ``shape``) of two lists, in order. Like ends
        are paired at once. Between them, one list is halved again and again at the best
        place in the other, so memory grows with the lists and not with their product."""
        low = high = 0
        while low < min(len(a), len(b)) and a[low].shape is b[low].shape:
            low += 1
        while high < min(len(a), len(b)) - low and a[-1 - high].shape is b[-1 - high].shape:
            high += 1
        pairs = list(zip(a[:low], b[:low]))
        x, y = a[low:len(a) - high], b[low:len(b) - high]
        if x and y:
            table, rows, columns = self._weights([node.shape for node in x], [node.shape for node in y])
            left = [(0, len(x), 0, len(y))]
            while left:
                i, i_end, j, j_end = left.pop()
                if i == i_end or j == j_end:
                    continue
                if i_end - i == 1:
                    weights = table[rows[i], columns[j:j_end]]
                    if weights.max():
                        pairs.append((x[i], y[j + int(weights.argmax())]))
                    continue
                half = (i + i_end) // 2
                before = _most(table, rows[i:half], columns[j:j_end])
                after = _most(table, rows[half:i_end][::-1], columns[j:j_end][::-1])[::-1]
                cut = j + int((before + after).argmax())
                left += [(half, i_end, cut, j_end), (i, half, j, cut)]
        return pairs + list(zip(a[len(a) - high:], b[len(b) - high:]))


def _most(table: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """The largest weight of ordered pairs between all rows and the first 0, 1, ... columns."""
    most = np.zeros(len(columns) + 1, np.int64)
    for row in rows:
        most[1:] = np.maximum(most[1:], most[:-1] + table[row, columns])
        np.maximum.accumulate(most, out=most)
    return most
