"""Extensions of equal parts of a sequence, by a grammar that recompression builds.

Levels alternate between blocks (a symbol repeated k times becomes one symbol) and
pairs (the alphabet is split in two halves; a left symbol followed by a right one
becomes one symbol). Equal parts are parsed alike but for their ends, so two
places are compared by climbing the levels while their symbols agree and coming
down again where they part: a few steps for each level, however long the part is.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Level:
    """Symbols of one level, each one's parent in the next level, and where each parent's children start."""

    symbols: np.ndarray
    blocks: bool
    parent: np.ndarray
    child: np.ndarray  # one more entry at the end

    def mirrored(self) -> Level:
        return Level(self.symbols[::-1], self.blocks, self.parent[-1:] - self.parent[::-1], len(self.symbols) - self.child[::-1])


class Grammar:
    """The levels over a sequence of small non-negative integers, up to one without repeated symbols."""

    def __init__(self, symbols: np.ndarray):
        self.levels: list[Level] = []
        rng, size, blocks = np.random.default_rng(0), int(symbols.max(initial=0)) + 1, True
        while np.bincount(symbols).max(initial=0) > 1:
            if blocks:
                starts = np.flatnonzero(np.diff(symbols, prepend=-1))
            else:
                left = rng.integers(0, 2, size, np.uint8)[symbols].astype(bool)
                starts = np.flatnonzero(~np.append(False, left[:-1] & ~left[1:]))
            child = np.append(starts, len(symbols))
            width = np.diff(child)
            self.levels.append(Level(symbols, blocks, np.repeat(np.arange(len(starts)), width), child))
            merged = np.flatnonzero(width > 1)
            second = width[merged] if blocks else symbols[starts[merged] + 1]
            top = int(second.max(initial=0)) + 1
            kinds, names = np.unique(symbols[starts[merged]] * top + second, return_inverse=True)
            symbols = symbols[starts]
            symbols[merged] = size + names
            size, blocks = size + len(kinds), not blocks
        self.top = symbols

    def forward(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols agree from places ``a`` and ``b`` > ``a`` on.

        The sequence's last symbol must occur once, so that parts end before it.
        """
        return _extend(self.levels, a, b)

    def backward(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols agree before places ``a`` and ``b`` > ``a``; the first symbol must occur once."""
        last = len(self.levels[0].symbols) - 1 if self.levels else len(self.top) - 1
        return _extend([level.mirrored() for level in self.levels], last - a + 1, last - b + 1)


def _extend(levels: list[Level], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    start, a, b = a, a.copy(), b.copy()
    height = np.zeros(len(a), np.int64)  # the level at which two places part
    going = np.arange(len(a))
    for level in levels:
        x, y = a[going], b[going]
        same = level.symbols[x] == level.symbols[y]
        going, x, y = going[same], x[same], y[same]
        left_x, left_y = level.child[level.parent[x] + 1] - x, level.child[level.parent[y] + 1] - y
        inside = (level.child[level.parent[x]] != x) | (level.child[level.parent[y]] != y)
        step = np.where(inside, np.minimum(left_x, left_y) if level.blocks else 1, 0)
        x, y = x + step, y + step
        up = (level.child[level.parent[x]] == x) & (level.child[level.parent[y]] == y)
        a[going], b[going] = np.where(up, level.parent[x], x), np.where(up, level.parent[y], y)
        going = going[up]
        height[going] += 1
    for k in range(len(levels) - 1, -1, -1):
        level, down = levels[k], np.flatnonzero(height > k)
        x, y = level.child[a[down]], level.child[b[down]]
        step = np.minimum(level.child[a[down] + 1] - x, level.child[b[down] + 1] - y) if level.blocks else 1
        step = np.where(level.symbols[x] == level.symbols[y], step, 0)
        a[down], b[down] = x + step, y + step
    return a - start
