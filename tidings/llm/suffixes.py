"""Suffix arrays by induced sorting, and permuted common prefixes, in numpy.

The induction reads the array in order and places each suffix's predecessor, so it
is sequential by nature. Here a step takes as many entries at once as are sure to
be final: those before the first place that the same step may still write to.
"""

from __future__ import annotations

import numpy as np

SMALL = 24  # entries below which a step is cheaper one by one


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``text`` (small non-negative integers) in their order.

    Linear in the text's length. A suffix that begins another one comes first.
    An empty text has no suffixes.
    """
    n = len(text)
    if n < 2:
        return np.arange(n, dtype=np.int64)
    rising = _rising(text)
    lefts = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1  # leftmost of each stretch of smaller-than-next suffixes
    sizes = np.bincount(text)
    ends = np.cumsum(sizes)
    falls = np.bincount(text[~rising], minlength=len(sizes))
    order = _induce(text, rising, lefts, ends - sizes, ends - sizes + falls, ends)
    if len(lefts) < 2:
        return order
    is_left = np.zeros(n, bool)
    is_left[lefts] = True
    ranked = order[is_left[order]]
    names = _names(text, lefts, ranked)
    if names[ranked[-1]] + 1 < len(lefts):
        ranked = lefts[suffix_array(names[lefts])]
    return _induce(text, rising, ranked, ends - sizes, ends - sizes + falls, ends)


def _rising(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one; equal letters do as the letter after their run."""
    changes = np.flatnonzero(text[1:] != text[:-1])
    of_run = np.append(text[changes] < text[changes + 1], False)
    return np.repeat(of_run, np.diff(np.concatenate([[-1], changes, [len(text) - 1]])))


def _names(text: np.ndarray, lefts: np.ndarray, ranked: np.ndarray) -> np.ndarray:
    """Ranks of the substrings between leftmost-smaller positions, at these positions; equal ones share a rank."""
    n = len(text)
    until = np.zeros(n, np.int64)
    until[lefts] = np.append(lefts[1:], n)
    a, b = ranked[:-1], ranked[1:]
    length = until[b] - b
    same = (until[a] - a == length) & (until[a] < n) & (until[b] < n)
    length = np.where(same, length + 1, 1)
    first = np.cumsum(length) - length
    inner = np.arange(first[-1] + length[-1]) - np.repeat(first, length)
    equal = text[np.repeat(a, length) + inner] == text[np.repeat(b, length) + inner]
    names = np.zeros(n, np.int64)
    names[b] = np.cumsum(~(same & np.logical_and.reduceat(equal, first)))
    return names


def _places(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A stable order of the letters, each one's place among its equals, and where runs of equals end."""
    if letters.dtype != np.uint8 and len(letters) > 500 and letters.max() < 1 << 16:
        letters = letters.astype(np.uint16)  # sorted by radix
    by = np.argsort(letters, kind="stable")
    sorted_letters = letters[by]
    edge = np.flatnonzero(sorted_letters[1:] != sorted_letters[:-1])
    starts = np.concatenate([[0], edge + 1])
    lasts = np.append(edge, len(letters) - 1)
    return by, np.arange(len(letters)) - np.repeat(starts, lasts - starts + 1), lasts


def _induce(text, rising, ranked, falling_starts, rising_starts, ends) -> np.ndarray:
    """All suffixes in order, given the leftmost-smaller ones in theirs."""
    n = len(text)
    order = np.full(n, -1, np.int64)
    if len(ranked):
        by, place, _ = _places(text[ranked])
        order[rising_starts[text[ranked][by]] + place] = ranked[by]
    heads = falling_starts.copy()
    order[heads[text[n - 1]]] = n - 1
    heads[text[n - 1]] += 1
    _scan(text, ~rising, order, heads, 1)
    flipped = order[::-1]  # the second pass is the first one seen from the other end
    tails = n - ends
    _scan(text, rising, flipped, tails, -1)
    return order


def _scan(text, wanted, order, heads, way) -> None:
    """Read ``order`` from its start and put each entry's predecessor, if wanted, at its letter's head.

    An entry never writes before itself. ``way`` only tells the two passes apart:
    in the second one, unwritten places may hold older entries, whose predecessors are not wanted.
    """
    n, i, step = len(order), 0, 4096
    while i < n:
        part = order[i:i + step]
        at = np.flatnonzero(part > 0)
        before = part[at] - 1
        use = wanted[before]
        at, before = at[use], before[use]
        if not len(at):
            i += len(part)
            continue
        letters = text[before]
        lowest = np.minimum.accumulate(heads[letters]) - i  # no entry up to here writes before this place
        late = np.flatnonzero(lowest <= np.append(at[1:], len(part)) - 1)
        if len(late):  # entries behind the first late one's writes are not final yet
            done = late[0] + 1
            size = int(lowest[late[0]])
        else:
            done, size = len(at), len(part)
        if size < SMALL and size < len(part):
            i = _scan_singly(text, wanted, order, heads, i, min(n, i + 512))
            step = 1024
            continue
        by, place, lasts = _places(letters[:done])
        sorted_letters = letters[:done][by]
        targets = heads[sorted_letters] + place
        order[targets] = before[:done][by]
        heads[sorted_letters[lasts]] = targets[lasts] + 1
        i += size
        step = max(1024, 2 * size)


def _scan_singly(text, wanted, order, heads, i, end) -> int:
    for k in range(i, end):
        before = int(order[k]) - 1
        if before >= 0 and wanted[before]:
            letter = text[before]
            order[heads[letter]] = before
            heads[letter] += 1
    return end


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each position of a byte text, how long its suffix agrees with the one before it in ``order``.

    The values are permuted, that is, in the text's order: one is at least its left
    neighbour's less one, and just that wherever the letters before both suffixes
    agree. So only the others are compared. The first suffix in order has 0.
    """
    n = len(text)
    if not n:
        return np.zeros(0, np.int64)
    before = np.empty(n, np.int64)
    before[order[1:]] = order[:-1]
    before[order[0]] = -1
    own = np.ones(n, bool)
    own[1:] = (before[1:] < 1) | (text[:-1] != text[before[1:] - 1])
    at = np.flatnonzero(own)
    values = np.zeros(n, np.int64)
    values[at] = _agreement(text, at, before[at])
    last = np.maximum.accumulate(np.where(own, np.arange(n), 0))
    return values[last] - (np.arange(n) - last)


def _agreement(text: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many bytes agree from ``a`` and ``b`` on, eight at a time (0 where ``b`` is negative)."""
    n = len(text)
    padded = np.concatenate([text.astype(np.uint8), np.zeros(8, np.uint8)])
    words = np.ndarray(n + 1, np.uint64, padded, 0, (1,))
    length = np.zeros(len(a), np.int64)
    room = np.where(b < 0, 0, n - np.maximum(a, b))
    open_ = np.flatnonzero(room > 0)
    x, y = a[open_], b[open_]
    while len(open_) > SMALL:
        differ = words[x] ^ words[y]
        low = differ & (~differ + np.uint64(1))  # the lowest bit that differs tells the first byte that does
        length[open_] += np.where(differ == 0, 8, np.log2(np.maximum(low, 1).astype(np.float64)).astype(np.int64) >> 3)
        more = (differ == 0) & (length[open_] < room[open_])
        open_, x, y = open_[more], x[more] + 8, y[more] + 8
    for k in open_.tolist():  # few but perhaps long: whole stretches, each twice the last
        size = 64
        while length[k] < room[k]:
            p, q, size = a[k] + length[k], b[k] + length[k], min(size, room[k] - length[k])
            differ = np.flatnonzero(text[p:p + size] != text[q:q + size])
            if len(differ):
                length[k] += differ[0]
                break
            length[k] += size
            size *= 2
    return np.minimum(length, room)
