"""Suffix arrays with common-prefix lengths by induced sorting, for shards beyond memory.

A suffix is larger (type L) or smaller (type S) than the one that starts a place
later.  Once some S suffixes are in order, scanning suffixes in ascending order
yields all L suffixes in order, as each is its first symbol put before a suffix
already seen; a descending scan then yields all S suffixes.  The S suffixes to
start from are those after an L suffix.  The stretches between them are ranked by
the same two scans, and the string of ranks is sorted recursively, until it fits into memory.

What a scan finds waits in a priority queue: per suffix its first symbol, its turn
and the length it shares with the suffix queued before it.  The queue is cut into ranges of
symbols; only the range in use is kept sorted in memory, and the others move to
unnamed scratch files when they grow.  Suffixes leave the queue in blocks that end before
the first suffix that the block itself puts in.
"""

from __future__ import annotations

import tempfile

import numpy as np

_BLOCK = 1 << 16
_RANGE_SIZE, _MOST_RANGES = 1 << 16, 256
_LATE = 1 << 13
#: Queued suffixes kept in memory, and the longest string of ranks sorted there; more go to disk.
IN_MEMORY = 1 << 22
_MAPPED_FROM = 1 << 26
_KEY, _AT, _COMMON = range(3)


def _array(size: int, dtype) -> np.ndarray:
    """An array in memory, or in an unnamed file if it is large."""
    if size * np.dtype(dtype).itemsize < _MAPPED_FROM:
        return np.empty(size, dtype)
    with tempfile.TemporaryFile() as file:
        return np.memmap(file, dtype, "w+", shape=(size,))


_NONE = np.empty((3, 0), np.int64)


class SuffixQueue:
    """A priority queue of suffixes by key, for keys never below the last one taken.

    Entries are columns of an array with the rows ``_KEY``, ``_AT`` and ``_COMMON``.
    """

    def __init__(self, bounds: np.ndarray, in_memory: int):
        self.bounds, self.in_memory = bounds, in_memory
        self.waiting: list[list[np.ndarray]] = [[] for _ in range(len(bounds) + 1)]
        self.files: dict[int, object] = {}
        self.range, self.held = -1, 0
        self.fresh: list[np.ndarray] = []
        self.current = self.late = _NONE  # of the range in use: what it started with, and what came since

    def put(self, entries: np.ndarray) -> None:
        """Add entries, sorted by key."""
        size = entries.shape[1]
        end = np.searchsorted(entries[_KEY], self.bounds[self.range]) if 0 <= self.range < len(self.bounds) else size * (self.range >= 0)
        if end:
            self.late = self._merged([self.late, entries[:, :end]])
            if self.late.shape[1] > _LATE:
                self.current, self.late = self._merged([self.current, self.late]), _NONE
        if end < size:
            self.fresh.append(entries[:, end:])
            self.held += size - end
            if self.held > self.in_memory:
                self._sort_out()
                self._spill()

    @staticmethod
    def _merged(parts: list[np.ndarray]) -> np.ndarray:
        """All entries of sorted arrays, sorted."""
        both = np.concatenate(parts, axis=1)
        return both if (both[_KEY, 1:] >= both[_KEY, :-1]).all() else both[:, np.argsort(both[_KEY], kind="stable")]

    def _sort_out(self) -> None:
        """Give each range its share of the new entries."""
        if self.fresh:
            entries = self._merged(self.fresh)
            cuts = [0, *np.searchsorted(entries[_KEY], self.bounds).tolist(), entries.shape[1]]
            for i, (start, end) in enumerate(zip(cuts, cuts[1:])):
                if start < end:
                    self.waiting[i].append(entries[:, start:end])
        self.fresh = []

    def _spill(self) -> None:
        for i, parts in enumerate(self.waiting):
            if parts:
                if i not in self.files:
                    self.files[i] = tempfile.TemporaryFile()
                for part in parts:
                    self.files[i].write(part.T.tobytes())
                self.waiting[i] = []
        self.held = 0

    def head(self, size: int) -> np.ndarray:
        """Up to about ``size`` entries with the smallest keys; none when the queue is empty."""
        while not self.current.size and not self.late.size and self.range < len(self.bounds):
            self._sort_out()
            self.range += 1
            parts = self.waiting[self.range]
            self.waiting[self.range] = []
            self.held -= sum(part.shape[1] for part in parts)
            file = self.files.pop(self.range, None)
            if file:
                file.seek(0)
                parts = [np.frombuffer(file.read(), np.int64).reshape(-1, 3).T, *parts]
                file.close()
            if parts:
                self.current = self._merged(parts)
        if not self.current.size:
            return self.late[:, :size]
        block = self.current[:, :size]
        n = np.searchsorted(self.late[_KEY], block[_KEY, -1])
        return self._merged([block, self.late[:, :n]]) if n else block

    def drop(self, key: int) -> None:
        """Remove all entries up to ``key``; no two have the same."""
        self.current = self.current[:, np.searchsorted(self.current[_KEY], key, "right") :]
        self.late = self.late[:, np.searchsorted(self.late[_KEY], key, "right") :]


class _Lowest:
    """Smallest value of any stretch of an array."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 << len(self.levels) - 1 <= len(values):
            half = 1 << len(self.levels) - 1
            self.levels.append(np.minimum(self.levels[-1][:-half], self.levels[-1][half:]))
        self.table = np.zeros((len(self.levels), len(values)), values.dtype)
        for i, level in enumerate(self.levels):
            self.table[i, : len(level)] = level

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """For non-empty stretches from ``start`` up to, not including, ``end``."""
        level = np.frexp(end - start)[1] - 1
        return np.minimum(self.table[level, start], self.table[level, end - (1 << level)])


def common_prefix(symbols: np.ndarray, a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
    """Length that the suffixes at ``a`` and ``b`` share, ``most`` at most.  No suffix pair may be equal."""
    shared, open_ = np.zeros(len(a), np.uint16), np.arange(len(a))
    for n in range(most):
        open_ = open_[symbols[a[open_] + n] == symbols[b[open_] + n]]
        if not len(open_):
            break
        shared[open_] = n + 1
    return shared


class _Scan:
    """One scan in ascending (or, with ``down``, descending) order that yields all ``wanted`` suffixes in that order."""

    def __init__(self, symbols, n_ends: int, wanted: np.ndarray, down: bool, most: int, in_memory: int):
        self.symbols, self.n_ends, self.wanted, self.down, self.most = symbols, n_ends, wanted, down, most
        self.in_memory = in_memory
        self.top = int(symbols.max())

    def _rank(self, at: np.ndarray) -> np.ndarray:
        found = self.symbols[at].astype(np.int64)
        return self.top - found if self.down else found

    def run(self, seeds: np.ndarray, seed_common: np.ndarray | None, n_wanted: int) -> tuple[np.ndarray, np.ndarray]:
        """``seeds``: suffixes to start from, in the order of the scan.  Returns the wanted ones and what each shares with the one before."""
        out, shared, done = _array(n_wanted, np.int64), _array(n_wanted if self.most else 0, np.uint16), 0
        queue = SuffixQueue(self._bounds(seeds), self.in_memory)
        for i in range(0, len(seeds), _BLOCK):
            at = seeds[i : i + _BLOCK]
            entries = np.zeros((3, len(at)), np.int64)
            entries[_AT] = at
            entries[_KEY] = ((self._rank(at) * 2 + 1) << 32) + np.arange(i, i + len(at))
            if self.most:
                entries[_COMMON] = seed_common[i : i + _BLOCK]
            queue.put(entries)
        since, last = np.full(257, 0, np.uint16), None  # by first symbol: least shared length since it was last queued
        turn, size = 0, 1024
        while (block := queue.head(size)).size:
            key, at = block[_KEY], block[_AT]
            before = at - 1
            source = np.flatnonzero(self.wanted[before] & (at > 0))
            new_at = before[source]
            new_key = ((self._rank(new_at) * 2) << 32) + (turn + source)
            # The block ends before the first entry that comes after one it puts in itself.
            end = len(key)
            lowest = np.full(end, np.iinfo(np.int64).max)
            lowest[source] = new_key
            passed = np.minimum.accumulate(lowest)[:-1] < key[1:]
            if passed.any():
                end = int(np.argmax(passed)) + 1
                n = np.searchsorted(source, end)
                source, new_at, new_key, key, at = source[:n], new_at[:n], new_key[:n], key[:end], at[:end]
            size = min(_BLOCK, max(256, 2 * end))
            found = (key >> 32) & 1 == 0
            n_found = int(np.count_nonzero(found))
            out[done : done + n_found] = at[found]
            order = np.argsort(new_key, kind="stable")
            entries = np.zeros((3, len(source)), np.int64)
            entries[_KEY], entries[_AT] = new_key[order], new_at[order]
            if self.most:
                common = block[_COMMON, :end].astype(np.uint16)
                shared[done : done + n_found] = common[found]
                common = self._common(key, at, common, last)
                last = (key[-1], at[-1])
                entries[_COMMON] = self._carried(common, source[order], new_at[order], since)
            done, turn = done + n_found, turn + end
            queue.drop(key[-1])
            queue.put(entries)
        return out[:done], shared[:done]

    def _bounds(self, seeds: np.ndarray) -> np.ndarray:
        """Keys that cut the queue into ranges of about equal size."""
        n_ranges = min(_MOST_RANGES, len(self.symbols) // _RANGE_SIZE + 1)
        some = self.symbols[:: max(1, len(self.symbols) // 100_000)].astype(np.int64)
        cuts = np.unique(np.quantile(self.top - some if self.down else some, np.linspace(0, 1, n_ranges + 1)[1:-1]).astype(np.int64))
        return np.unique(np.concatenate([cuts, cuts + 1])) << 33

    def _common(self, key, at, common, last) -> np.ndarray:
        """What each suffix taken shares with the one taken before it."""
        kind, symbol = (key >> 32) & 1, key >> 33
        earlier_kind = np.concatenate([[last[0] >> 32 & 1 if last else 0], kind[:-1]])
        earlier_symbol = np.concatenate([[last[0] >> 33 if last else -1], symbol[:-1]])
        earlier_at = np.concatenate([[last[1] if last else 0], at[:-1]])
        common[symbol != earlier_symbol] = 0
        turn = np.flatnonzero((symbol == earlier_symbol) & (kind != earlier_kind))
        common[turn] = common_prefix(self.symbols, earlier_at[turn], at[turn], self.most)
        return common

    def _carried(self, common: np.ndarray, source: np.ndarray, new_at: np.ndarray, since: np.ndarray) -> np.ndarray:
        """What suffixes put in share with the one put in before with the same first symbol: one more than their sources share."""
        lowest, first = _Lowest(common), self.symbols[new_at] - self.n_ends
        again = np.concatenate([[False], first[1:] == first[:-1]])[: len(first)]
        start = np.where(again, np.concatenate([[0], source[:-1] + 1])[: len(source)], 0)
        least = lowest(start, source + 1) if len(source) else np.zeros(0, np.uint16)
        least = np.where(again, least, np.minimum(least, since[first]))
        np.minimum(since, common.min(), out=since)
        final = np.flatnonzero(np.concatenate([first[1:] != first[:-1], [True]])[: len(first)])
        rest = source[final] + 1
        inside = rest < len(common)
        since[first[final]] = self.most
        since[first[final[inside]]] = lowest(rest[inside], np.full(inside.sum(), len(common)))
        return np.minimum(least + 1, self.most).astype(np.uint16)


def _is_smaller(symbols: np.ndarray) -> np.ndarray:
    """True where a suffix is smaller than the next one; the last symbol counts as smaller."""
    smaller, after = _array(len(symbols), bool), True
    for end in range(len(symbols), 0, -_BLOCK * 16):
        start = max(0, end - _BLOCK * 16)
        here = symbols[start:end].astype(np.int64)
        step = np.diff(here, append=symbols[end] if end < len(symbols) else here[-1])
        place = np.where(step != 0, np.arange(len(step)), len(step))
        place = np.minimum.accumulate(place[::-1])[::-1]  # the next place where the symbol changes
        smaller[start:end] = np.append(step > 0, after)[place]
        after = smaller[start]
    return smaller


def _names(symbols: np.ndarray, order: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Ranks, from 0, of stretches in ascending order; equal stretches share one."""
    a, b = order[:-1], order[1:]
    open_ = np.flatnonzero(length[:-1] == length[1:])
    sizes, n = length[:-1][open_], 0
    same = np.zeros(len(order), bool)
    while len(open_):
        keep = symbols[a[open_] + n] == symbols[b[open_] + n]
        open_, sizes = open_[keep], sizes[keep]
        same[open_[sizes == n] + 1] = True
        open_, sizes = open_[sizes > n], sizes[sizes > n]
        n += 1
    return np.cumsum(~same) - 1


def _sort_in_memory(symbols: np.ndarray, n_ends: int) -> np.ndarray:
    """All suffixes but those of end marks, in order: ranks by twice as many symbols in each round."""
    order = np.argsort(symbols, kind="stable")
    first = symbols[order]
    head = np.flatnonzero(np.append(True, first[1:] != first[:-1]))
    size = np.diff(np.append(head, len(order)))
    rank = np.empty(len(order), np.int64)
    rank[order] = np.repeat(head, size)
    open_, step = order[np.repeat(size > 1, size)], 1
    while len(open_):
        key = rank[open_] * len(order) + rank[open_ + step]  # an open suffix doesn't end within ``step`` symbols
        turn = np.argsort(key, kind="stable")
        open_, key = open_[turn], key[turn]
        old, at = rank[open_], np.arange(len(open_))
        new = np.append(True, key[1:] != key[:-1])
        group = np.maximum.accumulate(np.where(np.append(True, old[1:] != old[:-1]), at, 0))
        rank[open_] = old + np.maximum.accumulate(np.where(new, at, 0)) - group
        open_, step = open_[~(new & np.append(new[1:], True))], 2 * step
    order[rank] = np.arange(len(order))
    return order[n_ends:]


def _sort(symbols: np.ndarray, n_ends: int, most: int, in_memory: int) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes but those of end marks, and shared lengths.  Symbols below ``n_ends`` are the end marks, in order."""
    smaller = _is_smaller(symbols)
    is_end = symbols < n_ends
    ends = np.flatnonzero(is_end)
    starts = np.flatnonzero((smaller[1:] & ~smaller[:-1]) | is_end[1:]) + 1
    if is_end[0]:
        starts = np.concatenate([[0], starts])
    wanted_l, wanted_s = ~smaller, smaller & ~is_end
    n_l, n_s = int(np.count_nonzero(wanted_l)), int(np.count_nonzero(wanted_s))

    def scans(seeds: np.ndarray, most: int):
        common = np.append(np.uint16(0), common_prefix(symbols, seeds[:-1], seeds[1:], most)) if most else None
        up, up_common = _Scan(symbols, n_ends, wanted_l, False, most, in_memory).run(seeds, common, n_l)
        useful = np.flatnonzero((up > 0) & wanted_s[up - 1])[::-1]
        common = None
        if most and len(useful):  # seen from the end: what a suffix shares with the next useful one above it
            common = np.zeros(len(useful), np.uint16)
            ascending = useful[::-1]
            common[1:] = np.minimum.reduceat(up_common, ascending[:-1] + 1)[::-1] if len(useful) > 1 else 0
            if len(useful) > 1:  # the last stretch of reduceat runs to the end of the array
                common[1] = up_common[ascending[-2] + 1 : ascending[-1] + 1].min()
        down, down_common = _Scan(symbols, n_ends, wanted_s, True, most, in_memory).run(up[useful], common, n_s)
        return up, up_common, down, down_common

    inner = starts[~is_end[starts]]
    rough = inner[np.argsort(symbols[inner], kind="stable")]
    *_, down, _ = scans(np.concatenate([ends, rough]), 0)
    is_start = np.zeros(len(symbols), bool)
    is_start[inner] = True
    order = down[::-1]
    order = order[is_start[order]]
    following = np.searchsorted(starts, order) + 1
    names = _names(symbols, order, starts[following] - order) + n_ends
    if len(order) and names[-1] - n_ends + 1 < len(order):
        ranks = np.empty(len(starts), np.int64)
        ranks[is_end[starts]] = np.arange(n_ends)
        ranks[following - 1] = names
        deeper = _sort(ranks, n_ends, 0, in_memory)[0] if len(ranks) > in_memory else _sort_in_memory(ranks, n_ends)
        order = starts[deeper]
    up, up_common, down, down_common = scans(np.concatenate([ends, order]), most)

    both = np.concatenate([up, down[::-1]])
    place = np.argsort(symbols[both], kind="stable")
    suffixes = both[place]
    if not most:
        return suffixes, np.zeros(0, np.uint16)
    common = np.concatenate([up_common, np.append(0, down_common[:0:-1]).astype(np.uint16)[: len(down)]])[place]
    first = symbols[suffixes]
    turn = np.flatnonzero((first[1:] == first[:-1]) & (place[1:] >= len(up)) & (place[:-1] < len(up))) + 1
    common[np.flatnonzero(np.append(True, first[1:] != first[:-1])[: len(first)])] = 0
    common[turn] = common_prefix(symbols, suffixes[turn - 1], suffixes[turn], most)
    return suffixes, common


def sort_suffixes(text: np.ndarray, ends: np.ndarray, most: int, in_memory: int = IN_MEMORY) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of many strings.

    ``text`` holds the bytes of all strings, each followed by one byte of any value; ``ends``
    has the places of those bytes, ascending.  Returns the places of all other bytes in
    the order of the suffixes that start there, and how many bytes each shares with the
    one before, ``most`` at most.  Suffixes end with their string; equal ones are ordered by place.
    """
    if len(text) == len(ends):
        return np.zeros(0, np.int64), np.zeros(0, np.uint16)
    symbols = _array(len(text), np.int32)
    symbols[:] = text
    symbols += len(ends)
    symbols[ends] = np.arange(len(ends))
    return _sort(symbols, len(ends), most, in_memory)
