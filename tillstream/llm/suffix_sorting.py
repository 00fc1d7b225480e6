"""Sorts all suffixes of texts that may be larger than memory, by external induced sorting.

Only suffixes at local valleys of the text are sorted by themselves; they are about a third. All others follow from
them: the place of a suffix tells the place of the one that starts a character earlier. Tuples of suffixes wait for
their turn in a priority queue that keeps most of itself on disk. If the stretches between valleys repeat, they are
numbered, and the text of their numbers, which is shorter, is sorted first: in memory if it fits, else the same way.

Tuples leave the queue in parts with a range of keys. What follows from a part's own tuples and belongs to the same part
joins it before its order is settled.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Iterator

import numpy as np

#: Bytes of tuples that a queue keeps in memory.
MEMORY = 1 << 26
#: Parts that a queue keeps apart.
_PARTS = 256


def scratch_array(size: int, kind: type = np.int64) -> np.ndarray:
    """An array of zeros in a file that is gone once the array is."""
    if size * np.dtype(kind).itemsize <= MEMORY >> 2:
        return np.zeros(size, kind)
    with tempfile.TemporaryFile() as file:
        file.truncate(size * np.dtype(kind).itemsize)
        return np.memmap(file, kind, "r+", shape=(size,))


class Spool:
    """Runs of whole numbers in order of arrival; beyond `memory` bytes they go to disk."""

    def __init__(self, parts: int = 1, memory: int = 0) -> None:
        self._runs: list[list[np.ndarray | tuple[int, int]]] = [[] for _ in range(parts)]
        self._memory, self._held, self._file = memory or MEMORY, 0, None

    def add(self, numbers: np.ndarray, part: int = 0) -> None:
        self._runs[part].append(numbers)
        self._held += numbers.nbytes
        if self._held > self._memory:
            self._spill()

    def _spill(self) -> None:
        self._file = self._file or tempfile.TemporaryFile()
        self._file.seek(0, 2)
        for runs in self._runs:
            held = [run for run in runs if isinstance(run, np.ndarray)]
            if held:
                numbers = np.concatenate(held)
                kept = runs[: len(runs) - len(held)]
                runs[:] = [*kept, (self._file.tell(), len(numbers))]
                self._file.write(numbers.astype(np.int64).data)
        self._held = 0

    def _load(self, run: np.ndarray | tuple[int, int]) -> np.ndarray:
        if isinstance(run, np.ndarray):
            return run
        self._file.seek(run[0])
        return np.frombuffer(self._file.read(run[1] * 8), np.int64)

    def take(self, part: int) -> np.ndarray:
        """All numbers of a part, which the spool then forgets."""
        runs, self._runs[part] = self._runs[part], []
        self._held -= sum(run.nbytes for run in runs if isinstance(run, np.ndarray))
        return np.concatenate([np.zeros(0, np.int64), *map(self._load, runs)])

    def backward(self) -> Iterator[np.ndarray]:
        """All numbers from the last to the first."""
        for runs in reversed(self._runs):
            for run in reversed(runs):
                yield self._load(run)[::-1]


class _Queue:
    """Suffixes by key, in parts with a range of keys each; those of a part are in order of arrival."""

    def __init__(self, keys: int) -> None:
        self.width = -(-keys // _PARTS) if keys > 4 * _PARTS else 1
        self.parts = -(-keys // self.width)
        self._keys, self._suffixes = Spool(self.parts), Spool(self.parts)

    def push(self, keys: np.ndarray, suffixes: np.ndarray) -> None:
        part = (keys // self.width).astype(np.int16)
        order = np.argsort(part, kind="stable")
        keys, suffixes, part = keys[order], suffixes[order], part[order]
        starts = np.flatnonzero(np.diff(part, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], len(part)], strict=False):
            self._keys.add(keys[start:end], part[start])
            self._suffixes.add(suffixes[start:end], part[start])

    def take(self, part: int) -> tuple[np.ndarray, np.ndarray]:
        return self._keys.take(part), self._suffixes.take(part)


def _settle(keys: np.ndarray, sources: np.ndarray) -> np.ndarray:
    """The order of a part's tuples: by key, then as they arrived, then by the place of the tuple that each follows from."""
    order = np.argsort(keys, kind="stable")
    arrived = int((sources < 0).sum())
    while arrived < len(keys):
        places = np.empty(len(keys), np.int64)
        places[order] = np.arange(len(keys))
        turns = np.concatenate([np.arange(arrived), arrived + places[sources[arrived:]]])
        renewed = np.lexsort((turns, keys))
        if np.array_equal(renewed, order):
            break
        order = renewed
    return order


def _induce(text: np.ndarray, top: int, seeds: Iterable[np.ndarray], falling: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Runs of suffixes in order, and which of them are induced rather than seeds.

    From the smallest up, suffixes that are larger than the next one are induced; `falling`, from the largest down, those
    that are smaller.
    """
    code = (lambda at: top - text[at].astype(np.int64)) if falling else (lambda at: text[at].astype(np.int64))
    queue = _Queue(2 * top + 2)
    for run in seeds:
        queue.push(2 * code(run) + 1, run)
    for part in range(queue.parts):
        keys, suffixes = queue.take(part)
        found = [(keys, suffixes, np.full(len(keys), -1), np.zeros(0, np.int64))]
        number = 0
        while len(keys):
            before = code(np.maximum(suffixes - 1, 0))
            follows = np.where((suffixes > 0) & (before + (keys & 1 == 0) > keys >> 1), 2 * before, -1)
            found[-1] = (*found[-1][:3], follows)
            inside = np.flatnonzero(follows // queue.width == part)
            sources, number = number + inside, number + len(keys)
            keys, suffixes = follows[inside], suffixes[inside] - 1
            found.append((keys, suffixes, sources, np.zeros(0, np.int64)))
        keys, suffixes, sources, follows = map(np.concatenate, zip(*found, strict=True))
        # Tuples of one key already are in order, as each follows from one before it.
        if queue.width > 1:
            order = _settle(keys, sources)
            keys, suffixes, follows = keys[order], suffixes[order], follows[order]
        yield suffixes, keys & 1 == 0
        outside = follows // queue.width > part
        queue.push(follows[outside], suffixes[outside] - 1)


def _from_valleys(text: np.ndarray, top: int, valleys: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """All suffixes but the last from the largest down, if those at valleys come in order."""
    larger = Spool()
    for run, induced in _induce(text, top, valleys, falling=False):
        larger.add(run[induced])
    for run, _ in _induce(text, top, larger.backward(), falling=True):
        yield run


def _valleys(text: np.ndarray) -> np.ndarray:
    """Where a suffix is smaller than the next one, but the one before it is not. The last suffix counts."""
    steps = np.sign(np.diff(text.astype(np.int64)))
    known = np.where(steps != 0, np.arange(len(steps)), len(steps))
    rises = np.append(steps, 1)[np.minimum.accumulate(known[::-1])[::-1]] > 0
    rises = np.append(rises, True)
    return np.flatnonzero(rises[1:] & ~rises[:-1]) + 1


def _differ(text: np.ndarray, first: np.ndarray, second: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Whether the stretches of these lengths that start at two places differ."""
    out = np.zeros(len(first), dtype=bool)
    left = np.arange(len(first))
    step = 0
    while len(left):
        differs = text[first[left] + step] != text[second[left] + step]
        out[left[differs]] = True
        step += 1
        left = left[~differs & (lengths[left] > step)]
    return out


def sort_in_memory(text: np.ndarray) -> np.ndarray:
    """The starts of all suffixes but the last, from the largest down, by comparing twice as much of them each time."""
    ranks, step = text.astype(np.int64), 1
    while True:
        keys = ranks * (int(ranks.max()) + 1)
        keys[:-step] += ranks[step:]
        order = np.argsort(keys)
        new = np.diff(keys[order], prepend=-1) != 0
        if new.all():
            return order[:0:-1]
        ranks[order] = np.cumsum(new) - 1
        step *= 2


def sorted_suffixes(text: np.ndarray, top: int) -> Iterator[np.ndarray]:
    """Runs of the starts of all suffixes but the last, from the largest suffix down.

    `text` holds whole numbers up to `top`; the last is 0, and no other is.
    """
    if len(text) < 2:
        return
    valleys = _valleys(text)
    if len(valleys) > 1:
        is_valley = scratch_array(len(text), np.bool_)
        is_valley[valleys] = True
        found = [run[is_valley[run]] for run in _from_valleys(text, top, [valleys])]
        order = np.concatenate([[len(text) - 1], np.concatenate(found)[::-1]])
        numbers = scratch_array(len(text) // 2 + 1)
        numbers[valleys >> 1] = np.diff(valleys, append=len(text))
        lengths = numbers[order >> 1] + 1
        new = np.ones(len(order), dtype=bool)
        same = np.flatnonzero(lengths[1:] == lengths[:-1])
        same = same[order[same] != len(text) - 1]
        new[same + 1] = _differ(text, order[same], order[same + 1], lengths[same])
        names = np.cumsum(new) - 1
        if names[-1] + 1 < len(order):
            numbers[order >> 1] = names
            reduced = numbers[valleys >> 1]
            fits = reduced.nbytes <= MEMORY >> 2
            found = [valleys[run] for run in ([sort_in_memory(reduced)] if fits else sorted_suffixes(reduced, int(names[-1])))]
            order = np.concatenate([[len(text) - 1], np.concatenate(found)[::-1]])
        valleys = order
    yield from _from_valleys(text, top, [valleys])
