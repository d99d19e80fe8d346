"""Hashes of fixed-length windows, and the phrases that group them.

A *unit* is a word or a byte, given as a 64-bit number.  Every window of
``width`` units names one run of ``seed`` units inside it as its trigger.
The choice depends on the window's content alone, so equal windows have
equal triggers wherever they stand.  Consecutive windows that share one
trigger occurrence form a *phrase*, which stands for up to
``width - seed + 1`` windows in one row.

The trigger is found by the smallest hash of a still shorter run: its place
in the window, modulo the number of seeds, is the trigger's place (the
"mod-minimizer").  Long seeds chosen this way stay sparse, and long seeds
rarely meet where no whole window does.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15
SPREAD = np.uint64(0xBF58476D1CE4E5B9)
#: Units hashed at once; it bounds the memory of a task, not the length of a text.
BLOCK = 1 << 19
#: The least length of the runs whose hashes place the triggers.
SHORT = 4


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def run(base: int) -> np.ndarray:
        out = np.full(size, base, dtype=np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)

    return run(BASE), run(pow(BASE, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = (x ^ (x >> np.uint64(32))) * SPREAD
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


class Hashes:
    """Polynomial hashes of any run of ``units``, from one running sum."""

    def __init__(self, units: np.ndarray):
        size = 1 << max(20, int(len(units) + 1).bit_length())
        up, self.down = _powers(size)
        self.sums = np.zeros(len(units) + 1, dtype=np.uint64)
        np.cumsum(units * up[: len(units)], dtype=np.uint64, out=self.sums[1:])

    def at(self, start: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        return (self.sums[start + length] - self.sums[start]) * self.down[start]

    def all(self, length: int) -> np.ndarray:
        """The hash of the run of ``length`` units that starts at each unit."""
        n = len(self.sums) - length
        return (self.sums[length:] - self.sums[:n]) * self.down[:n]


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    n, have = len(x) - width + 1, 1
    while have * 2 <= width:
        x = np.minimum(x[:-have], x[have:])
        have *= 2
    return np.minimum(x[:n], x[width - have : width - have + n])


def blocks(parts: Iterator[tuple[int, np.ndarray]], width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Pack texts, given as (row, units), into blocks of about ``BLOCK`` units.

    Yields the units, and for each part its start in the block, its row and
    its offset in the text.  A longer text is cut into parts that overlap by
    ``width - 1`` units, so every window lies in exactly one part.
    """
    held: list[np.ndarray] = []
    meta: list[tuple[int, int, int]] = []
    size = 0
    for row, units in parts:
        for at in range(0, len(units) - width + 1, BLOCK):
            part = units[at : at + BLOCK + width - 1]
            held.append(part)
            meta.append((size, row, at))
            size += len(part)
            if size >= BLOCK:
                yield (np.concatenate(held), *np.array(meta, dtype=np.int64).T)
                held, meta, size = [], [], 0
    if held:
        yield (np.concatenate(held), *np.array(meta, dtype=np.int64).T)


def phrases(parts: Iterator[tuple[int, np.ndarray]], width: int, seed: int) -> Iterator[dict[str, np.ndarray]]:
    """The phrases of every text: row, start, windows, trigger and content."""
    places = width - seed + 1
    short = SHORT + (seed - SHORT) % places
    for units, starts, rows, offsets in blocks(parts, width):
        hashes = Hashes(units)
        ranked = (hashes.all(short) * SPREAD) & np.uint64(0xFFFFFFFF00000000)
        ranked |= np.arange(len(ranked), dtype=np.uint64)
        least = (sliding_min(ranked, width - short + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        at = np.arange(len(least))
        least = at + (least - at) % places
        new = np.empty(len(least), dtype=bool)
        new[0] = True
        np.not_equal(least[1:], least[:-1], out=new[1:])
        ends = np.append(starts[1:], len(units))
        new[starts] = True
        cut = ends - width + 1
        new[cut[cut < len(new)]] = True
        first = np.flatnonzero(new)
        count = np.diff(np.append(first, len(least)))
        part = np.searchsorted(starts, first, side="right") - 1
        whole = first < cut[part]
        first, count, part = first[whole], count[whole], part[whole]
        trigger = hashes.at(least[first], seed)
        # The first and last window cover the phrase, as it is shorter than two windows.
        content = mix(hashes.at(first, width)) + mix(hashes.at(first + count - 1, width) + count.astype(np.uint64))
        yield {
            "row": rows[part],
            "start": first - starts[part] + offsets[part],
            "windows": count,
            "trigger": mix(trigger).view(np.int64),
            "content": mix(content).view(np.int64),
        }


def covered(length: int, starts: np.ndarray, windows: np.ndarray, width: int) -> np.ndarray:
    """Which of ``length`` units lie in a window of the given runs of windows."""
    edge = np.zeros(length + 1, dtype=np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + windows + width - 1, -1)
    return np.cumsum(edge[:-1]) > 0
