"""Context-triggered piecewise hashing (Kornblum, 2006) for stored objects.

A rolling hash over a 7-byte window cuts the input into pieces wherever
``roll % bs == bs - 1``; each piece contributes one base64 character, the
low six bits of an FNV-style hash of the piece.  The digest is
``bs:sig1:sig2`` with ``sig2`` at block size ``2 * bs``.  The block size
starts at the smallest ``3 * 2**k`` with ``bs * 64 >= len`` and is halved
while ``sig1`` has fewer than 32 characters.

An object is read in chunks, so memory stays small whatever its size, and
NumPy handles all positions of a chunk at once.  One pass finds the cuts of
every block size.  Only the six low bits of the piece hash matter; each of
them depends on lower bits alone, so six running XORs give all states.  The
digest is a per-object helper applied through an Arrow-batched pandas UDF,
so Spark partitions the objects and the bytes never pass through the
driver.  It is not claimed to be byte-compatible with any other
implementation.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Base64 alphabet of the signature characters, in order.
B64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
ROLLING_WINDOW = 7
MIN_BLOCKSIZE = 3
SPAMSUM_LENGTH = 64
HASH_PRIME = 0x01000193
HASH_INIT = 0x28021967
CHUNK = 1 << 20

_START = np.uint8(HASH_INIT & 63)
_FACTOR = np.uint8(HASH_PRIME & 63)


def rolling_hash(data: np.ndarray) -> np.ndarray:
    """The 32-bit rolling hash after each byte of ``data``."""
    total = np.zeros(data.size, dtype=np.uint32)
    mixed = np.zeros(data.size, dtype=np.uint32)
    for age in range(min(ROLLING_WINDOW, data.size)):
        seen = data[: data.size - age].astype(np.uint32)
        # A byte counts once by itself and once for each step it has left in the window.
        total[age:] += seen * np.uint32(1 + ROLLING_WINDOW - age)
        mixed[age:] ^= seen << np.uint32(5 * age)
    return total + mixed


@dataclass
class Cuts:
    """Where one block size cuts an object: the first ends, the last one and their number."""

    first: list[int] = field(default_factory=list)
    last: int = 0
    count: int = 0


def find_cuts(data: np.ndarray, sizes: list[int]) -> tuple[list[Cuts], bool]:
    """The cuts of each block size, and whether the rolling hash ends at a value other than 0.

    Each size is twice the one before, so its cuts are among those.
    """
    cuts = [Cuts() for _ in sizes]
    roll = np.zeros(1, dtype=np.uint32)
    for start in range(0, data.size, CHUNK):
        before = min(start, ROLLING_WINDOW - 1)
        roll = rolling_hash(data[start - before : start + CHUNK])[before:]
        at, value = np.arange(start + 1, start + 1 + roll.size), roll
        for size, found in zip(sizes, cuts):
            hit = value % np.uint32(size) == np.uint32(size - 1)
            at, value = at[hit], value[hit]
            if not at.size:
                break
            found.first += at[: SPAMSUM_LENGTH - 1 - len(found.first)].tolist()
            found.last = int(at[-1])
            found.count += at.size
    return cuts, bool(roll[-1])


def piece_hashes(data: np.ndarray, ends: list[int]) -> list[int]:
    """The six low bits of the hash of each piece; a piece starts where the one before ends."""
    out = []
    state = _START
    for start in range(0, ends[-1] if ends else 0, CHUNK):
        part = data[start : min(start + CHUNK, ends[-1])]
        inside = [e - start for e in ends if start < e <= start + part.size]
        starts = np.array([0, *[e for e in inside if e < part.size]])
        lengths = np.diff(np.append(starts, part.size))
        first = np.full(starts.size, _START)
        first[0] = state
        old, new = np.zeros_like(part), np.zeros_like(part)
        for bit in range(6):
            # What flips this bit at each byte: the byte itself and the lower bits of the state.
            flips = ((old * _FACTOR) ^ part) >> bit & 1
            run = np.bitwise_xor.accumulate(flips)
            base = (first >> bit & 1) ^ np.where(starts > 0, run[starts - 1], 0).astype(np.uint8)
            after = run ^ np.repeat(base, lengths)
            new |= after << bit
            old |= (after ^ flips) << bit
        out += new[np.array(inside, dtype=np.int64) - 1].tolist()
        state = _START if inside and inside[-1] == part.size else new[-1]
    return out


def _ends(found: Cuts, open_end: bool, n: int, cap: int) -> list[int]:
    """Where the pieces end; after ``cap - 1`` pieces the rest is one piece."""
    ends = found.first[: cap - 1]
    if open_end:
        return [*ends, n]
    return [*ends, found.last] if found.count >= cap else ends


def _signature(data: np.ndarray, ends: list[int]) -> str:
    # An object that ends in a cut has an empty last piece.
    empty = len(ends) > 1 and ends[-1] == ends[-2]
    hashes = piece_hashes(data, ends[:-1] if empty else ends)
    return "".join(B64[h] for h in [*hashes, *([int(_START)] if empty else [])])


def fuzzy_digest(content: bytes) -> str:
    """``blocksize:sig1:sig2`` of ``content``."""
    data = np.frombuffer(content, dtype=np.uint8)
    if not data.size:
        return f"{MIN_BLOCKSIZE}::"
    sizes = [MIN_BLOCKSIZE]
    while sizes[-1] * SPAMSUM_LENGTH < data.size:
        sizes.append(2 * sizes[-1])
    cuts, open_end = find_cuts(data, [*sizes, 2 * sizes[-1]])
    k = len(sizes) - 1
    while k and len(_ends(cuts[k], open_end, data.size, SPAMSUM_LENGTH)) < SPAMSUM_LENGTH // 2:
        k -= 1
    first = _signature(data, _ends(cuts[k], open_end, data.size, SPAMSUM_LENGTH))
    second = _signature(data, _ends(cuts[k + 1], open_end, data.size, SPAMSUM_LENGTH // 2))
    return f"{sizes[k]}:{first}:{second}"


@pandas_udf(StringType())
def _fuzzy_udf(content: pd.Series) -> pd.Series:
    return content.map(lambda b: None if b is None else fuzzy_digest(b))


def fuzzy_hash(content: Column) -> Column:
    """Column of fuzzy digests; NULL content gives NULL."""
    return _fuzzy_udf(content)
