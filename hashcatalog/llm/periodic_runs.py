"""Find stretches of a text that repeat with a fixed period, and keep their first period.

A *run* is a stretch of words with smallest period ``p``, at least two
periods long, that no neighbouring word extends.  Its words, and those a
period later, are a maximal pair: two places that agree for a while, after
different words and before different words.  All maximal pairs come from one
pass over the tree of common prefixes (LCP intervals), from its leaves up.
Each node holds its places in text order with the word to their left.  Where
two children meet, neighbouring places with different left words are a pair,
and a pair no further apart than it is long is a run as it stands.  Places
beyond the neighbours can be left out: so close together, they only repeat
the run with a multiple of its period.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashcatalog.llm.texts import word_hashes
from hashcatalog.llm.windows import Hashes, mix

LEAST_WORDS = 12
#: Words whose suffixes are sorted together; a longer text is sorted alone.
BLOCK = 1 << 18
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
SCHEMA = "doc_id long, n_words long, runs array<struct<start:long, length:long, period:long>>, collapsed binary"


def repeated_places(units: np.ndarray, texts: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Places whose next ``least`` units stand twice in their text, and a number for what stands there."""
    if len(units) < least:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    windows = mix(Hashes(units).all(least) + texts[: len(units) - least + 1])
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    again = np.concatenate(([False], same)) | np.concatenate((same, [False]))
    group = np.cumsum(np.concatenate(([True], ~same)))
    return order[again], group[again]


def first_ranks(units: np.ndarray, texts: np.ndarray, places: np.ndarray, least: int) -> np.ndarray:
    """The rank of the ``least`` units at each of ``places``, and where these end, in the order of texts and units.

    Other places have negative ranks.
    """
    last = len(units) - 1
    places = np.union1d(places, np.minimum(places + least, last))
    keys = [units[np.minimum(places + k, last)] for k in reversed(range(least))] + [texts[places]]
    order = np.lexsort(keys)
    fresh = np.zeros(len(order), dtype=bool)
    fresh[0] = True
    for key in keys:
        fresh[1:] |= key[order[1:]] != key[order[:-1]]
    rank = -1 - np.arange(len(units) + 1, dtype=np.int64)
    rank[places[order]] = np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))
    return rank


def sorted_suffixes(rank: np.ndarray, places: np.ndarray, least: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The places in suffix order, and the rank of every place by its first ``least``, 2 * ``least``, ... units.

    Ranks double the length that they tell apart (prefix doubling).  Only
    places that still share a rank are sorted again.
    """
    size, chosen = len(rank) - 1, places
    levels, length = [rank], least
    while len(places):
        after = rank[np.minimum(places + length, size)]
        own = rank[places]
        order = np.lexsort((after, own))
        places, own, after = places[order], own[order], after[order]
        fresh = np.concatenate(([True], own[1:] != own[:-1]))
        split = fresh | np.concatenate(([True], after[1:] != after[:-1]))
        at = np.arange(len(places))
        old = np.maximum.accumulate(np.where(fresh, at, 0))
        new = own + np.maximum.accumulate(np.where(split, at, 0)) - old
        rank = rank.copy()
        rank[places] = new
        levels.append(rank)
        single = split & np.concatenate((split[1:], [True]))
        places, length = places[~single], 2 * length
    return chosen[np.argsort(rank[chosen])], levels


def common_prefixes(units: np.ndarray, places: np.ndarray, levels: list[np.ndarray], least: int) -> np.ndarray:
    """How many units each place has in common with the one before it in suffix order; 0 below ``least``."""
    a, b = places[:-1], places[1:]
    length = np.zeros(len(b), dtype=np.int64)
    last = len(units)
    for k in reversed(range(len(levels))):
        same = levels[k][np.minimum(a + length, last)] == levels[k][np.minimum(b + length, last)]
        length[same] += least << k
    open_ = length > 0
    for _ in range(least - 1):
        left, right = np.minimum(a + length, last - 1), np.minimum(b + length, last - 1)
        open_ = open_ & (units[left] == units[right])
        length += open_
    return np.concatenate(([0], length))


def maximal_pairs(places: list[int], common: list[int], left: list[int], shortest: int) -> dict[tuple[int, int], int]:
    """{(start, length): period} of all runs among places in suffix order.

    ``common`` is as from ``common_prefixes``; ``left`` names the word before each place.
    """
    found: dict[tuple[int, int], int] = {}

    def pair(i: tuple[int, int], j: tuple[int, int], depth: int) -> None:
        period = j[0] - i[0]
        if period <= depth and period + depth >= shortest and i[1] != j[1]:
            run = (i[0], period + depth)
            found[run] = min(period, found.get(run, period))

    # Nodes that wait for the next child of their parent, each with the parent's depth.
    waiting: list[tuple[int, list]] = []
    for place, word, following in zip(places, left, [*common[1:], 0]):
        node = [(place, word)]
        while waiting and waiting[-1][0] >= following:
            depth, other = waiting.pop()
            few, many = (node, other) if len(node) < len(other) else (other, node)
            for own in few:
                k = bisect_left(many, own)
                if k < len(many):
                    pair(own, many[k], depth)
                if k:
                    pair(many[k - 1], own, depth)
            if len(few) < 16:
                for own in few:
                    insort(many, own)
            else:
                many += few
                many.sort()
            node = many
        if following:
            waiting.append((following, node))
    return found


def runs_of(texts: list[np.ndarray], shortest: int = LEAST_WORDS) -> list[list[tuple[int, int, int]]]:
    """The (start, length, period) of the runs of each text, given as numbers that stand for its units."""
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    least = max(1, (shortest + 1) // 2)
    # A unit of its own before each text and after the last one keeps texts apart.
    lengths = np.array([len(x) + 1 for x in texts], dtype=np.int64)
    starts = np.cumsum(lengths) - lengths
    units = np.zeros(int(lengths.sum()) + 1, dtype=np.uint64)
    number = np.repeat(np.arange(len(texts) + 1, dtype=np.uint64), np.append(lengths, 1))
    for start, text in zip(starts, texts):
        units[start + 1 : start + 1 + len(text)] = text
    edges = np.append(starts, len(units) - 1)
    units[edges] = mix(np.arange(len(edges), dtype=np.uint64) + np.uint64(1 << 62))

    places, group = repeated_places(units, mix(number), least)
    if not len(places):
        return out
    nearest = np.full(len(units), len(units), dtype=np.int64)
    gap = np.where(group[1:] == group[:-1], places[1:] - places[:-1], len(units))
    nearest[places[1:]] = gap
    nearest[places[:-1]] = np.minimum(nearest[places[:-1]], gap)
    places, levels = sorted_suffixes(first_ranks(units, number, places, least), places, least)
    common = common_prefixes(units, places, levels, least)
    # A place whose longest match is shorter than the way to its nearest one is in no run.
    longest = np.maximum(common, np.append(common[1:], 0))
    useful = np.flatnonzero(longest >= nearest[places])
    if not len(useful):
        return out
    between = np.minimum.reduceat(common[: useful[-1] + 1], np.append(0, useful[:-1] + 1))
    places = places[useful]
    found = maximal_pairs(places.tolist(), between.tolist(), units[places - 1].tolist(), shortest)
    for (start, length), period in sorted(found.items()):
        text = int(np.searchsorted(starts, start, side="right")) - 1
        out[text].append((start - 1 - int(starts[text]), length, period))
    return out


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words without those that any run holds after its first period."""
    edge = np.zeros(len(words) + 1, dtype=np.int64)
    for start, length, period in runs:
        edge[start + period] += 1
        edge[start + length] -= 1
    gone = np.cumsum(edge[:-1]) > 0
    return b" ".join(word for word, x in zip(words, gone.tolist()) if not x)


def find_runs(docs: DataFrame, shortest: int = LEAST_WORDS) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, runs and the ``collapsed`` text.

    Words are runs of anything but ASCII white space, numbered from 0, and
    compared by 64-bit hashes.  Runs have ``shortest`` words or more; they are
    sorted by start.  The collapsed text keeps each run's first period, its
    words joined by one space.  A null or empty text has no words.  Rows with
    equal ids each get a row.  Texts are handled where they are read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held: list[np.ndarray] = []
            size = first = 0
            data = [x or b"" for x in batch.column("text").cast(pa.binary()).to_pylist()]
            ids = batch.column("doc_id")
            for i, words in enumerate(word_hashes(iter(data))):
                held.append(words)
                size += len(words)
                if size >= BLOCK or i == len(data) - 1:
                    columns = zip(*[
                        (len(own), [dict(zip(("start", "length", "period"), x)) for x in runs], collapsed(text.split(), runs) if runs else b" ".join(text.split()))
                        for own, runs, text in zip(held, runs_of(held, shortest), data[first : i + 1])
                    ])
                    kinds = (pa.int64(), pa.list_(RUN), pa.binary())
                    arrays = [pa.array(column, kind) for column, kind in zip(columns, kinds)]
                    yield pa.RecordBatch.from_arrays([ids[first : i + 1], *arrays], names=["doc_id", "n_words", "runs", "collapsed"])
                    held, size, first = [], 0, i + 1

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, SCHEMA)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one, and digests of all runs and of the collapsed text."""
    found = find_runs(docs)
    ranked = F.transform("runs", lambda x: F.struct(x["length"].alias("length"), (-x["start"]).alias("start"), (-x["period"]).alias("period")))
    lines = F.transform("runs", lambda x: F.concat(F.concat_ws(",", x["start"], x["length"], x["period"]), F.lit("\n")))
    longest = found.withColumn("longest", F.array_max(ranked))
    length, period = F.col("longest.length"), -F.col("longest.period")
    return longest.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), length.alias("length"),
        period.alias("period"), F.floor(1000 * length / period).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"), "n_words",
    )
