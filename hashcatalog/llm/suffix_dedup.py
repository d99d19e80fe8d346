"""Remove long byte strings that already stand earlier in the corpus.

The corpus is parsed prefix-free: hashes that roll over the bytes place
triggers, which cut each text into phrases that overlap so far that every
string of the wanted length lies in exactly one phrase.  Highly repetitive
text thus becomes a small dictionary of distinct phrases and a parse that
says where they stand.  Suffix arrays over the dictionary's phrases bring equal
strings together, and the smallest document that holds a phrase tells the
first place of a string from its repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashcatalog.llm.repeats import cut_phrases, dictionary, parse, repeated, spans, without
from hashcatalog.llm.texts import LAST, identified, stored
from hashcatalog.llm.windows import Hashes, covered, mix, phrases

#: Bytes in a repeated string, at least.
STRING_BYTES = 100
#: Phrases that are sorted together; a trigger with more is spread over several blocks.
BLOCK_PHRASES = 4096
PHRASES = "trigger long, content long, doc long, windows int, data binary"
FOUND = "trigger long, content long, offset int, length int, doc long, string long"


def byte_units(texts: Iterator[bytes]) -> Iterator[np.ndarray]:
    for text in texts:
        yield np.frombuffer(text, dtype=np.uint8).astype(np.uint64) + np.uint64(1)


def suffix_classes(data: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``width`` bytes.

    Returns the suffix array and, for each place in it, whether the suffix
    differs from the one before within these bytes.
    """
    strings = np.lib.stride_tricks.sliding_window_view(data, width)[starts].view(f"S{width}").ravel()
    order = np.argsort(strings)
    ranked = strings[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = ranked[1:] != ranked[:-1]
    return order, new


def repeats_within(units: np.ndarray, width: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The runs of windows (start, windows) that start earlier in the same text too."""
    none = np.zeros(0, dtype=np.int64)
    parts = list(phrases(iter([(0, units)]), width, seed))
    if not parts:
        return none, none
    start, windows, trigger = (np.concatenate([p[x] for p in parts]) for x in ("start", "windows", "trigger"))
    _, inverse, count = np.unique(trigger, return_inverse=True, return_counts=True)
    again = count[inverse] > 1
    if not again.any():
        return none, none
    start, windows = start[again], windows[again]
    at = np.repeat(start - np.cumsum(windows) + windows, windows) + np.arange(windows.sum())
    at.sort()
    hashes = []
    for low in range(0, len(units), 1 << 19):  # whole texts, a bounded part at a time
        own = at[(at >= low) & (at < low + (1 << 19))]
        hashes.append(mix(Hashes(units[low : low + (1 << 19) + width]).at(own - low, width)))
    _, first = np.unique(np.concatenate(hashes), return_index=True)
    later = np.ones(len(at), dtype=bool)
    later[first] = False
    return at[later], np.ones(int(later.sum()), dtype=np.int64)


def sort_dictionary(words: DataFrame, width: int) -> DataFrame:
    """Rows of ``FOUND``: windows of phrases that an earlier document holds.

    The phrases of one trigger stand together, as equal strings have equal
    triggers.  A trigger with more than ``BLOCK_PHRASES`` phrases is spread
    over blocks; these list their distinct strings with ``string``, their
    hash, to be compared across blocks.
    """
    sizes = words.groupBy("trigger").agg(F.count(F.lit(1)).alias("phrases"))
    parts = F.ceil(F.col("phrases") / BLOCK_PHRASES)
    dealt = (
        words.join(sizes, "trigger")
        .withColumn("block", F.when(parts > 1, F.pmod(F.col("content"), parts) + 1).otherwise(0))
        .drop("phrases")
        .repartition("trigger", "block")
        .sortWithinPartitions("trigger", "block")
    )

    def solve(table: pa.Table) -> pa.RecordBatch:
        cell = {x: table.column(x).to_numpy() for x in ("trigger", "content", "doc", "windows", "block")}
        texts = table.column("data").to_pylist()
        windows = cell["windows"].astype(np.int64)
        ends = np.cumsum([len(x) for x in texts])
        phrase = np.repeat(np.arange(len(texts)), windows)
        offset = np.arange(len(phrase)) - np.repeat(np.cumsum(windows) - windows, windows)
        starts = (ends - [len(x) for x in texts])[phrase] + offset
        data = np.frombuffer(b"".join(texts), dtype=np.uint8)
        order, new = suffix_classes(data, starts, width)
        rank = np.cumsum(new) - 1
        least = np.minimum.reduceat(cell["doc"][phrase][order], np.flatnonzero(new))[rank]
        earliest = np.empty(len(order), dtype=np.int64)
        earliest[order] = least
        spread = cell["block"][phrase] > 0
        known = earliest < cell["doc"][phrase]
        string = mix(Hashes(data.astype(np.uint64) + np.uint64(1)).at(starts, width)).view(np.int64)
        # Neighbouring windows with one verdict leave as one row.
        listed = np.flatnonzero(known | spread)
        joined = np.zeros(len(listed), dtype=bool)
        joined[1:] = (np.diff(listed) == 1) & (np.diff(phrase[listed]) == 0) & ~spread[listed[1:]]
        head = np.flatnonzero(~joined)
        at = listed[head]
        return pa.RecordBatch.from_arrays(
            [
                pa.array(cell["trigger"][phrase[at]]),
                pa.array(cell["content"][phrase[at]]),
                pa.array(offset[at].astype(np.int32)),
                pa.array(np.diff(np.append(head, len(listed))).astype(np.int32)),
                pa.array(cell["doc"][phrase[at]]),
                pa.array(string[at], mask=~spread[at]),
            ],
            names=["trigger", "content", "offset", "length", "doc", "string"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if batch.num_rows == 0:
                continue
            held.append(batch)
            if sum(x.num_rows for x in held) < BLOCK_PHRASES:
                continue
            table = pa.Table.from_batches(held)
            key = [table.column(x).to_numpy() for x in ("trigger", "block")]
            cuts = np.flatnonzero((key[0] != key[0][-1]) | (key[1] != key[1][-1]))
            if len(cuts):  # the last block may go on in the next batch
                yield solve(table.slice(0, cuts[-1] + 1))
                held = table.slice(cuts[-1] + 1).to_batches()
        if held:
            yield solve(pa.Table.from_batches(held))

    return stored(dealt.mapInArrow(run, FOUND), "sorted_phrases")


def remove_repeated_strings(docs: DataFrame, width: int = STRING_BYTES) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256 and kept.

    Texts are UTF-8 bytes, a null text is empty.  A byte goes if a string of
    ``width`` bytes around it also starts earlier: in a document with a
    smaller doc_id, or further up in the same one.  Strings may overlap, never
    cross documents, and are judged on the input.  ``n_spans`` counts the
    removed runs; ``kept`` holds the bytes left, or null where none was
    removed, and ``kept_sha256`` their digest.  A null doc_id sorts last.
    Rows with one doc_id never remove each other's bytes.
    """
    seed = width * 14 // 25
    texts = identified(docs)
    found = repeated(parse(texts, byte_units, width, seed))
    words = dictionary(found)

    def cut(text: bytes, doc: int, at: dict[str, np.ndarray]) -> Iterator[list[pa.Array]]:
        ends = at["start"] + at["windows"] + width - 1
        yield [
            pa.array(at["trigger"]), pa.array(at["content"]), pa.array(np.full(len(ends), doc)),
            pa.array(at["windows"]), pa.array([text[a:b] for a, b in zip(at["start"], ends)], pa.binary()),
        ]

    checked = sort_dictionary(cut_phrases(texts, words, cut, PHRASES), width)
    across = checked.where("string is not null")
    first = across.groupBy("string").agg(F.min("doc").alias("string_doc"), F.max("doc").alias("last_doc"))
    shared = (
        checked.where("string is null")
        .select("trigger", "content", "offset", "length")
        .unionByName(
            across.join(first.where("string_doc < last_doc"), "string")
            .where("string_doc < doc")
            .select("trigger", "content", "offset", "length")
        )
    )

    def remove(text: bytes, starts: np.ndarray, windows: np.ndarray) -> tuple:
        own, lengths = repeats_within(next(byte_units(iter([text]))), width, seed)
        starts, windows = np.concatenate((starts, own)), np.concatenate((windows, lengths))
        if not len(starts):
            return len(text), 0, 0, sha256(text).hexdigest(), None
        gone = covered(len(text), starts, windows, width)
        left = np.frombuffer(text, dtype=np.uint8)[~gone].tobytes()
        runs = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
        return len(text), int(gone.sum()), runs, sha256(left).hexdigest(), left

    schema = "n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    left = without(texts, spans(found, words, shared), remove, schema)
    return left.withColumn("doc_id", F.nullif("doc", F.lit(LAST))).select("doc_id", *left.columns[1:])
