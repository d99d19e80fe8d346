"""Byte-level BPE: texts to token ids and back.

Pre-tokens are found without a regular expression.  Every code point becomes
a symbol: its class, and for white space and apostrophes what follows.  A
state machine over the symbols tells where a pre-token starts.  Its steps are
functions from states to states; these compose associatively, so a scan of
compositions gives the state at every place of a whole batch of texts at
once.  The slices between boundaries go through a cache of merged pairs.
"""

from __future__ import annotations

import base64
import heapq
import os
import sys
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType

from hashcatalog.llm.texts import extended, portions

#: The states: in a run of letters, numbers or others; after a space that joins the next run;
#: in white space; one or two letters before the end of a contraction; and between pre-tokens.
IN_LETTERS, IN_NUMBERS, IN_OTHERS, JOINING, IN_SPACE, ONE_LEFT, TWO_LEFT, BETWEEN = range(8)
#: The symbols: letter, number, other; an apostrophe before a contraction's one or two letters;
#: the last white space before a text goes on, if a plain space or not; other white space; a text's end.
LETTER, NUMBER, OTHER, SHORT, LONG, PLAIN, LAST_SPACE, SPACE, END = range(9)
#: What may follow an apostrophe as a pre-token of its own.
SHORT_CONTRACTIONS, LONG_CONTRACTIONS = "stmd", ("re", "ve", "ll")
#: Code points scanned at once, at least; texts stay whole.
SCAN = 1 << 18
#: Steps composed one after the other in each row of the scan.
STRIDE = 64
#: Pre-tokens whose merges a worker remembers.
REMEMBERED = 1 << 19
#: From this length on, a pre-token's pairs are kept in a heap.
LONG_PIECE = 100


@lru_cache(maxsize=1)
def classes() -> np.ndarray:
    """The class of every code point, by the Unicode version of the tokenizer library."""
    points = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    table = np.full(sys.maxunicode + 1, OTHER, dtype=np.uint8)
    for pattern, kind in ((r"\p{L}", LETTER), (r"\p{N}", NUMBER), (r"\s", SPACE)):
        bytewise = tiktoken.Encoding(
            "classes", pat_str=pattern, mergeable_ranks={bytes([x]): x for x in range(256)}, special_tokens={}
        )
        members = bytes(bytewise.encode_ordinary(points)).decode()
        table[np.frombuffer(members.encode("utf-32-le"), dtype=np.uint32)] = kind
    return table


@lru_cache(maxsize=1)
def machine() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The symbols' functions, all their compositions, and where pre-tokens start.

    Returns each symbol's number among the functions, each function's result
    for each state, the number of ``second after first`` for two functions,
    and whether a pre-token starts at a symbol met in a state.
    """
    step = np.empty((9, 8), dtype=np.uint8)
    step[:] = np.array([IN_LETTERS, IN_NUMBERS, IN_OTHERS, ONE_LEFT, TWO_LEFT, JOINING, IN_SPACE, IN_SPACE, BETWEEN])[:, None]
    step[LETTER, [TWO_LEFT, ONE_LEFT]] = ONE_LEFT, BETWEEN
    step[np.ix_([SHORT, LONG], [IN_OTHERS, JOINING])] = IN_OTHERS
    starts = np.ones((9, 8), dtype=bool)
    starts[LETTER, [IN_LETTERS, JOINING, ONE_LEFT, TWO_LEFT]] = False
    starts[NUMBER, [IN_NUMBERS, JOINING]] = False
    starts[np.ix_([OTHER, SHORT, LONG], [IN_OTHERS, JOINING])] = False
    starts[SPACE, IN_SPACE] = False
    known = {tuple(row): i for i, row in reversed(list(enumerate(dict.fromkeys(map(tuple, step)))))}
    functions = sorted(known, key=known.get)
    number = np.array([known[tuple(row)] for row in step])
    at = 0
    while at < len(functions):
        for other in functions[: at + 1]:
            for first, second in ((functions[at], other), (other, functions[at])):
                both = tuple(second[x] for x in first)
                if both not in known:
                    known[both] = len(functions)
                    functions.append(both)
        at += 1
    after = np.array([[known[tuple(b[x] for x in a)] for b in functions] for a in functions])
    return number.astype(np.uint8), np.array(functions, dtype=np.uint8), after.astype(np.uint8), starts


def states(steps: np.ndarray) -> np.ndarray:
    """The state after each step, beginning between pre-tokens."""
    _, functions, after, _ = machine()
    rows = -(-len(steps) // STRIDE)
    table = np.full(rows * STRIDE, steps[-1], dtype=np.uint8)
    table[: len(steps)] = steps
    table = np.ascontiguousarray(table.reshape(rows, STRIDE).T)
    for k in range(1, STRIDE):
        table[k] = after[table[k - 1], table[k]]
    done, apart = table[-1].copy(), 1
    while apart < rows:
        done[apart:] = after[done[:-apart], done[apart:]]
        apart *= 2
    before = np.full(rows, BETWEEN, dtype=np.uint8)
    before[1:] = functions[done[:-1], BETWEEN]
    return functions[table, before[None, :]].T.ravel()[: len(steps)]


def boundaries(points: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where pre-tokens start among code points; ``ends`` are places between texts."""
    symbols = classes()[points]
    symbols[ends] = END
    space = symbols == SPACE
    last = space[:-1] & ~space[1:] & (symbols[1:] != END)
    symbols[:-1][last] = np.where(points[:-1][last] == 0x20, PLAIN, LAST_SPACE)
    quotes = np.flatnonzero(points[:-1] == 0x27)
    if len(quotes):
        one = points[quotes + 1]
        two = points[np.minimum(quotes + 2, len(points) - 1)]
        symbols[quotes[np.isin(one, [ord(x) for x in SHORT_CONTRACTIONS])]] = SHORT
        for a, b in LONG_CONTRACTIONS:
            symbols[quotes[(one == ord(a)) & (two == ord(b))]] = LONG
    number, _, _, starts = machine()
    state = np.full(len(symbols), BETWEEN, dtype=np.uint8)
    state[1:] = states(number[symbols])[:-1]
    return np.flatnonzero(starts[symbols, state])


class Encoder:
    """Merges pre-tokens by the ranks of a vocabulary, given as the lines of its file."""

    def __init__(self, lines: bytes):
        pairs = (line.split() for line in lines.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.known: dict[str, tuple[int, ...]] = {}

    def merge(self, piece: bytes) -> tuple[int, ...]:
        """Join the neighbours with the lowest rank, leftmost first, until none is left."""
        ranks, none = self.ranks, len(self.ranks) + 1
        if piece in ranks:
            return (ranks[piece],)
        if len(piece) >= LONG_PIECE:
            return self._merge_long(piece)
        parts = [piece[i : i + 1] for i in range(len(piece))]
        found = [ranks.get(piece[i : i + 2], none) for i in range(len(piece) - 1)]
        while found and (least := min(found)) < none:
            i = found.index(least)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del found[i]
            if i < len(found):
                found[i] = ranks.get(parts[i] + parts[i + 1], none)
            if i:
                found[i - 1] = ranks.get(parts[i - 1] + parts[i], none)
        return tuple([ranks[x] for x in parts])

    def _merge_long(self, piece: bytes) -> tuple[int, ...]:
        ranks, size = self.ranks, len(piece)
        end = list(range(1, size + 1))
        before = list(range(-1, size - 1))
        heap = [(ranks[piece[i : i + 2]], i, i + 2) for i in range(size - 1) if piece[i : i + 2] in ranks]
        heapq.heapify(heap)
        while heap:
            _, i, stop = heapq.heappop(heap)
            middle = end[i]
            if middle <= i or middle >= size or end[middle] != stop:
                continue  # one of the two has been merged meanwhile
            end[i], end[middle] = stop, -1
            if stop < size:
                before[stop] = i
                if (rank := ranks.get(piece[i : end[stop]])) is not None:
                    heapq.heappush(heap, (rank, i, end[stop]))
            if (left := before[i]) >= 0 and (rank := ranks.get(piece[left:stop])) is not None:
                heapq.heappush(heap, (rank, left, stop))
        out, i = [], 0
        while i < size:
            out.append(ranks[piece[i : end[i]]])
            i = end[i]
        return tuple(out)

    def encode(self, texts: list[str]) -> Iterator[list[int]]:
        """The token ids of each text."""
        held: list[str] = []
        size = 0
        for text in texts:
            held.append(text)
            size += len(text) + 1
            if size >= SCAN:
                yield from self._encode(held)
                held, size = [], 0
        if held:
            yield from self._encode(held)

    def _encode(self, texts: list[str]) -> Iterator[list[int]]:
        joined = "\n".join(texts) + "\n"
        points = np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32)
        ends = np.cumsum([len(x) + 1 for x in texts]) - 1
        cuts = boundaries(points, ends)
        stops = np.searchsorted(cuts, ends).tolist()
        cuts = cuts.tolist()
        known, first = self.known, 0
        for stop in stops:
            out: list[int] = []
            at = cuts[first]
            for end in cuts[first + 1 : stop + 1]:
                piece = joined[at:end]
                at = end
                ids = known.get(piece)
                if ids is None:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    ids = self.merge(piece.encode())
                    if len(piece) < LONG_PIECE:
                        known[piece] = ids
                out += ids
            first = stop + 1
            yield out

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=1)
def encoder(lines: bytes) -> Encoder:
    return Encoder(lines)


def read_ranks(path: str | None = None) -> bytes:
    """The vocabulary's file; without a path, the 50,000 ranks in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Add ``tokens``, the ids of each text, and ``offsets``, where their bytes start.

    A null text gives no tokens.  Columns named so before are replaced.
    """
    docs = docs.drop("tokens", "offsets")
    schema = extended(docs.schema, tokens=ArrayType(IntegerType()), offsets=ArrayType(IntegerType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(ranks)
        size = np.zeros(max(own.tokens) + 1, dtype=np.int64)
        size[list(own.tokens)] = [len(x) for x in own.tokens.values()]
        for batch in portions(batches):
            tokens = list(own.encode([x or "" for x in batch.column("text").to_pylist()]))
            offsets = [(np.cumsum(size[x]) - size[x]).astype(np.int32) if x else [] for x in tokens]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(tokens, pa.list_(pa.int32())), pa.array(offsets, pa.list_(pa.int32()))],
                names=[*batch.schema.names, "tokens", "offsets"],
            )

    return docs.mapInArrow(run, schema)


def decode_tokens(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Add ``decoded``, the bytes that each row's ``tokens`` stand for; null tokens give none."""
    encoded = encoded.drop("decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            decoded = [encoder(ranks).decode(x or []) for x in batch.column("tokens").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(decoded, pa.binary())], names=[*batch.schema.names, "decoded"]
            )

    return encoded.mapInArrow(run, extended(encoded.schema, decoded=BinaryType()))


def round_trip_digests(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Per document: doc_id, n_tokens, and digests of its ids and of what they decode to.

    Encodes and decodes where the text is read, so no ids travel.  The ids
    are digested as decimals joined by one space.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(ranks)
        decimals = {rank: str(rank) for rank in own.tokens}
        for batch in batches:
            rows = [
                (len(x), sha256(" ".join(map(decimals.__getitem__, x)).encode()).hexdigest(), sha256(own.decode(x)).hexdigest())
                for x in own.encode([x or "" for x in batch.column("text").to_pylist()])
            ]
            if rows:
                columns = [pa.array(x) for x in zip(*rows)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), *columns], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
                )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
