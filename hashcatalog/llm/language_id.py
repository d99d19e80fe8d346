"""Identify languages by unigrams of word pieces, over all segmentations.

A fixed public vocabulary names the pieces; each language gives them its own
probabilities.  A word's probability is the sum over every way to cut it into
pieces, which a forward pass over its letters computes without listing them.
A text belongs to the language under which its words are most probable.
"""

from __future__ import annotations

import base64
import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashcatalog.llm.byte_bpe import LETTER, classes
from hashcatalog.llm.windows import Hashes, mix

#: Texts of each language that the model learns from, at most about so many, chosen by hash; a language with fewer gives all.
TRAINING_TEXTS = 6000
#: Letters scanned at once, at least; the words a worker remembers.
SCAN, REMEMBERED = 1 << 18, 1 << 20
#: The probability of a piece that a language never showed, against one count.
UNSEEN = 0.01


def read_pieces(path: str | None = None) -> list[str]:
    """The letter-only tokens of a public vocabulary, by default the multilingual ranks in TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    found = set()
    with open(path, "rb") as file:
        for line in file:
            text = base64.b64decode(line.split()[0]).decode(errors="replace").strip().lower()
            if text.isalpha():
                found.add(text)
    return sorted(found)


def words(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, Hashes]:
    """The runs of letters in lower case: start and length among the joined code points, and text."""
    joined = [x.lower() + "\n" for x in texts]
    points = np.frombuffer("".join(joined).encode("utf-32-le"), dtype=np.uint32)
    letter = np.concatenate(([False], classes()[points] == LETTER))
    edges = np.flatnonzero(np.diff(letter.view(np.int8)))
    start, end = edges[::2], edges[1::2]
    length = end - start
    text = np.searchsorted(np.cumsum([len(x) for x in joined]), start, side="right")
    return start, length, text, Hashes(points.astype(np.uint64) + np.uint64(1))


def portions(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Where to cut a list of texts so that each part has little more than ``SCAN`` letters, or one text."""
    first = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= SCAN or i + 1 == len(texts):
            yield first, i + 1
            first, size = i + 1, 0


def piece_numbers(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The pieces' hashes in order, and which piece each belongs to."""
    size = np.array([len(x) for x in pieces])
    points = np.frombuffer("".join(pieces).encode("utf-32-le"), dtype=np.uint32)
    hashes = mix(Hashes(points.astype(np.uint64) + np.uint64(1)).at(np.cumsum(size) - size, size) + size.astype(np.uint64))
    order = np.argsort(hashes)
    return hashes[order], order


def found_pieces(hashes: Hashes, start: np.ndarray, size: int, table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The number of the piece of ``size`` letters at each place, or -1."""
    own = mix(hashes.at(start, size) + np.uint64(size))
    at = np.minimum(np.searchsorted(table[0], own), len(table[0]) - 1)
    return np.where(table[0][at] == own, table[1][at], -1)


class Model:
    """Log-probabilities of pieces for each language; the last row is for letters outside the vocabulary."""

    def __init__(self, pieces: list[str], languages: list[str], counts: np.ndarray):
        self.table, self.languages = piece_numbers(pieces), languages
        self.sizes = sorted({1, *map(len, pieces)})
        smooth = np.vstack([counts, np.zeros((1, len(languages)))]) + UNSEEN
        self.chance = smooth / smooth.sum(axis=0)
        self.known = np.zeros(0, dtype=np.uint64)
        self.logs = np.zeros((0, len(languages)))

    def forward(self, hashes: Hashes, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        """The log of each word's probability, summed over all its segmentations."""
        order = np.argsort(-length, kind="stable")
        start, length = start[order], length[order]
        # Only as many sums as the longest piece has letters are held.  They share a scale, so long words don't vanish.
        held = self.sizes[-1] + 1
        sums = np.zeros((held, len(start), len(self.languages)))
        sums[0] = 1.0
        scale = np.zeros(sums.shape[1:])
        out = np.zeros(sums.shape[1:])
        n = len(start)
        for end in range(1, int(length.max(initial=0)) + 1):
            now = np.zeros((n, len(self.languages)))
            for size in self.sizes:
                if size > end:
                    break
                piece = found_pieces(hashes, start[:n] + end - size, size, self.table)
                before = sums[(end - size) % held]
                if size == 1:
                    now += before[:n] * self.chance[piece]
                else:
                    has = np.flatnonzero(piece >= 0)
                    now[has] += before[has] * self.chance[piece[has]]
            sums[end % held, :n] = now
            if end % 8 == 0:
                sums[:, :n] /= now
                scale[:n] += np.log(now)
            left = int(np.searchsorted(-length, -end, side="left"))
            out[left:n] = np.log(sums[end % held, left:n]) + scale[left:n]
            n = left
        placed = np.empty_like(out)
        placed[order] = out
        return placed

    def score(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Each text's log-probability by language, and its number of words."""
        start, length, text, hashes = words(texts)
        total = np.zeros((len(texts), len(self.languages)))
        count = np.bincount(text, minlength=len(texts))
        if len(start):
            own, first, inverse = np.unique(mix(hashes.at(start, length) + length.astype(np.uint64)), return_index=True, return_inverse=True)
            if len(self.known) > REMEMBERED:
                self.known, self.logs = self.known[:0], self.logs[:0]
            new = ~np.isin(own, self.known, assume_unique=True)
            if new.any():
                logs = self.forward(hashes, start[first[new]], length[first[new]])
                known = np.concatenate((self.known, own[new]))
                order = np.argsort(known)
                self.known, self.logs = known[order], np.concatenate((self.logs, logs))[order]
            logs = self.logs[np.searchsorted(self.known, own)][inverse]
            for k in range(len(self.languages)):
                total[:, k] = np.bincount(text, weights=logs[:, k], minlength=len(texts))
        return total, count


def learn(labelled: DataFrame, pieces: list[str], most: int = TRAINING_TEXTS) -> Model:
    """Count the pieces of (text, lang) in all texts of a language, or a sample of about ``most``.

    Only the counts reach the driver, at most one for each piece and language.
    """
    labelled = labelled.where("text is not null and lang is not null").select("text", "lang")
    sizes = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n_texts"))
    drawn = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) * F.col("n_texts") < F.lit(1_000_000 * most)
    labelled = labelled.join(F.broadcast(sizes), "lang").where((F.col("n_texts") <= most) | drawn).select("text", "lang")

    sizes = sorted(set(map(len, pieces)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, seen = piece_numbers(pieces), Counter()
        for batch in batches:
            every, own_language = batch.column("text").to_pylist(), np.array(batch.column("lang").to_pylist(), dtype=object)
            for first, last in portions(every):
                texts, languages = every[first:last], own_language[first:last]
                start, length, text, hashes = words(texts)
                # Every letter, with the letters that follow it in its word and the word's text.
                word = np.repeat(np.arange(len(start)), length)
                place = np.arange(len(word)) - np.repeat(np.cumsum(length) - length, length)
                at, after, text = start[word] + place, length[word] - place, text[word]
                for size in sizes:
                    fits = after >= size
                    piece = found_pieces(hashes, at[fits], size, table)
                    for language in set(languages):
                        own = piece[(piece >= 0) & (languages[text[fits]] == language)]
                        number, count = np.unique(own, return_counts=True)
                        seen.update(dict(zip(((language, int(x)) for x in number), count.tolist())))
        if seen:
            rows = [(*key, count) for key, count in seen.items()]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], names=["lang", "piece", "n"])

    counted = labelled.mapInArrow(run, "lang string, piece long, n long").groupBy("lang", "piece").agg(F.sum("n").alias("n"))
    rows = counted.toPandas()
    languages = sorted(rows["lang"].unique())
    counts = np.zeros((len(pieces), len(languages)))
    counts[rows["piece"].to_numpy(dtype=np.int64), np.searchsorted(np.array(languages, dtype=object), rows["lang"])] = rows["n"]
    return Model(pieces, languages, counts)


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, lang_pred, score): the most probable language and its share of the probability.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text if the model has learned no language.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [x or "" for x in batch.column("text").to_pylist()]
            names, scores = [], []
            for first, last in portions(texts):
                if not model.languages:
                    names += [None] * (last - first)
                    scores += [0.0] * (last - first)
                    continue
                logs, count = model.score(texts[first:last])
                share = np.exp(logs - logs.max(axis=1, keepdims=True))
                names += [model.languages[k] if n else None for k, n in zip(logs.argmax(axis=1), count)]
                scores += np.where(count > 0, 1 / share.sum(axis=1), 0.0).tolist()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([x or "und" for x in names], pa.string()), pa.array(scores, pa.float64())],
                names=["doc_id", "lang_pred", "score"],
            )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, lang_pred string, score double")


def held_out(doc_id: Column | str) -> Column:
    """Whether a document is kept from training: one third of all, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))
