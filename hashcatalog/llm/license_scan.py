"""Find short licence notices, also with small mistakes.

A notice with at most k errors, cut into k + 1 pieces, keeps one piece
unharmed.  So an exact search for the pieces finds every candidate, and only
there a bounded-error match checks the edits and gives the notice's span.
The words that tell licences apart, and versions, must be right all the same.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashcatalog.llm.texts import LAST, identified

#: Phrases that count wherever their words stand next to each other, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Short notices, in lower-case words, and their labels.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "licensed under the gnu general public license version 2": "gpl-2.0",
    "licensed under the gnu general public license version 3": "gpl-3.0",
    "licensed under the gnu lesser general public license": "lgpl",
    "licensed under cc by 4 0": "cc-by-4.0",
    "licensed under cc by sa 4 0": "cc-by-sa-4.0",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "licensed under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms with or without modification": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "all rights reserved": "reserved",
}
#: One error is allowed for so many letters of a notice.
LETTERS_PER_ERROR = 10
#: Words that tell one licence from another.  Only names of ``LONG_NAME`` letters or more may have an error, and one at most.
NAMES = {"apache", "gnu", "general", "lesser", "cc", "by", "sa", "nc", "nd", "mit", "mozilla"}
LONG_NAME = 6
#: Words are runs of digits, letters in lower case and anything beyond ASCII; the rest parts them.
WORDS = bytes(x + 32 if 65 <= x < 91 else x if 48 <= x < 58 or 97 <= x < 123 or x > 127 else 32 for x in range(256))
PLACES = "array<struct<label:string,first_word:long,last_word:long,errors:int,exact:boolean,score:double>>"


def identity(text: str) -> regex.Pattern:
    """What a place must hold, in words with a space on either side, to be this notice and not a similar one.

    Names may be spelled with spaces (M.I.T.) and joined with the next; the
    ".0" of a version may be missing.
    """
    out, last = "", None
    words = text.split()
    for i, word in enumerate(words):
        if word not in NAMES and not word.isdigit():
            continue
        if last != i - 1 or last is None:
            out += "(?<= )" if last is None else ".*(?<= )"
        if word == "0" and last == i - 1 and words[last].isdigit():
            out += "(?:0 )?(?![0-9])"
        elif word.isdigit():
            out += f"{word} "
        else:
            own = f"(?:{word}){{e<=1}}" if len(word) >= LONG_NAME else " ?".join(word)
            out += own + (" ?" if i + 1 < len(words) and (words[i + 1] in NAMES or words[i + 1].isdigit()) else " ")
        last = i
    return regex.compile(out.encode())


class Notice:
    def __init__(self, text: str, label: str):
        self.text, self.label = text.encode(), label
        self.errors = len(text) // LETTERS_PER_ERROR
        cuts = np.linspace(0, len(text), self.errors + 2).astype(int)
        self.seeds = [(self.text[a:b], int(a)) for a, b in zip(cuts, cuts[1:])]
        self.pattern = regex.compile(b"(?:" + regex.escape(self.text, literal_spaces=True) + b"){e<=%d}" % self.errors, regex.BESTMATCH)
        self.identity = identity(text)

    def named(self, data: bytes, start: int, end: int) -> bool:
        """Whether the whole words from ``start`` to ``end`` name this licence."""
        first, last = data.rfind(b" ", 0, start + 1), data.find(b" ", end - 1)
        return self.identity.search(data[max(first, 0) : last + 1 if last >= 0 else len(data)]) is not None


def places(data: bytes, phrase: bytes) -> Iterator[int]:
    at = data.find(phrase)
    while at >= 0:
        yield at
        at = data.find(phrase, at + 1)


def near_notices(data: bytes, notices: list[Notice]) -> list[tuple[int, int, int, float, str]]:
    """(start, end, errors, score, label) of the notices in words joined by spaces; of overlapping ones the closest."""
    found = set()
    for notice in notices:
        done = -1
        starts = sorted({at - offset for seed, offset in notice.seeds for at in places(data, seed)})
        for start in starts:
            if start < done:
                continue
            if start >= 0 and data.startswith(notice.text, start):
                done = start + len(notice.text)
                if notice.named(data, start, done):
                    found.add((start, done, 0, 1.0, notice.label))
                continue
            low, high = max(0, start - notice.errors), start + len(notice.text) + notice.errors
            # Looking for the name first spares most matches with errors, which take far longer.
            match = notice.named(data, low, high) and notice.pattern.search(data, low, high)
            if match and match.end() > match.start() and notice.named(data, *match.span()):
                errors = sum(match.fuzzy_counts)
                found.add((*match.span(), errors, 1 - errors / len(notice.text), notice.label))
                done = match.start() + 1 if errors else match.end()
    # Those kept stand in order and apart, so only the neighbours of a place can overlap it.
    kept: list[tuple[int, int, int, float, str]] = []
    for one in sorted(found, key=lambda x: (-x[3], x[0] - x[1], x[0], x[4])):
        at = bisect(kept, one)
        if (not at or kept[at - 1][1] <= one[0]) and (at == len(kept) or one[1] <= kept[at][0]):
            kept.insert(at, one)
    return kept


def find_notices(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """(doc_id, n_words, places): the licence phrases and notices of every text.

    Each place has its label, first and last word (from 0), number of errors,
    whether it is one of ``phrases``, and a score, 1 for no error.  A null or
    empty text has no words and no places.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [Notice(*x) for x in notices.items()]
        exact = [(f" {x} ".encode(), label) for x, label in phrases.items()]
        kind = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("errors", pa.int32()), ("exact", pa.bool_()), ("score", pa.float64())])
        for batch in batches:
            counts, found = [], []
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                words = (text or b"").translate(WORDS).split()
                data = b" " + b" ".join(words) + b" "
                counts.append(len(words))
                spans = [(at + 1, at + len(x) - 1, 0, True, 1.0, label) for x, label in exact for at in places(data, x)]
                spans += [(a, b, errors, False, score, label) for a, b, errors, score, label in near_notices(data, known)]
                spaces = np.flatnonzero(np.frombuffer(data, dtype=np.uint8) == 32)
                found.append([
                    (label, *(np.searchsorted(spaces, (max(a, 1), max(b - 1, 1))) - 1).tolist(), errors, own, score)
                    for a, b, errors, own, score, label in sorted(spans)
                ])
            rows = [[dict(zip([f.name for f in kind], x)) for x in own] for own in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(counts, pa.int64()), pa.array(rows, pa.list_(kind))], names=["doc", "n_words", "places"]
            )

    found = identified(docs).select("doc", "text").mapInArrow(run, f"doc long, n_words long, places {PLACES}")
    return found.select(F.nullif("doc", F.lit(LAST)).alias("doc_id"), "n_words", "places")
