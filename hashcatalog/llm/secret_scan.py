"""Find credentials in texts, and blank them.

Patterns propose every long token, and whatever is assigned to a credential
word.  Most of these are harmless words, numbers, names and digests, so a
random forest judges each by its length, character transitions, dictionary
coverage, path and neighbouring words.
The forest is trained from labelled findings; words and usual letter pairs
come from a public vocabulary.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashcatalog.llm.language_id import read_pieces
from hashcatalog.llm.texts import LAST, identified, portions

CANDIDATE = re.compile(rb"[A-Za-z0-9_+/-]{12,}={0,2}")
#: A name that ends in a credential word, with = or : after it, and the value: quoted, or the first byte of a bare one.
#: The value is only looked at, so an assignment inside it is found as well.
ASSIGNED = re.compile(
    rb"(?:(?P<password>passw(?:or)?d|passphrase|pwd|credential)|secret|token|api[_-]?key|(?<![A-Za-z])(?:access|api|auth|bearer|private|key)"
    rb"|(?:access|private|secret)[_ -]?key)s?[0-9]*[\"']?[ \t]*[=:]+>?[ \t]*"
    rb"(?=\"(?P<double>[^\"\n]+)\"|'(?P<single>[^'\n]+)'|[\"']?(?P<bare>[^\s\"']))",
    re.IGNORECASE,
)
SPACE = re.compile(rb"\s")
#: What parts two assignments that follow each other without a space.
PARTED = re.compile(rb"[&;,|?][^&;,|?]*\Z")
#: What closes a sentence, a bracket or a string after a bare value.
CLOSING = b".,;\"')]}>"
OPENING = re.compile(rb"[(\[{<]")
#: The fixed form of an AWS key id.
KEY_ID = re.compile(rb"A[KS]IA[A-Z0-9]{16}")
#: Values that stand for a password without being one.
PLACEHOLDERS = re.compile(
    rb"(?:none|null|nil|true|false|required|optional|string|str|text|password|secret|token|key|yes|no|empty|unknown|changed|missing|hidden|invalid|incorrect|"
    rb"x+|\*+|\.+|-+|\[secret\]|<.*|[$%]?[{(].*|\$[A-Za-z_].*|your.*|[\w.]+[(\[].*)",
    re.IGNORECASE,
)
VOWEL = re.compile(rb"[aeiouy]", re.IGNORECASE)
CONSONANTS = re.compile(rb"[b-df-hj-np-tv-xz]+", re.IGNORECASE)
BLANK = b"[secret]"
#: Bytes around a candidate in which its neighbours are looked for.
NEAR = 40
CREDENTIAL_WORDS = {
    b"access", b"api", b"apikey", b"auth", b"bearer", b"credential", b"key", b"passwd", b"password", b"private",
    b"pwd", b"secret", b"token",
}
HARMLESS_WORDS = {
    b"card", b"checksum", b"commit", b"digest", b"etag", b"file", b"hash", b"id", b"md5", b"order", b"page", b"phone",
    b"rev", b"sha1", b"sha256", b"tel", b"uuid", b"version",
}
#: Letters of the shortest vocabulary words that count; random strings hold many shorter ones.
LEAST_WORD = 4
#: Labelled findings the forest learns from, at most.
TRAINING_FINDINGS = 6000
LEAST_SCORE = 0.5


class Spelling:
    """How much a string looks like words, whatever its case, judged by a list of words."""

    def __init__(self, words: Iterable[str]):
        known = sorted({x.lower().encode() for x in words})
        self.words = frozenset(x for x in known if len(x) >= LEAST_WORD)
        #: The size of the longest word with each beginning.
        self.longest: dict[bytes, int] = {}
        for word in self.words:
            self.longest[word[:LEAST_WORD]] = max(len(word), self.longest.get(word[:LEAST_WORD], 0))
        data = np.frombuffer(b" ".join(known), dtype=np.uint8).astype(np.int64) - 97
        both = (data[1:] >= 0) & (data[1:] < 26) & (data[:-1] >= 0) & (data[:-1] < 26)
        pairs = np.ones((26, 26))
        np.add.at(pairs, (data[:-1][both], data[1:][both]), 1)
        #: The log2 odds of a letter after another, in either case; 0 for all other pairs of bytes.
        self.usual = np.zeros((256, 256), dtype=np.float32)
        for first in (65, 97):
            for second in (65, 97):
                self.usual[first : first + 26, second : second + 26] = np.log2(pairs / pairs.sum(axis=1, keepdims=True))

    def measures(self, token: bytes) -> tuple[float, float, float]:
        """The share of the token in words, that in its longest word, and the log2 odds of its letter pairs by its size."""
        codes = np.frombuffer(token, dtype=np.uint8)
        odds = float(self.usual[codes[:-1], codes[1:]].sum()) / len(token)
        token = token.lower()
        at = covered = most = 0
        while at <= len(token) - LEAST_WORD:
            sizes = range(self.longest.get(token[at : at + LEAST_WORD], 0), LEAST_WORD - 1, -1)
            size = next((k for k in sizes if token[at : at + k] in self.words), 0) if sizes else 0
            # Near the end a slice may be shorter than asked for.
            size = min(size, len(token) - at)
            covered, most, at = covered + size, max(most, size), at + max(size, 1)
        return covered / len(token), most / len(token), odds


def features(text: bytes, start: int, end: int, spelling: Spelling, assigned: int = 0) -> list[float]:
    """What the forest knows of a place; ``assigned`` is 2 for the value of a password, 1 of another credential word."""
    token = text[start:end]
    codes = np.frombuffer(token, dtype=np.uint8)
    digit = (codes >= 48) & (codes < 58)
    upper = (codes >= 65) & (codes < 91)
    lower = (codes >= 97) & (codes < 123)
    kind = digit + 2 * upper + 4 * lower
    size = len(token)
    before, after = text[max(0, start - NEAR) : start], text[end : end + NEAR]
    words = re.findall(rb"[a-z0-9]+", before.lower())[-2:]
    return [
        size,
        np.count_nonzero(np.diff(kind)) / size,
        digit.mean(), upper.mean(), lower.mean(),
        len(set(token)) / min(size, 36),
        len(re.findall(rb"[a-fA-F0-9]", token)) / size,
        *spelling.measures(token),
        token.count(b"/") + token.count(b"-") + token.count(b"_"),
        before[-1:] in (b"/", b".", b"@", b"#") or after[:1] in (b"/", b".", b"@"),
        bool(re.search(rb"[=:]\s*[\"']?$", before)),
        bool(re.search(rb"=\s*[\"']?$", before)),
        any(x in CREDENTIAL_WORDS for x in words),
        any(x in HARMLESS_WORDS for x in words),
        assigned,
        KEY_ID.fullmatch(token) is not None,
        PLACEHOLDERS.fullmatch(token) is not None,
        len(VOWEL.findall(token)) / max(1, upper.sum() + lower.sum()),
        max(map(len, CONSONANTS.findall(token)), default=0),
        np.count_nonzero(upper[1:] & lower[:-1]) / size,
        np.count_nonzero(codes > 127) / size,
    ]


def assigned_values(text: bytes) -> Iterator[tuple[int, int, int]]:
    """(start, end, assigned) of the values that follow a credential word.

    A bare value ends at the next space, or where the next assignment begins,
    so no byte is in more than one of them.
    """
    found = list(ASSIGNED.finditer(text))
    for match, following in zip(found, [*found[1:], None]):
        start, end = match.span(next(x for x in ("double", "single", "bare") if match[x] is not None))
        if match["bare"]:
            limit = following.start() if following else len(text)
            space = SPACE.search(text, start, limit)
            bare = text[start : space.start() if space else limit]
            if following and not space:
                bare = PARTED.sub(b"", bare)
            end = start + len(bare.rstrip(CLOSING[:5] if OPENING.search(bare) else CLOSING))
        if end > start:
            yield start, end, 2 if match["password"] else 1


def candidates(text: bytes) -> list[tuple[int, int, int]]:
    """(start, end, assigned) of all places to judge, in order, the longer first."""
    values = list(assigned_values(text))
    known = {x[:2] for x in values}
    tokens = [(*x.span(), 0) for x in CANDIDATE.finditer(text) if x.span() not in known]
    return sorted(values + tokens, key=lambda x: (x[0], -x[1]))


class Forest:
    """Decision trees on random samples and columns; the score is their mean share of positives."""

    def __init__(self, table: np.ndarray, labels: np.ndarray, spelling: Spelling, trees: int = 25, depth: int = 9, seed: int = 5):
        chance = np.random.default_rng(seed)
        self.spelling = spelling
        self.trees = []
        for _ in range(trees if len(table) else 0):
            rows = chance.integers(0, len(table), len(table))
            self.trees.append(self._grow(table[rows], labels[rows], depth, chance))

    def _grow(self, table: np.ndarray, labels: np.ndarray, depth: int, chance: np.random.Generator) -> tuple | float:
        share = float(labels.mean())
        if not depth or share in (0.0, 1.0) or len(labels) < 4:
            return share
        best = (share * (1 - share) * len(labels), -1, 0.0)
        for column in chance.choice(table.shape[1], 4, replace=False):
            order = np.argsort(table[:, column], kind="stable")
            values, hits = table[order, column], np.cumsum(labels[order])
            cuts = np.flatnonzero(values[1:] > values[:-1])
            if not len(cuts):
                continue
            left, right = cuts + 1.0, len(labels) - cuts - 1.0
            a, b = hits[cuts] / left, (hits[-1] - hits[cuts]) / right
            impure = left * a * (1 - a) + right * b * (1 - b)
            k = int(np.argmin(impure))
            best = min(best, (float(impure[k]), int(column), float(values[cuts[k]] + values[cuts[k] + 1]) / 2))
        _, column, cut = best
        if column < 0:
            return share
        low = table[:, column] <= cut
        return column, cut, self._grow(table[low], labels[low], depth - 1, chance), self._grow(table[~low], labels[~low], depth - 1, chance)

    def score(self, row: list[float]) -> float:
        total = 0.0
        for node in self.trees:
            while isinstance(node, tuple):
                node = node[2] if row[node[0]] <= node[1] else node[3]
            total += node
        return total / max(1, len(self.trees))


def example_findings(vocabulary: list[str], count: int = TRAINING_FINDINGS, seed: int = 11) -> Iterator[tuple[str, int, int, bool]]:
    """Labelled findings (text, start, end, secret), all made up at random: no credential here is real."""
    chance = random.Random(seed)
    hexes, upper, lower, digits = "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
    passwords = ["password", "passwd", "pwd", "db_password"]
    keys = ["token", "api_key", "auth token", "access key", "private key", "secret", "client_secret"]
    known = [x for x in vocabulary if len(x) >= LEAST_WORD]
    endings = ["er", "en", "al", "is", "ou", "in", "an", "es", "or", "at", "ung", "ich", "ight", "ment", "tion", "ness", "a", "e", "i", "o"]

    def several(letters: str, low: int, high: int) -> str:
        return "".join(chance.choices(letters, k=chance.randint(low, high)))

    def word(low: int = 1, high: int = 4) -> str:
        starts = ["", "b", "c", "d", "f", "g", "h", "k", "l", "m", "n", "p", "r", "s", "t", "v", "w", "st", "tr", "pr", "sch", "ch", "th"]
        return "".join(chance.choice(starts) + chance.choice(endings) for _ in range(chance.randint(low, high)))

    def name(names: list[str]) -> str:
        return chance.choice(names) + chance.choice(["=", " = ", ": ", ' = "', "='", ":"])

    def secret() -> tuple[str, str]:
        token = chance.choice([
            several(hexes, 12, 64), several(upper + lower + digits, 16, 64), several(upper + lower + digits + "+/", 24, 60) + "=",
            several(upper + lower, 16, 48), several(lower, 16, 40),
        ])
        password = chance.choice([
            word(2, 3) + several(digits, 1, 4), word(1, 3).title() + several("!@#$%&*?._-", 1, 1) + word(1, 3).title(),
            several(upper + lower + digits + "!@#$%&*?._-+/", 6, 20), several(upper + lower, 6, 15), word(3, 5), several(digits, 4, 10),
        ])
        return chance.choice([
            (name(passwords + keys), token), (name(passwords + keys), token), (name(passwords), password), (name(passwords), password),
            ("secret" + chance.choice(["=", " = ", "='"]), password),
            ("", "AKIA" + several(upper + "234567", 16, 16)),
            (chance.choice(["", name(keys)]), several(lower, 2, 4) + "_" + several(upper + lower + digits, 30, 40)),
        ])

    def harmless() -> tuple[str, str]:
        long = word(4, 8)
        return chance.choice([
            (chance.choice(["", "", "card ", "phone: ", "id=", "order "]), several(digits, 12, 19)),
            (chance.choice(["", "tel: "]), several(digits, 3, 4) + "-" + several(digits, 3, 4) + "-" + several(digits, 4, 6)),
            (chance.choice(["sha256:", "md5 ", "commit ", "/objects/", "checksum=", "etag: "]), several(hexes, 32, 64)),
            (chance.choice(["", "uuid=", "id: "]), "-".join(several(hexes, k, k) for k in (8, 4, 4, 4, 12))),
            ("", word(3, 8) + several(digits, 1, 4)),
            (chance.choice(["", "/", "file: "]), word() + "-" + word() + "-" + word() + "-" + several(digits, 1, 4)),
            ("/", word() + "/" + word(2, 6) + "/" + several(digits, 2, 6)),
            ("", chance.choice([long, long.title(), long.upper()])),
            ("", long.upper()),
            (chance.choice(["the secret: ", "key: ", "a token: ", "access: "]), chance.choice(known or [long])),
            (chance.choice(["", "the key ", "a token "]), long),
            ("", chance.choice(["-", "_", "/", ""]).join(chance.choice([str.title, str.lower])(word(2, 4)) for _ in range(3))),
            ("", several("-", 12, 40) if chance.random() < 0.5 else several("_", 12, 40)),
            (chance.choice(["key", "token", "access", "api", "auth"]) + ": ", word(1, 4)),
            (chance.choice(passwords) + ": ", several(lower, 1, 3)),
            (name(passwords + keys), chance.choice(["None", "null", "true", "required", "your_password", "<password>", "${PASSWORD}", "getpass()", "****"])),
            (name(passwords + keys), chance.choice(["get", "read", "config.", "self.", ""]) + word().title() + chance.choice(["()", "(" + word() + ")", "[0]"])),
        ])

    for _ in range(count):
        hidden = chance.random() < 0.5
        lead, token = secret() if hidden else harmless()
        before = " ".join(word() for _ in range(4)) + " " + lead
        text, start = f"{before}{token} {word()}", len(before)
        if any(place[:2] == (start, start + len(token)) for place in candidates(text.encode())):
            yield text, start, start + len(token), hidden


def train(findings: Iterable[tuple[str, int, int, bool]] | None = None, vocabulary: list[str] | None = None) -> Forest:
    """Learn from (text, start, end, secret), places in bytes; by default from made-up examples.

    ``vocabulary`` lists usual words, by default those of a public tokenizer.
    """
    vocabulary = read_pieces() if vocabulary is None else vocabulary
    spelling = Spelling(vocabulary)
    found = list(example_findings(vocabulary) if findings is None else findings)[:TRAINING_FINDINGS]
    rows = []
    for text, start, end, _ in found:
        data = text.encode()
        rows.append(features(data, start, end, spelling, {(a, b): kind for a, b, kind in assigned_values(data)}.get((start, end), 0)))
    table = np.array(rows, dtype=np.float64)
    return Forest(table, np.array([x[3] for x in found], dtype=np.float64), spelling)


def _scan(text: bytes, forest: Forest) -> list[tuple[int, int, float]]:
    """The secrets in order; none overlaps another."""
    found: list[tuple[int, int, float]] = []
    taken = 0
    # A value comes before the tokens inside it, which are looked at only if it is harmless.
    for start, end, assigned in candidates(text):
        if start >= taken:
            score = forest.score(features(text, start, end, forest.spelling, assigned))
            if score >= LEAST_SCORE:
                found.append((start, end, score))
                taken = end
    return found


def find_secrets(docs: DataFrame, forest: Forest) -> DataFrame:
    """(doc_id, start, end, score) of every secret; places are bytes of the UTF-8 text.

    A null or empty text has none, a null doc_id is kept.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column("doc").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()
            rows = [(doc, *found) for doc, text in zip(ids, texts) for found in _scan(text or b"", forest)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], names=["doc", "start", "end", "score"])

    found = identified(docs).select("doc", "text").mapInArrow(run, "doc long, start long, end long, score double")
    return found.select(F.nullif("doc", F.lit(LAST)).alias("doc_id"), "start", "end", "score")


def blank_secrets(docs: DataFrame, forest: Forest) -> DataFrame:
    """The same rows with each secret in ``text`` replaced; other columns stay as they are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            out = []
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                for start, end, _ in reversed(_scan(text or b"", forest)):
                    text = text[:start] + BLANK + text[end:]
                out.append(text)
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, "text", pa.array(out, pa.binary()).cast(pa.string()))

    return docs.mapInArrow(run, docs.schema)
