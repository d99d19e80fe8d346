"""The fuzzy hash against a plain byte-by-byte version, and the file-type rules."""

from __future__ import annotations

import random
import struct

import pytest
from pyspark.sql import functions as F

from hashcatalog.functions.filetype import file_type, with_file_type
from hashcatalog.functions.fuzzy import fuzzy_digest, fuzzy_hash

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"


def plain_fuzzy(data: bytes) -> str:
    """Context-triggered piecewise hashing written out one byte at a time."""

    def run(bs: int, cap: int) -> str:
        window = [0] * 7
        h1 = h2 = h3 = n = 0
        piece = 0x28021967
        out = []
        roll = 0
        for c in data:
            piece = ((piece * 0x01000193) ^ c) & 0xFFFFFFFF
            h2 = (h2 - h1 + 7 * c) & 0xFFFFFFFF
            h1 = (h1 + c - window[n % 7]) & 0xFFFFFFFF
            window[n % 7] = c
            n += 1
            h3 = ((h3 << 5) ^ c) & 0xFFFFFFFF
            roll = (h1 + h2 + h3) & 0xFFFFFFFF
            if roll % bs == bs - 1:
                if len(out) < cap - 1:
                    out.append(ALPHABET[piece % 64])
                    piece = 0x28021967
                else:
                    last = ALPHABET[piece % 64]
                    out = out[: cap - 1] + [last]
        if roll != 0:
            out = out[: cap - 1] + [ALPHABET[piece % 64]] if len(out) >= cap else out + [ALPHABET[piece % 64]]
        return "".join(out)

    if not data:
        return "3::"
    bs = 3
    while bs * 64 < len(data):
        bs *= 2
    while True:
        s1 = run(bs, 64)
        if bs > 3 and len(s1) < 32:
            bs //= 2
            continue
        return f"{bs}:{s1}:{run(2 * bs, 32)}"


def _inputs():
    rng = random.Random(7)
    yield b""
    yield b"a"
    yield b"ab"
    yield b"abcdef"
    yield b"abcdefgh"
    yield b"\x00" * 5000
    yield bytes(rng.randrange(256) for _ in range(300))
    yield bytes(rng.randrange(256) for _ in range(20000))
    yield ("invented prose line\n" * 800).encode()
    yield bytes(rng.randrange(4) for _ in range(70000))


@pytest.mark.parametrize("data", list(_inputs()), ids=lambda d: f"{len(d)}B")
def test_fuzzy_digest_matches_plain_version(data):
    assert fuzzy_digest(data) == plain_fuzzy(data)


def test_fuzzy_digest_shape_and_similarity():
    rng = random.Random(3)
    base = bytes(rng.randrange(256) for _ in range(40000))
    edited = base[:20000] + b"XXXX" + base[20004:]
    a, b = fuzzy_digest(base), fuzzy_digest(edited)
    bs, s1, s2 = a.split(":")
    assert int(bs) % 3 == 0 and 1 <= len(s1) <= 64 and len(s2) <= 32
    assert a.split(":")[0] == b.split(":")[0]
    common = sum(1 for x, y in zip(a.split(":")[1], b.split(":")[1]) if x == y)
    assert common >= len(s1) // 3


def test_fuzzy_hash_column_runs_in_spark(spark):
    rows = [(1, b"invented bytes " * 100), (2, b""), (3, None)]
    df = spark.createDataFrame(rows, "id long, content binary")
    got = {r.id: r.h for r in df.select("id", fuzzy_hash(F.col("content")).alias("h")).collect()}
    assert got[1] == fuzzy_digest(b"invented bytes " * 100)
    assert got[2] == "3::"
    assert got[3] is None


def _pe(optional_magic: int) -> bytes:
    head = bytearray(b"MZ" + b"\x00" * 0x3E)
    head[0x3C:0x40] = struct.pack("<I", 0x40)
    body = b"PE\x00\x00" + b"\x00" * 20 + struct.pack("<H", optional_magic) + b"\x00" * 64
    return bytes(head) + body


TYPE_CASES = [
    (b"", "empty"),
    (_pe(0x10B), "PE32"),
    (_pe(0x20B), "PE32+"),
    (b"MZ\x90\x00" + b"\x01" * 200, "MS-DOS"),
    (b"MZ", "MS-DOS"),
    (b"\x7fELF\x02\x01\x01" + b"\x00" * 50, "ELF"),
    (b"\xcf\xfa\xed\xfe" + b"\x00" * 20, "Mach-O"),
    (b"%PDF-1.4\ninvented", "PDF"),
    (b"PK\x03\x04\x14\x00" + b"\x00" * 30, "Zip"),
    (b"\x1f\x8b\x08\x00" + b"\x00" * 10, "gzip"),
    (b"Rar!\x1a\x07\x00" + b"\x00" * 10, "RAR"),
    (b"7z\xbc\xaf\x27\x1c" + b"\x00" * 10, "7-zip"),
    (b"\xd0\xcf\x11\xe0\xa1\xb1\x1a\xe1" + b"\x00" * 10, "Composite"),
    (b"\x89PNG\r\n\x1a\n" + b"\x00" * 10, "PNG"),
    (b"\xff\xd8\xff\xe0" + b"\x00" * 10, "JPEG"),
    (b"GIF89a" + b"\x00" * 10, "GIF"),
    (b"<!DOCTYPE html><html><body>invented</body></html>", "HTML"),
    (b"  <html><head></head></html>", "HTML"),
    (b"<?xml version='1.0'?><a/>", "XML"),
    (b"plain invented words\nand a second line\n", "ASCII"),
    ("café naïve invented words\n".encode(), "UTF-8"),
    (b"\x00\x01\x02\x03binary", "data"),
    (b"\xc3\x28 broken utf-8", "data"),
    (b"%PD", "ASCII"),
    (b"\x89PN", "data"),
]


def test_file_type_rules(spark):
    df = spark.createDataFrame([(i, c) for i, (c, _) in enumerate(TYPE_CASES)], "i int, content binary")
    got = {r.i: r.t for r in df.select("i", file_type(F.col("content")).alias("t")).collect()}
    staged = {r.i: r.ftype for r in with_file_type(df).collect()}
    for i, (content, label) in enumerate(TYPE_CASES):
        assert got[i] == label, (content[:12], got[i], label)
        assert staged[i] == label, (content[:12], staged[i], label)


def test_file_type_of_null_is_null(spark):
    df = spark.createDataFrame([(None,)], "content binary")
    assert df.select(file_type(F.col("content")).alias("t")).first().t is None
