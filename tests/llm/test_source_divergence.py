"""Sources compared term by term in plain Python.  All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from hashcatalog.llm import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text: str) -> str:
    return "".join(chr(ord(x) + 32) if "A" <= x <= "Z" else x for x in text)


def brute_force(rows: list[tuple]) -> list[tuple]:
    counts, found, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in ((x or "" for x in row) for row in rows):
        words = TERM.findall(lower(text))
        counts[lang, source].update(words)
        found[lang].update(set(words))
        sources[lang].add(source)
    out = []
    for lang, own in sources.items():
        terms = [x for x, n in found[lang].items() if n >= 3]

        def shares(count):
            total = sum(count[x] for x in terms) + len(terms)
            return {x: 1 + 10**9 * (count[x] + 1) // total for x in terms}

        every = shares(sum((counts[lang, x] for x in own), Counter()))
        p = {x: shares(counts[lang, x]) for x in own}
        for source in own:
            pairs = [(sum((p[source][x] - p[o][x]) ** 2 // p[o][x] for x in terms), o) for o in own if o != source]
            striking = [((p[source][x] - every[x]) ** 2 // every[x], x) for x in terms if counts[lang, source][x] and p[source][x] > every[x]]
            for part, items in (("pair", pairs), ("term", striking)):
                items.sort(key=lambda x: (-x[0], x[1].encode()))
                out += [(lang, source, part, x, n, i) for i, (n, x) in enumerate(items, 1) if part == "pair" or i <= 200]
    return sorted(out)


def test_sources_equal_a_plain_comparison(spark):
    chance = random.Random(4)
    words = ["".join(chance.choices("abcDEé😀-", k=chance.randint(1, 4))) for _ in range(4000)]
    rows = [
        (" ".join(chance.choices(words[: 40 * (i % 7) ** 2 + 20], k=chance.randrange(200))), chance.choice(["en", "de", None]), f"s{i % 7}" if i % 9 else None)
        for i in range(300)
    ]
    rows += [("Same same SAME\x1f\x85é É", "xx", "one")] * 3 + [(None, "xx", "two"), ("rare", "yy", "one"), ("", "yy", "two"), (None, None, None)]
    docs = spark.createDataFrame(rows, "text string, lang string, source string").repartition(4)
    assert sorted(map(tuple, source_divergence.compare_sources(docs).collect())) == brute_force(rows)
    assert source_divergence.compare_sources(docs.limit(0)).collect() == []


def test_ten_thousand_pairs_of_full_blocks_fit_into_a_task(spark, monkeypatch):
    seen, merged = [], source_divergence.merged_pairs
    monkeypatch.setattr(source_divergence, "merged_pairs", lambda pairs: seen.append(pairs) or merged(pairs))
    text = " ".join(f"{a}{b}{c}" for a in "abcdefgh" for b in "abcdefghijklmnop" for c in "abcdefghijklmnop")
    docs = spark.createDataFrame([(text, "en", x) for x in "aabb"], "text string, lang string, source string")
    source_divergence.compare_sources(docs)
    pairs = seen[0].toArrow()
    assert 10_000 * pairs.nbytes / pairs.num_rows < 64 << 20
