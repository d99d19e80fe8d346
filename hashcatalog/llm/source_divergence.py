"""Compare the vocabulary of every source with its language and with every other source.

A source's terms are a sparse array of (term, share), sorted by term.  Each
unordered pair of sources of a language is a task that merges two such
arrays.  Terms of both, of one and of neither are priced in both directions,
the last kind by their number alone.  The arrays are cut into blocks of terms,
so a task's size depends neither on the vocabulary nor on the texts.

A share is how often a term stands in a source, in billionths of its terms,
with one more occurrence of every term so that none is zero.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hashcatalog.functions.ordering import numbered
from hashcatalog.llm.texts import stored

#: Terms are runs of ASCII letters and of all characters beyond ASCII.
LETTERS = bytes(x if x >= 0x80 or chr(x).isalpha() else 0x20 for x in range(256)).lower()
LEAST_DOCS = 3
UNIT = 1_000_000_000
#: Terms in a block.  Thousands of pairs of blocks reach Python at once, so a block takes 3 KB at most.
BLOCK = 512
#: The most striking terms of a source that are listed.
LISTED = 200
#: Terms that a task counts before it passes its counts on.
HELD = 1 << 19


def counted_terms(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, n_docs) over all texts; a row without term for each source."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple, tuple[Counter, Counter]] = {}
        size = 0

        def flush() -> Iterator[pa.RecordBatch]:
            for (lang, source), (terms, found) in held.items():
                names = [None, *terms]
                columns = [
                    pa.array([lang] * len(names), pa.string()), pa.array([source] * len(names), pa.string()), pa.array(names, pa.binary()),
                    pa.array([0, *terms.values()], pa.int64()), pa.array([0, *map(found.__getitem__, terms)], pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "source", "term", "n", "n_docs"])

        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            for text, lang, source in zip(texts, batch.column("lang").to_pylist(), batch.column("source").to_pylist()):
                terms, found = held.setdefault((lang, source), (Counter(), Counter()))
                words = text.translate(LETTERS).split()
                size -= len(terms)
                terms.update(words)
                found.update(set(words))
                size += len(terms)
                if size >= HELD:
                    yield from flush()
                    held, size = {}, 0
        yield from flush()

    known = docs.select(*[F.coalesce(F.col(x).cast("string"), F.lit("")).alias(x) for x in ("text", "lang", "source")])
    parts = known.mapInArrow(run, "lang string, source string, term binary, n long, n_docs long")
    return parts.groupBy("lang", "source", F.col("term").cast("string").alias("term")).agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))


def divided(a: Column, b: Column) -> Column:
    """The whole quotient of two numbers that may be too long for a long."""
    return F.call_function("div", a.cast("decimal(38,0)"), b.cast("decimal(38,0)"))


def share(n: Column, total: Column) -> Column:
    """``total`` holds one more occurrence of every term."""
    return F.lit(1) + divided((n + 1).cast("decimal(20,0)") * F.lit(UNIT), F.greatest(total, F.lit(1)))


def striking(p: Column, q: Column) -> Column:
    """How far a share ``p`` is from the expected ``q``."""
    return divided((p - q) * (p - q), q)


def _by_value(parts: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return parts.withColumn("rank", F.row_number().over(order))


def merged_pairs(pairs: DataFrame) -> DataFrame:
    """(lang, source, item, value): both directions of every pair of blocks."""

    def price(p: np.ndarray, q: np.ndarray) -> int:
        return int(((p - q) * (p - q) // q).sum())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, shares, rest = ([batch.column(f"{x}_{side}") for side in "ab"] for x in ("terms", "shares", "absent"))
            there, back = [], []
            for i, width in enumerate(batch.column("width").to_pylist()):
                (at, own), (other_at, other) = ((terms[x][i].values.to_numpy(), shares[x][i].values.to_numpy().astype(np.int64)) for x in (0, 1))
                zero, other_zero = (np.array([x[i].as_py()]) for x in rest)
                swapped = len(at) > len(other_at)
                if swapped:
                    at, own, zero, other_at, other, other_zero = other_at, other, other_zero, at, own, zero
                # The shorter array's terms are looked up in the longer one.
                place = np.searchsorted(other_at, at)
                hit = place < len(other_at)
                hit[hit] = other_at[place[hit]] == at[hit]
                expected = np.where(hit, 0, other_zero[0])
                expected[hit] = other[place[hit]]
                single = np.ones(len(other_at), dtype=bool)
                single[place[hit]] = False
                absent = width - len(at) - int(single.sum())
                one = price(own, expected) + price(zero, other[single]) + absent * price(zero, other_zero)
                two = price(expected, own) + price(other[single], zero) + absent * price(other_zero, zero)
                there.append(two if swapped else one)
                back.append(one if swapped else two)
            lang, a, b = (batch.column(x) for x in ("lang", "source_a", "source_b"))
            for source, item, value in ((a, b, there), (b, a, back)):
                yield pa.RecordBatch.from_arrays([lang, source, item, pa.array(value, pa.int64())], names=["lang", "source", "item", "value"])

    return pairs.mapInArrow(run, "lang string, source string, item string, value long")


def compare_sources(docs: DataFrame) -> DataFrame:
    """(lang, source, part, item, value, rank): how every source differs from others and from its language.

    Terms in fewer than ``LEAST_DOCS`` documents of their language are left
    out.  Part ``pair`` has every other source of the language, with the
    differences of all its terms summed.  Part ``term`` has the ``LISTED``
    terms that the source uses most above its language.  Ranks start at 1
    for the greatest value; ties are in the order of ``item``.  Null text,
    lang and source are empty.  A source without terms is compared too.
    """
    counts = stored(counted_terms(docs), "term_counts")
    terms = counts.where("term is not null").groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("n_docs").alias("found"))
    terms = numbered(terms.where(F.col("found") >= LEAST_DOCS).drop("found"), ["term"], ["lang"], "number")
    kept = stored(counts.select("lang", "source", "term", "n").join(terms, ["lang", "term"]), "kept_terms")

    langs = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("n_terms"), F.sum("lang_n").alias("lang_total"))
    sizes = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = counts.where("term is null").select("lang", "source").join(sizes, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0)
    total = F.col("total") + F.col("n_terms")
    sources = stored(sources.withColumn("absent", share(F.lit(0), total)), "source_totals")

    shares = kept.join(sources, ["lang", "source"]).select(
        "lang", "source", "term", "number", share(F.col("n"), total).alias("p"),
        share(F.col("lang_n"), F.col("lang_total") + F.col("n_terms")).alias("q"),
    )
    above = shares.where("p > q").select("lang", "source", F.col("term").alias("item"), striking(F.col("p"), F.col("q")).alias("value"))
    listed = _by_value(above).where(F.col("rank") <= LISTED)

    # Every source has a row for every block, also where it has none of its terms.
    number = F.col("number") - 1
    entry = F.struct((number % BLOCK).cast("short").alias("term"), F.col("p").cast("int").alias("p"))
    entries = shares.select("lang", "source", F.floor(number / BLOCK).alias("block"), entry.alias("entry"))
    last = F.greatest(F.floor((F.col("n_terms") - 1) / BLOCK), F.lit(0))
    grid = sources.select("lang", "source", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("block"), F.lit(None).cast(entries.schema["entry"].dataType).alias("entry"))
    blocks = entries.unionByName(grid).groupBy("lang", "block", "source").agg(F.sort_array(F.collect_list("entry")).alias("entries"))
    blocks = blocks.join(sources.select("lang", "source", "absent", "n_terms"), ["lang", "source"])
    width = F.least(F.lit(BLOCK), F.col("n_terms") - F.col("block") * BLOCK).alias("width")
    blocks = stored(blocks.select("lang", "block", "source", width, "absent", F.col("entries.term").alias("terms"), F.col("entries.p").alias("shares")), "term_blocks")

    def side(x: str) -> DataFrame:
        return blocks.select("lang", "block", *(["width"] if x == "a" else []), *[F.col(c).alias(f"{c}_{x}") for c in ("source", "absent", "terms", "shares")])

    pairs = side("a").join(side("b"), ["lang", "block"]).where("source_a < source_b")
    pairs = merged_pairs(pairs).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    both = _by_value(pairs).withColumn("part", F.lit("pair")).unionByName(listed.withColumn("part", F.lit("term")))
    return both.select("lang", "source", "part", "item", "value", "rank")
