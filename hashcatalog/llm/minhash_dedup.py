"""Find groups of near-duplicate texts with b-bit MinHash.

Each text is a set of word shingles.  Bands of full minima put similar sets
into common buckets.  Only two bits of each minimum are kept beside them:
the share of equal bits, corrected for chance collisions, estimates the
similarity of two candidates by counting bits.  Candidates that may reach
the threshold are confirmed on their full sets.

A bucket first compares its sets with a few drawn pivots, which turns a large
group of copies into one component.  Then every pair of a bucket that lies in
different components is compared, so no link is left to the draw.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashcatalog.functions.joins import filtered_joins
from hashcatalog.llm.components import components
from hashcatalog.llm.texts import LAST, identified, stored, word_hashes
from hashcatalog.llm.windows import Hashes, mix

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Minima per text: ``BANDS`` bands of ``ROWS``.  Two texts at 0.8 miss each other with odds of 5e-6, while
#: only 1 in 40 pairs at 0.3 meet.
BANDS, ROWS = 40, 6
MINIMA = BANDS * ROWS
#: The first minima, of which two bits each are kept.
KEPT = 128
#: Sets that all others in a bucket are compared with before the pairs still apart are.
PIVOTS = 4
#: The estimate's standard error at 0.8 is 0.042; candidates four of them below the threshold go on.
MARGIN = 0.17
#: Further minima, of which one bit each is kept, for sets that pivots leave apart.  This estimate is the last before
#: the full sets, so it leaves six errors of 0.027: four would lose one in 30,000 of the pairs at the threshold.
LONG_MINIMA, LONG_MARGIN = 512, 0.16
#: Bits that say for each share of all shingles whether a set holds an odd number of them.
PARITIES = 512
SIGNATURES = "doc long, twin int, n_shingles long, set_id long, bands array<long>, low array<long>"

_random = np.random.default_rng(20)
FLIP = _random.integers(0, 1 << 32, MINIMA + LONG_MINIMA, dtype=np.uint32)
SCALE = _random.integers(0, 1 << 31, MINIMA + LONG_MINIMA, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``size`` words, or of a shorter text as a whole."""
    if not len(words):
        return words
    size = min(size, len(words))
    return np.unique(mix(Hashes(words).all(size) + np.uint64(size)))


def minima(found: np.ndarray, which: slice = slice(MINIMA)) -> np.ndarray:
    """The least value of the set under each of the hash functions ``which``."""
    flip, scale = FLIP[which], SCALE[which]
    least = np.full(len(flip), 0xFFFFFFFF, dtype=np.uint32)
    small = (found >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(small), 2048):
        np.minimum(least, ((small[at : at + 2048, None] ^ flip) * scale).min(axis=0), out=least)
    return least


def low_bits(least: np.ndarray, bit: int = 0) -> np.ndarray:
    """One bit of each minimum, mixed first: the plain low bits of two shingles agree under all functions or none."""
    return (mix(least.astype(np.uint64)) >> np.uint64(bit)).astype(np.uint8) & np.uint8(1)


def parities(found: np.ndarray) -> np.ndarray:
    """Whether the set has an odd number of shingles in each of ``PARITIES`` shares of all shingles."""
    return (np.bincount((found % np.uint64(PARITIES)).astype(np.int64), minlength=PARITIES) & 1).astype(np.uint8)


def signatures(texts: DataFrame, size: int) -> DataFrame:
    """Rows of ``SIGNATURES``: a set's identity, its bands and two bits of each of its minima."""
    number = np.arange(BANDS, dtype=np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = (x.lower() if x else b"" for x in batch.column("text").cast(pa.binary()).to_pylist())
            counts, sums, least = [], [], []
            for words in word_hashes(data):
                found = shingles(words, size)
                counts.append(len(found))
                sums.append((np.bitwise_xor.reduce(mix(found)), found.sum(dtype=np.uint64)))
                least.append(minima(found))
            if not counts:
                continue
            table = np.array(least)
            ids = mix(np.array(sums, dtype=np.uint64).sum(axis=1, dtype=np.uint64) + np.array(counts, dtype=np.uint64))
            rows = table.reshape(-1, BANDS, ROWS).astype(np.uint64)
            band = mix(number)[None, :]
            for k in range(ROWS):
                band = mix(band + rows[:, :, k])
            # One word holds one of the two bits of 64 minima.
            planes = [np.packbits(low_bits(table[:, :KEPT], bit), axis=1).view(np.int64) for bit in (0, 1)]
            low = np.concatenate(planes, axis=1)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc"), batch.column("twin"), pa.array(counts, pa.int64()), pa.array(ids.view(np.int64)),
                    _lists(band.view(np.int64)), _lists(low),
                ],
                names=["doc", "twin", "n_shingles", "set_id", "bands", "low"],
            )

    return texts.mapInArrow(run, SIGNATURES)


def _lists(table: np.ndarray) -> pa.Array:
    ends = np.arange(len(table) + 1, dtype=np.int32) * table.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(table.ravel()))


def estimated(a: str, b: str) -> F.Column:
    """The similarity of two signatures: equal pairs of bits, less the quarter equal by chance."""
    differ = F.lit(0)
    for k in (0, 1):
        first, second = (F.col(a)[k + p].bitwiseXOR(F.col(b)[k + p]) for p in (0, 2))
        differ = differ + F.bit_count(first.bitwiseOR(second))
    return (1 - differ / KEPT - 0.25) / 0.75


def confirmed(pairs: DataFrame, texts: DataFrame, size: int, similarity: float) -> DataFrame:
    """The pairs (a, b) of set ids whose full sets are similar enough.

    ``texts`` has one text for each set id.
    """
    percent = round(100 * similarity)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, held = None, np.zeros(0)
        for batch in batches:
            keep = []
            ids = batch.column("b").to_pylist()
            a, b = (batch.column(x).cast(pa.binary()) for x in ("text_a", "text_b"))
            for i, pivot in enumerate(ids):
                if pivot != last:
                    last, held = pivot, shingles(next(word_hashes(iter([b[i].as_py().lower()]))), size)
                own = shingles(next(word_hashes(iter([a[i].as_py().lower()]))), size)
                common = len(np.intersect1d(own, held, assume_unique=True))
                keep.append(100 * common >= percent * (len(own) + len(held) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    both = (
        pairs.join(texts.select(F.col("set_id").alias("a"), F.col("text").alias("text_a")), "a")
        .join(texts.select(F.col("set_id").alias("b"), F.col("text").alias("text_b")), "b")
        .sortWithinPartitions("b")
    )
    return stored(both.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long"), "similar_pairs")


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id, kept, and ``twin`` (a hash of the text).

    Texts with A-Z in lower case are sets of distinct ``size``-word shingles,
    shorter ones one shingle as a whole.  Documents are linked if the sets'
    intersection is at least ``similarity`` of their union; a component is
    what links reach, named by its smallest doc_id, whose document is
    ``kept``.  A text without words, or null, is linked with nothing.  A null
    doc_id sorts last and gives a null component_id only if all ids of the
    component are null.
    """
    texts = identified(docs)
    signed = stored(signatures(texts, size), "signatures")
    full = signed.where("n_shingles > 0")
    sets = full.groupBy("set_id").agg(
        F.min("doc").alias("doc"), F.min_by("twin", "doc").alias("twin"), *[F.first(x).alias(x) for x in ("n_shingles", "bands", "low")]
    )
    group = link_sets(stored(sets, "distinct_sets"), texts, size, similarity).withColumnRenamed("id", "set_id")
    # Exact copies share a set, so they need no links of their own.
    placed = signed.join(group, "set_id", "left").select(
        "doc", "twin", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.coalesce("component", "set_id")).alias("component"),
    )
    placed = stored(placed, "placed_texts")
    least = placed.where("component is not null").groupBy("component").agg(F.min("doc").alias("first"))
    named = placed.join(least, "component", "left").select("*", F.coalesce("first", "doc").alias("component_id"))
    return named.select(
        F.nullif("doc", F.lit(LAST)).alias("doc_id"), "n_shingles",
        F.nullif("component_id", F.lit(LAST)).alias("component_id"),
        (F.col("doc") == F.col("component_id")).alias("kept"), "twin",
    )


def link_sets(sets: DataFrame, texts: DataFrame, size: int, similarity: float) -> DataFrame:
    """(id, component) of every set that a confirmed link connects with another."""
    banded = sets.select("set_id", "n_shingles", "low", F.explode("bands").alias("band"))
    common = banded.groupBy("band").agg(F.min("set_id").alias("least"), F.max("set_id").alias("most")).where("least < most")
    with filtered_joins(sets.sparkSession):
        shared = stored(banded.join(common.select("band"), "band"), "shared_buckets")

    near = stored(with_pivots(shared, similarity), "pivot_pairs")
    held = fetched(ends(near), sets, texts)
    # The likeliest partner first: most sets need no second comparison.
    links = confirmed(near.groupBy("a").agg(F.max_by("b", "likeness").alias("b")), held, size, similarity)
    links = links.unionByName(confirmed(bridges(near, components(links)), held, size, similarity))
    group = components(links)

    split = split_buckets(shared, group)
    held = fetched(split.select("set_id").distinct(), sets, texts)
    named = linkable(split, own_shingles(held, size), similarity)
    signed = long_signatures(held.join(named.select("set_id").distinct(), "set_id"), size)
    near = stored(still_apart(named, signed.join(sets.select("set_id", "bands"), "set_id"), similarity), "pairs_apart")
    links = links.unionByName(confirmed(bridges(near, group), held, size, similarity))
    rest = apart(near, components(links)).select("a", "b")
    return components(links.unionByName(confirmed(rest, held, size, similarity)))


def _alike_sizes(similarity: float) -> F.Column:
    return F.least("n_a", "n_b") >= similarity * F.greatest("n_a", "n_b") - 1e-6


def _side(rows: DataFrame, x: str, *more: str) -> DataFrame:
    """One side of a join of buckets: the columns ``more`` get ``x`` at their end."""
    named = [F.col(c).alias(f"{c}_{x}") for c in more]
    return rows.select("band", F.col("set_id").alias(x), F.col("n_shingles").alias(f"n_{x}"), *named)


def with_pivots(shared: DataFrame, similarity: float) -> DataFrame:
    """The likely pairs (a, b, likeness) of each bucket's sets with its pivots.

    The work is linear in the bucket, however many copies it holds.  The draw
    does not depend on the bucket, so sets that share many buckets meet the
    same few pivots in all of them.
    """
    drawn = [F.min_by("set_id", F.xxhash64("set_id", F.lit(k))).alias(f"pivot_{k}") for k in range(PIVOTS)]
    pivots = shared.groupBy("band").agg(*drawn)
    pivots = pivots.select("band", F.explode(F.array_distinct(F.array(*[x for x in pivots.columns if x != "band"]))).alias("set_id"))
    pivots = stored(pivots.join(shared, ["band", "set_id"]), "pivots")
    likeness = estimated("low_a", "low_b")
    met = _side(shared, "a", "low").join(_side(pivots, "b", "low"), "band").where(F.col("a") != F.col("b"))
    met = met.where(_alike_sizes(similarity) & (likeness >= similarity - MARGIN))
    return met.select("a", "b", likeness.alias("likeness")).distinct()


def split_buckets(shared: DataFrame, group: DataFrame) -> DataFrame:
    """The buckets that hold several components, with the largest one as ``main``."""
    named = shared.join(group.withColumnRenamed("id", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    named = stored(named, "named_buckets")
    main = (
        named.groupBy("band", "component").count().groupBy("band")
        .agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.count(F.lit(1)).alias("parts"))
        .where("parts > 1").select("band", "main")
    )
    return stored(named.join(main, "band"), "split_buckets")


def own_shingles(texts: DataFrame, size: int) -> DataFrame:
    """(set_id, n_own): how many shingles of a set stand in no other set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = (x.lower() for x in batch.column("text").cast(pa.binary()).to_pylist())
            for set_id, words in zip(batch.column("set_id").to_pylist(), word_hashes(data)):
                found = shingles(words, size).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(np.full(len(found), set_id))], names=["shingle", "set_id"])

    held = texts.mapInArrow(run, "shingle long, set_id long")
    owners = held.groupBy("shingle").agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("last")).where("set_id = last")
    return stored(owners.groupBy("set_id").agg(F.count(F.lit(1)).alias("n_own")), "own_shingles")


def linkable(split: DataFrame, own: DataFrame, similarity: float) -> DataFrame:
    """The rows of ``split`` whose sets share enough shingles with others to be linked at all.

    Two sets have no more in common than either shares with any set.  That
    rules out texts around one popular passage before they meet.
    """
    named = split.drop("low").join(own, "set_id", "left").withColumn("n_shared", F.col("n_shingles") - F.coalesce("n_own", F.lit(0)))
    return stored(named.where(F.col("n_shared") >= similarity * F.col("n_shingles") - 1e-6), "linkable_sets")


def _unequal(column: str, size: int) -> F.Column:
    """In how many of ``size`` bits the two sides of a join differ."""
    return sum((F.bit_count(F.col(f"{column}_a")[k].bitwiseXOR(F.col(f"{column}_b")[k])) for k in range(size // 64)), F.lit(0))


def still_apart(named: DataFrame, signed: DataFrame, similarity: float) -> DataFrame:
    """All likely pairs (a, b, likeness) that share a bucket but no component.

    ``signed`` has the long signature and the bands of each set.  Two sets
    differ in at least as many shingles as their parities differ in bits, so
    that bound rules out pairs without losing a link, and almost exactly for
    texts of some hundred words.  It keeps variants of one text, each a little
    too far from the others, from all being compared in full.  The sets
    outside a bucket's largest component meet all its sets, so the copies
    inside that component never meet each other again.  Two sets with several
    buckets in common are a pair only in the first of them.
    """
    before = F.slice("bands", F.lit(1), F.array_position("bands", F.col("band")).cast("int") - 1)
    rows = named.join(signed, "set_id").withColumn("before", before)
    columns = ("component", "n_shared", "bits", "odd", "before")
    every = _side(rows.withColumn("inside", F.col("component") == F.col("main")), "a", *columns, "inside")
    others = _side(rows.where("component != main"), "b", *columns)
    enough = F.least("n_shared_a", "n_shared_b") * (1 + similarity) >= similarity * (F.col("n_a") + F.col("n_b")) - 1e-6
    likeness = 1 - 2 * _unequal("bits", LONG_MINIMA) / LONG_MINIMA
    close = _unequal("odd", PARITIES) * (1 + similarity) <= (1 - similarity) * (F.col("n_a") + F.col("n_b")) + 1e-6
    met = every.join(others, "band").where("component_a != component_b and (inside_a or a < b)")
    met = met.where(_alike_sizes(similarity) & enough & close & (likeness >= similarity - LONG_MARGIN))
    met = met.where(~F.arrays_overlap("before_a", "before_b"))
    return met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), likeness.alias("likeness"))


def ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("a").alias("set_id")).unionByName(pairs.select(F.col("b").alias("set_id"))).distinct()


def fetched(ids: DataFrame, sets: DataFrame, texts: DataFrame) -> DataFrame:
    """(set_id, text) of the sets in ``ids``, one text for each."""
    # A comparison in the filter lets Spark make a Bloom filter of these rows.
    wanted = stored(sets.select("set_id", "doc", "twin", "n_shingles").join(ids, "set_id"), "wanted_texts").where("n_shingles > 0")
    with filtered_joins(ids.sparkSession):
        return stored(texts.join(wanted, ["doc", "twin"]).select("set_id", "text").dropDuplicates(["set_id"]), "texts")


def long_signatures(texts: DataFrame, size: int) -> DataFrame:
    """(set_id, bits, odd): one bit of each of ``LONG_MINIMA`` minima, and the set's parities."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = (x.lower() for x in batch.column("text").cast(pa.binary()).to_pylist())
            least, odd = [], []
            for words in word_hashes(data):
                found = shingles(words, size)
                least.append(low_bits(minima(found, slice(MINIMA, None))))
                odd.append(parities(found))
            if least:
                bits = [_lists(np.packbits(np.array(x), axis=1).view(np.int64)) for x in (least, odd)]
                yield pa.RecordBatch.from_arrays([batch.column("set_id"), *bits], names=["set_id", "bits", "odd"])

    signed = texts.select("set_id", "text").mapInArrow(run, "set_id long, bits array<long>, odd array<long>")
    return stored(signed, "long_signatures")


def apart(pairs: DataFrame, group: DataFrame) -> DataFrame:
    """The pairs whose ends are in different components, with these."""
    for x in "ab":
        named = group.select(F.col("id").alias(x), F.col("component").alias(f"component_{x}"))
        pairs = pairs.join(named, x, "left").withColumn(f"component_{x}", F.coalesce(f"component_{x}", x))
    return pairs.where("component_a != component_b")


def bridges(pairs: DataFrame, group: DataFrame) -> DataFrame:
    """For any two components that pairs connect, the likeliest pair."""
    both = (F.least("component_a", "component_b").alias("one"), F.greatest("component_a", "component_b").alias("other"))
    best = apart(pairs, group).groupBy(*both).agg(F.max_by(F.struct("a", "b"), "likeness").alias("best"))
    return best.select("best.a", "best.b")


def without_near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """The documents, with all their columns, of which each group of near duplicates has left one.

    Texts without words are in no group and all stay.  Of rows that repeat an
    id and its text, one stays.
    """
    found = near_duplicates(docs, size, similarity).where("n_shingles > 0")
    found = found.groupBy(F.coalesce("doc_id", F.lit(LAST)).alias("_doc"), F.col("twin").alias("_twin")).agg(
        F.first("kept").alias("_kept"), F.count(F.lit(1)).alias("_rows")
    )
    found = stored(found.where("not _kept or _rows > 1"), "surplus_texts")
    # The rows travel as one value, so none of their columns can clash with those used here.
    keyed = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("_doc"), F.hash(F.col("text").cast("string")).alias("_twin"),
        F.struct("*").alias("_row"),
    )
    single = keyed.join(found, ["_doc", "_twin"], "left_anti")
    with filtered_joins(docs.sparkSession):
        again = keyed.join(found.where("_kept and _rows > 1").select("_doc", "_twin"), ["_doc", "_twin"])
        again = stored(again.dropDuplicates(["_doc", "_twin"]), "repeated_rows")
    return single.unionByName(again).select("_row.*")
