"""Mix sources to target weights by repeating documents.

Each source has a size in tokens and a target.  Their quotient is the
source's repetition rate: every document is emitted floor(rate) times, and
once more with a probability equal to the fraction.  That draw comes from a
hash of the document, so reruns agree and no task depends on another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashcatalog.functions.ordering import numbered
from hashcatalog.llm.texts import stored

#: No document is emitted more often.
MOST_COPIES = 3.0
#: Seeds that each source may choose from.
SEEDS = 32
#: Weights of the sources in code-point order, repeating.
WEIGHTS = (1.0, 2.0, 3.0)


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def weighted_sources(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Give the sources of ``sizes`` (source, source_size) the repeating ``weights``, null last."""
    keyed = sizes.withColumn("no_source", F.col("source").isNull())
    order = numbered(keyed.fillna("", ["source"]), ["no_source", "source"])
    place = F.pmod(F.col("row_no") - 1, F.lit(len(weights))) + 1
    return order.select(
        F.when(~F.col("no_source"), F.col("source")).alias("source"), "source_size",
        F.element_at(F.array(*map(F.lit, weights)), place.cast("int")).alias("weight"),
    )


def targets(sources: DataFrame, most: float = MOST_COPIES) -> DataFrame:
    """Add ``target``: all sizes shared by weight, no source above ``most`` times its own.

    What a source can't take is shared again by weight among the others.
    Each round is one aggregation, of which the driver sees three sums.
    """
    limit = F.col("source_size") * F.lit(most)
    share = 0.0
    while True:
        full = limit <= F.col("weight") * F.lit(share)
        total, taken, weight = sources.agg(
            F.sum("source_size"), F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))
        ).first()
        new = ((total or 0) - (taken or 0)) / weight if weight else share
        if new <= share * (1 + 1e-12):
            return sources.withColumn("target", F.least(limit, F.col("weight") * F.lit(share)).cast("double"))
        share = new


def copies(rate: Column, identity: Column, seed: Column) -> Column:
    """floor(rate), and one more with a probability equal to the fraction."""
    draw = F.pmod(F.xxhash64(identity, seed), F.lit(1 << 40)) / float(1 << 40)
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("int")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MOST_COPIES) -> DataFrame:
    """Every row with its size, source_size, target and ``copies``, how often the mix takes it.

    ``docs`` may have any other columns; those with these four names are
    replaced.  The target is the source's; a null source is a source of its
    own.  Empty sources have a target of 0 and their documents no copies.
    Rows with equal id and text share one draw.  Each source uses that of
    ``SEEDS`` seeds whose draws come closest to its target, since a few long
    documents can decide the total.
    """
    docs = docs.drop("size", "source_size", "target", "copies")
    identity = F.xxhash64("doc_id", "text")
    sizes = stored(docs.select("source", identity.alias("identity"), word_count(F.col("text")).alias("size")), "document_sizes")
    sums = stored(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "source_sizes")
    rate = F.coalesce(F.least(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(most)), F.lit(0.0))
    aimed = stored(targets(weighted_sources(sums, weights), most).withColumn("rate", rate), "source_targets")
    aimed = aimed.select(F.col("source").alias("_source"), "source_size", "target", F.col("rate").alias("_rate"))
    same = F.col("source").eqNullSafe(F.col("_source"))
    tried = sizes.join(aimed, same).groupBy("_source").agg(
        F.first("target").alias("goal"),
        *[F.sum(F.col("size") * copies(F.col("_rate"), F.col("identity"), F.lit(k))).alias(f"taken_{k}") for k in range(SEEDS)],
    )
    closest = F.array_min(F.array(*[F.struct(F.abs(F.col(f"taken_{k}") - F.col("goal")), F.lit(k).alias("seed")) for k in range(SEEDS)]))
    seeds = tried.select(F.col("_source").alias("_seeded"), closest["seed"].alias("_seed"))
    aimed = stored(aimed.join(seeds, F.col("_source").eqNullSafe(F.col("_seeded"))), "source_seeds")
    mixed = docs.withColumn("size", word_count(F.col("text"))).join(aimed, same)
    return mixed.withColumn("copies", copies(F.col("_rate"), identity, F.col("_seed"))).drop("_source", "_seeded", "_seed", "_rate")


def emit_copies(mixed: DataFrame) -> DataFrame:
    """Each row as often as its ``copies`` say, in the columns the mix was given."""
    own = [c for c in mixed.columns if c not in ("size", "source_size", "target", "copies")]
    return mixed.where("copies > 0").select(*own, F.explode(F.sequence(F.lit(1), "copies")).alias("_copy")).drop("_copy")


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MOST_COPIES) -> DataFrame:
    """The documents as often as the mix takes them, with all their columns, whatever these are called.

    A null or empty text has no words to take, but its source's rate still repeats or drops it.
    """
    rows = docs.select("doc_id", "text", "source", F.struct("*").alias("_row"))
    return emit_copies(mix_sources(rows, weights, most)).select("_row.*")
