"""Quality rules whose thresholds follow each language and source.

Every text is measured once.  Mergeable quantile sketches describe how the
measures spread within each language and source; a text far above its own
group's usual values is rejected.  All of it is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashcatalog.llm.texts import stored

SYMBOLS = "[#*$%&|<>]"
SHOUTS = "[A-Z!]"
SPACES, WORD = r"[\x20\x09-\x0D]+", r"[^\x20\x09-\x0D]"
#: The fewest words of a text, and the most words in repeated windows, in percent.
LEAST_WORDS, MOST_REPEATED = 50, 50
#: For each rate the least spread that counts as usual, so that a uniform group isn't held to zero.
SPREADS = {"symbol_rate": 0.02, "shout_rate": 0.02, "repeat_rate": 0.08, "dup_line_rate": 0.1}
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
#: How many spreads above the median a text may lie.
WIDTH = 5.0
#: How many texts of its own weigh as much in a group's thresholds as all texts of its language.
EVEN_TEXTS = 50
SKETCH_SIZE = 400


def repeated_words(words: Column) -> Column:
    """Words in 3-word windows that are found twice or more in the array ``words``.

    One-element arrays bind each intermediate value to a name, so that it is
    computed once however Spark rearranges the plan.
    """

    def windows(own: Column) -> Column:
        def window(word: Column, i: Column) -> Column:
            return F.struct(F.xxhash64(word, F.get(own, i + 1), F.get(own, i + 2)).alias("window"), i.alias("at"))

        return F.sort_array(F.slice(F.transform(own, window), 1, F.greatest(F.size(own) - 2, F.lit(0))))

    def places(ranked: Column) -> Column:
        """Where the windows stand that have an equal neighbour in sorted order."""

        def again(x: Column, i: Column) -> Column:
            return (F.get(ranked, i + 1)["window"] == x["window"]) | (F.get(ranked, i - 1)["window"] == x["window"])

        return F.sort_array(F.filter(ranked, again)["at"])

    def covered(at: Column) -> Column:
        new = F.transform(at, lambda x, i: F.least(F.coalesce(F.get(at, i + 1) - x, F.lit(3)), F.lit(3)))
        return F.aggregate(new, F.lit(0).cast("long"), lambda total, x: total + x)

    found = F.array(words)
    for step in (windows, places, covered):
        found = F.transform(found, step)
    return F.get(found, F.lit(0))


def measured(docs: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed and the rates.

    Words are runs of anything but ASCII white space.  Columns of these names
    are replaced.  A null or empty text has no words and fails.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.filter(F.split(text, SPACES), lambda x: x != "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))

    def counts(parts: Column) -> Column:
        own, rows = parts["words"], parts["lines"]
        return F.struct(
            F.size(own).cast("long").alias("n_words"),
            F.length(F.array_join(own, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            (F.size(rows) - F.size(F.array_distinct(rows))).cast("long").alias("n_dup_lines"),
            repeated_words(own).alias("n_repeat_words"),
            F.regexp_count(text, F.lit(SHOUTS)).alias("_shouts"),
            F.size(rows).alias("_n_lines"),
        )

    # A generator's columns are computed once, even if a later filter uses them several times.
    once = F.explode(F.transform(F.array(F.struct(words.alias("words"), lines.alias("lines"))), counts))
    docs = docs.drop(*MEASURES, *SPREADS)
    counted = docs.select("*", once.alias("_counts")).select(*docs.columns, "_counts.*")
    words = F.greatest("n_words", F.lit(1))
    return counted.withColumns(
        {
            "base_failed": (F.col("n_words") < LEAST_WORDS)
            | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")),
            "symbol_rate": F.col("n_symbols") / words,
            "shout_rate": F.col("_shouts") / F.greatest("word_chars", F.lit(1)),
            "repeat_rate": F.col("n_repeat_words") / words,
            "dup_line_rate": F.col("n_dup_lines") / F.greatest("_n_lines", F.lit(1)),
        }
    ).drop("_shouts", "_n_lines")


def thresholds(texts: DataFrame) -> DataFrame:
    """The highest usual rates of each (lang, source), from measured texts that pass the base rules.

    They are means of the group's own and the language's, weighted by the
    number of the group's texts, so one text more moves them only a little.
    """
    sketches = (
        texts.where("not base_failed")
        .groupBy("lang", "source")
        .agg(F.count(F.lit(1)).alias("texts"), *[F.kll_sketch_agg_double(x, SKETCH_SIZE).alias(x) for x in SPREADS])
    )
    sketches = stored(sketches, "quality_sketches")

    def limits(prefix: str) -> list[Column]:
        out = []
        for name, least in SPREADS.items():
            low, middle = (F.kll_sketch_get_quantile_double(name, F.lit(rank)) for rank in (0.1, 0.5))
            out.append((middle + WIDTH * F.greatest(middle - low, F.lit(least))).alias(prefix + name))
        return out

    language = sketches.groupBy("lang").agg(*[F.kll_merge_agg_double(x).alias(x) for x in SPREADS])
    language = language.select(F.col("lang").alias("_lang"), *limits("_all_"))
    own = sketches.select("lang", "source", "texts", *limits("_own_"))
    both = own.join(language, F.col("lang").eqNullSafe(F.col("_lang")))
    weight = F.col("texts") / (F.col("texts") + EVEN_TEXTS)
    return both.select(
        "lang", "source",
        *[(weight * F.col(f"_own_{x}") + (1 - weight) * F.col(f"_all_{x}")).alias(f"most_{x}") for x in SPREADS],
    )


def judged(texts: DataFrame, limits: DataFrame) -> DataFrame:
    """Add ``kept``: whether a measured text passes the base rules and its group's thresholds."""
    limits = limits.withColumnsRenamed({"lang": "_lang", "source": "_source"})
    same = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    usual = ~F.col("base_failed")
    for name in SPREADS:
        usual = usual & F.coalesce(F.col(name) <= F.col(f"most_{name}"), F.lit(True))
    return texts.join(limits, same, "left").withColumn("kept", usual).drop(*limits.columns)


def passing_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns.  Texts are measured again, not shuffled."""
    columns = ["text", "lang", "source"]
    limits = stored(thresholds(measured(docs.select(columns))), "quality_thresholds")
    return judged(measured(docs.select(*columns, F.struct("*").alias("_row"))), limits).where("kept").select("_row.*")
