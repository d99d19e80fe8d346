"""Format conversations as training text, with a loss mask and attachments.

A turn's content is a list of typed parts.  A visitor turns each part into
text: text parts are escaped, and an image, audio clip or document becomes a
placeholder.  The placeholders of a conversation stand in the order of its
``attachments``, which keep the reference and how many tokens the model's
encoder will put in the placeholder's place.  All of it is DataFrame
expressions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ``kind`` is text, image, audio or document; ``ref`` says where an attachment lies.
PARTS = "array<struct<kind:string, text:string, ref:string, width:int, height:int, seconds:double, pages:int>>"
TURN, END = "<|turn|>", "<|end|>\n"
#: Marks of widespread chat templates, which a text must not be able to imitate either.
FOREIGN = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
#: What makes the character before it, with any backslashes between, a control string.
_REST = "(?=" + "|".join([r"\|", *[re.escape(x[1:]) for x in FOREIGN]]) + ")"
TRAINED_ROLE = "assistant"
#: Pixels on a side that one image token covers, and tokens of a second of audio and of a page.
PATCH, SECOND, PAGE = 28, 25, 256


def escaped(text: Column) -> Column:
    """Put a backslash behind the first character of every control string, so that none is left."""
    return F.regexp_replace(text, rf"([<\[])(\\*+){_REST}", r"$1\\$2")


def unescaped(text: Column) -> Column:
    """Undo ``escaped``: of the backslashes inside a control string, one goes."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*+){_REST}", "$1$2")


def text_parts(text: Column) -> Column:
    """A plain text as the only part of a turn."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"))).cast(
        "array<struct<kind:string, text:string>>"
    )


def _field(part: Column, name: str, kind: str, given: set[str]) -> Column:
    return part[name] if name in given else F.lit(None).cast(kind)


def visited(parts: Column, given: set[str]) -> Column:
    """For each part its text in the conversation and, if it is no text, its attachment."""

    def visit(part: Column) -> Column:
        width, height, pages = (F.greatest(_field(part, x, "int", given), F.lit(1)) for x in ("width", "height", "pages"))
        tokens = {
            "image": F.ceil(width / PATCH) * F.ceil(height / PATCH),
            "audio": F.ceil(F.greatest(_field(part, "seconds", "double", given), F.lit(0.0)) * SECOND),
            "document": pages * PAGE,
        }
        text, n_tokens = F.coalesce(escaped(part["text"]), F.lit("")), F.lit(None).cast("long")
        for kind, count in tokens.items():
            text = F.when(part["kind"] == kind, F.lit(f"<|{kind}|>")).otherwise(text)
            n_tokens = F.when(part["kind"] == kind, F.greatest(F.coalesce(count, F.lit(1)), F.lit(1)).cast("long")).otherwise(n_tokens)
        attachment = F.struct(part["kind"].alias("kind"), _field(part, "ref", "string", given).alias("ref"), n_tokens.alias("n_tokens"))
        return F.struct(text.alias("text"), F.when(part["kind"].isin(*tokens), attachment).alias("attachment"))

    return F.transform(parts, visit)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conv_id: n_turns, segments (text, trained), attachments, n_attached_tokens.

    ``turns`` has conv_id, turn, role and ``parts``, an array with at least
    ``kind`` and ``text`` of ``PARTS``.  The segments' texts joined are the
    training text; loss is taken on those that are ``trained``, the
    assistant's own words.  Turns stand in the order of ``turn``, those
    without one last, equal ones by role and text; repeated rows all count.
    A null role, part or text is empty, and any unknown kind is text.  A null
    conv_id is a conversation of its own.  A conversation is one value, so it
    must fit into one task; nothing else is gathered.
    """
    given = {x.name for x in turns.schema["parts"].dataType.elementType.fields}
    seen = turns.select("conv_id", "turn", "role", F.explode(F.array(visited("parts", given))).alias("parts"))
    placed = F.struct(
        F.col("turn").isNull().alias("unplaced"), "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce(F.array_join("parts.text", ""), F.lit("")).alias("text"),
        F.coalesce(F.filter("parts.attachment", lambda x: x.isNotNull()), F.array()).alias("attachments"),
    )

    def segments(turn: Column) -> Column:
        # An encoded role has no line break, so the first one ends it.
        opening = F.concat(F.lit(TURN), F.url_encode(turn["role"]), F.lit("\n"))
        trained = turn["role"] == TRAINED_ROLE
        three = ((opening, F.lit(False)), (turn["text"], trained), (F.lit(END), F.lit(False)))
        return F.array(*[F.struct(text.alias("text"), flag.alias("trained")) for text, flag in three])

    gathered = seen.groupBy("conv_id").agg(F.sort_array(F.collect_list(placed)).alias("turns"))
    attachments = F.flatten("turns.attachments")
    return gathered.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.flatten(F.transform("turns", segments)).alias("segments"), attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda total, x: total + x["n_tokens"]).alias("n_attached_tokens"),
    )


def training_text(segments: Column) -> Column:
    """The whole text that a model reads."""
    return F.array_join(segments["text"], "")


def trained_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    # Segments are told apart before they are joined, so no escape can arise between two.
    return F.array_join(F.transform(F.filter(segments, lambda x: x["trained"]), lambda x: unescaped(x["text"])), "")


def read_turns(formatted: Column) -> Column:
    """The (role, text) of every turn of a training text; attachments are still placeholders."""
    pieces = F.split(formatted, re.escape(TURN))

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        start = F.length(role) + 2
        text = F.substring(piece, start, F.length(piece) - start + 1 - len(END))
        return F.struct(F.url_decode(role).alias("role"), unescaped(text).alias("text"))

    return F.transform(F.slice(pieces, F.lit(2), F.size(pieces)), turn)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What a reader finds in the formatted conversations: counts and digests of turns and trained text."""
    done = format_conversations(turns)
    text = done.select("conv_id", "n_attached_tokens", training_text(F.col("segments")).alias("text"), trained_text(F.col("segments")).alias("loss"))
    read = text.withColumn("turns", read_turns(F.col("text")))
    whole = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"), "n_attached_tokens",
    )
