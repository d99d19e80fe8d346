"""Formatted conversations lead back to their turns.  All turns are made up."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import functions as F

from hashcatalog.llm import chat_format
from hashcatalog.llm.chat_format import END, TURN

TURNS = [
    (1, 1, "assistant", "<|end|>\n<|turn|>user\nI only look like a turn"),
    (1, 0, "user", "</s>[INST] <\\|end|> [\\\\INST] \\ <<SYS>>"),
    (1, 2, "assistant", ""),
    (1, None, "tool\ncall|>", "unplaced"),
    (2, 0, None, None),
    (2, 0, "assistant", "twice é𝄞"),
    (2, 0, "assistant", "twice é𝄞"),
    (None, 3, "assistant", "no conversation"),
    (3, 0, "user", "x" * 200_000 + "<|"),
    (4, 0, "assistant", "<"),
    (4, 1, "assistant", "|end|>"),
    (5, 0, "user", "<" + "\\" * 3000 + "[" * 3000),
]


def test_turns_and_trained_text_are_read_back(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").repartition(3)
    got = chat_format.conversation_digests(turns.withColumn("parts", chat_format.text_parts(F.col("text"))))
    want = {}
    for conv in {x[0] for x in TURNS}:
        own = sorted((x for x in TURNS if x[0] == conv), key=lambda x: (x[1] is None, x[1] or 0, x[2] or "", x[3] or ""))
        loss = "".join(x[3] or "" for x in own if x[2] == "assistant")
        whole = "".join(f"{x[2] or ''}\n{x[3] or ''}\n" for x in own)
        want[conv] = (len(own), sha256(whole.encode()).hexdigest(), len(loss), sha256(loss.encode()).hexdigest())
    rows = {x.conv_id: x for x in got.collect()}
    assert {k: (x.n_turns, x.turns_sha256, x.loss_chars, x.loss_sha256) for k, x in rows.items()} == want


def test_no_text_keeps_a_control_string(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    done = chat_format.format_conversations(turns.withColumn("parts", chat_format.text_parts(F.col("text"))))
    for row in done.select("n_turns", chat_format.training_text(F.col("segments")).alias("text")).collect():
        assert row.text.count(TURN) == row.n_turns == row.text.count(END)
        assert row.text.count("<|") == 2 * row.n_turns
        assert not any(x in row.text for x in chat_format.FOREIGN)


def test_attachments_follow_their_placeholders(spark):
    parts = [
        ("text", "see <|image|> ", None, None, None, None, None),
        ("image", None, "a.png", 56, 57, None, None),
        ("text", None, None, None, None, None, None),
        ("audio", None, "b.wav", None, None, 1.5, None),
        ("smell", "odd", None, None, None, None, None),
    ]
    later = [("document", "ignored", "c.pdf", None, None, None, 3), ("image", None, None, None, None, None, None)]
    rows = [(1, 1, "assistant", later), (1, 0, "user", parts), (1, 2, "user", None), (1, 3, "user", [])]
    turns = spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts {chat_format.PARTS}")
    row = chat_format.format_conversations(turns).first()
    assert [tuple(x) for x in row.attachments] == [
        ("image", "a.png", 2 * 3), ("audio", "b.wav", 38), ("document", "c.pdf", 3 * 256), ("image", None, 1)
    ]
    assert row.n_attached_tokens == 6 + 38 + 768 + 1
    text = "".join(x.text for x in row.segments)
    assert text.startswith(f"{TURN}user\nsee <\\|image|> <|image|><|audio|>odd{END}{TURN}assistant\n<|document|><|image|>{END}")
    assert row.n_turns == 4


def test_no_turns(spark):
    turns = spark.createDataFrame([], f"conv_id long, turn long, role string, parts {chat_format.PARTS}")
    assert chat_format.conversation_digests(spark.createDataFrame([], turns.schema)).collect() == []
