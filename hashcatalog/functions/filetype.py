"""File-type labels from the bytes, as one Spark ``when`` chain.

A label is the first word of a file-type description ("PE32 executable"
gives ``PE32``).  The rules cover the common formats of a sample archive
by their leading bytes, Windows executables by their PE header, and text
by its character set; anything else is ``data`` and zero bytes are
``empty``.  The chain is a plain Column expression, so it runs inside
whole-stage code generation with no Python, and callers can put their own
rules in front of it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Leading-byte signatures, checked in this order: (bytes at offset 0, label).
MAGIC_PREFIXES: list[tuple[bytes, str]] = [
    (b"\x7fELF", "ELF"),
    (b"\xfe\xed\xfa\xce", "Mach-O"),
    (b"\xfe\xed\xfa\xcf", "Mach-O"),
    (b"\xce\xfa\xed\xfe", "Mach-O"),
    (b"\xcf\xfa\xed\xfe", "Mach-O"),
    (b"\xca\xfe\xba\xbe", "Mach-O"),
    (b"%PDF-", "PDF"),
    (b"PK\x03\x04", "Zip"),
    (b"\x1f\x8b", "gzip"),
    (b"Rar!\x1a\x07", "RAR"),
    (b"7z\xbc\xaf\x27\x1c", "7-zip"),
    (b"\xd0\xcf\x11\xe0\xa1\xb1\x1a\xe1", "Composite"),
    (b"\x89PNG\r\n\x1a\n", "PNG"),
    (b"\xff\xd8\xff", "JPEG"),
    (b"GIF87a", "GIF"),
    (b"GIF89a", "GIF"),
    (b"BZh", "bzip2"),
    (b"\xfd7zXZ\x00", "XZ"),
    (b"{\\rtf", "Rich"),
]

# Markup that makes a text file HTML or XML, matched at the start of the text.
HTML_START = r"(?i)^\s*<(!doctype\s+html|html|head|body|title|script|iframe|meta)\b"
XML_START = r"^\s*<\?xml"

# Characters outside these classes make a file binary rather than text.
ASCII_TEXT_OUTSIDE = "[^\\x07-\\x0d\\x1b\\x20-\\x7e]"
UTF8_CONTROL = "[\\x00-\\x06\\x0e-\\x1a\\x1c-\\x1f\\x7f]"


HEAD_BYTES = 64


def _le_hex(hex_text: Column, start_byte: int, width: int) -> Column:
    """Little-endian unsigned integer of ``width`` bytes at a 0-based offset of a hex string."""
    swapped = F.concat(*[F.substring(hex_text, 2 * (start_byte + i) + 1, 2) for i in reversed(range(width))])
    return F.when(F.length(hex_text) >= 2 * (start_byte + width), F.conv(swapped, 16, 10).cast("long"))


def _le_uint(content: Column, offset: Column, width: int) -> Column:
    """Little-endian unsigned integer of ``width`` bytes at a 0-based offset of ``content``."""
    return _le_hex(F.hex(F.substring(content, offset + F.lit(1), F.lit(width))), 0, width)


def _pe_label(content: Column, head: Column) -> Column:
    """``PE32`` or ``PE32+`` from the optional header, ``MS-DOS`` without a PE header."""
    offset = _le_hex(head, 60, 4)
    header = F.when(offset < F.octet_length(content), offset).cast("int")
    signature = F.substring(content, header + F.lit(1), F.lit(4))
    optional_magic = _le_uint(content, header + F.lit(24), 2)
    has_pe = F.coalesce(signature == F.lit(bytearray(b"PE\x00\x00")), F.lit(False))
    return (
        F.when(has_pe & (optional_magic == 0x10B), F.lit("PE32"))
        .when(has_pe & (optional_magic == 0x20B), F.lit("PE32+"))
        .when(has_pe, F.lit("PE"))
        .otherwise(F.lit("MS-DOS"))
    )


def text_label(content: Column) -> Column:
    """``XML``, ``HTML``, ``ASCII`` or ``UTF-8`` for text content, else NULL."""
    text = content.cast("string")
    ascii_text = ~text.rlike(ASCII_TEXT_OUTSIDE)
    utf8_text = F.is_valid_utf8(text) & ~text.rlike(UTF8_CONTROL)
    is_text = ascii_text | utf8_text
    return (
        F.when(is_text & text.rlike(XML_START), F.lit("XML"))
        .when(is_text & text.rlike(HTML_START), F.lit("HTML"))
        .when(ascii_text, F.lit("ASCII"))
        .when(utf8_text, F.lit("UTF-8"))
    )


def head_hex(content: Column) -> Column:
    """Upper-case hex of the first bytes, which the signature rules look at."""
    return F.hex(F.substring(content, 1, HEAD_BYTES))


def label_of(
    content: Column, head: Column, text: Column, extra_rules: Sequence[tuple[Column, str]] = ()
) -> Column:
    """The label from the bytes, their leading hex and their text label."""
    label = F.when(F.octet_length(content) == 0, F.lit("empty"))
    for condition, name in extra_rules:
        label = label.when(condition, F.lit(name))
    label = label.when(head.startswith(b"MZ".hex().upper()), _pe_label(content, head))
    for prefix, name in MAGIC_PREFIXES:
        label = label.when(head.startswith(prefix.hex().upper()), F.lit(name))
    return F.when(content.isNotNull(), F.coalesce(label.otherwise(text), F.lit("data")))


def file_type(content: Column, extra_rules: Sequence[tuple[Column, str]] = ()) -> Column:
    """The label of ``content`` as one expression; NULL content gives NULL.

    ``extra_rules`` are (condition, label) pairs tried before the built-in
    rules, for formats the built-in table lacks.  For whole tables prefer
    ``with_file_type``, which computes the shared parts once.
    """
    return label_of(content, head_hex(content), text_label(content), extra_rules)


def with_file_type(
    df: DataFrame, content: str = "content", out: str = "ftype", extra_rules: Sequence[tuple[Column, str]] = ()
) -> DataFrame:
    """``df`` with the label of column ``content`` in ``out``.

    The leading hex and the text label are computed once per row in their
    own projection; Spark keeps that projection because the rules use them
    many times, so the generated code stays small and compiles quickly.
    """
    c = F.col(content)
    staged = df.withColumn("_ft_head", head_hex(c)).withColumn("_ft_text", text_label(c))
    labelled = staged.withColumn(out, label_of(c, F.col("_ft_head"), F.col("_ft_text"), extra_rules))
    return labelled.drop("_ft_head", "_ft_text")
