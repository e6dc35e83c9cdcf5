"""Column expressions shared by the text operators."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A run of digits, lower-case a-z and every character beyond ASCII; and what lies between such runs.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower_ascii(text: Column) -> Column:
    """`text` with A-Z in lower case and every other character as it was.

    `lower` would also fold letters beyond ASCII, so it only serves pure ASCII texts.
    """
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def words(text: Column) -> Column:
    """The words of a text in order, A-Z in lower case; none for null.

    Splitting between words reads a text once, where `regexp_extract_all` copies it for every match.
    """
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), BETWEEN_WORDS), "")
