"""Byte payloads as text."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def decode_utf8(content: Column | str) -> Column:
    """Decode bytes as UTF-8, each maximal invalid subpart becoming one U+FFFD.

    ``decode`` would throw on malformed input; ``make_valid_utf8`` applies the
    Unicode replacement practice instead.  Null stays null.
    """
    c = F.col(content) if isinstance(content, str) else content
    return F.make_valid_utf8(c.cast("string"))


def split_lines(text: Column | str) -> Column:
    """Lines of a text split at line feeds; a final empty piece after a trailing
    line feed is no line, and an empty text has no lines."""
    c = F.col(text) if isinstance(text, str) else text
    body = F.regexp_replace(c, r"\n\z", "")
    return F.when(c == "", F.array().cast("array<string>")).otherwise(F.split(body, "\n"))
