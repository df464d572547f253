"""Column expressions for series lines: tokenising and lenient number parsing.

All of these are built-in Spark expressions, so they run inside whole-stage
codegen.  Parsing never fails on bad text: a regex guard decides whether a token
is a number at all, and ``try_cast`` turns overflow into null.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Runs of ASCII whitespace (space, tab, LF, VT, FF, CR) separate tokens; U+00A0
# and other Unicode spaces do not.
ASCII_WHITESPACE_RUN = r"[ \t\n\x0B\f\r]+"
# A line is data when its first character is an ASCII letter or digit.
DATA_LINE_START = r"^[A-Za-z0-9]"
# A plain decimal number: optional sign, digits, optional fraction.  \z is the very end:
# $ would let a final line separator pass.
DECIMAL_NUMBER = r"^[+-]?[0-9]+(\.[0-9]*)?\z"
# A number in decimal or exponent notation.
FLOAT_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# The first token of a header line.
HEADER_FIRST_TOKEN = "series_id"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_data_line(line: Column | str) -> Column:
    """True when the line starts with an ASCII letter or digit."""
    return F.coalesce(_col(line).rlike(DATA_LINE_START), F.lit(False))


def is_header_line(line: Column | str) -> Column:
    """True when a data line's first token is ``series_id``.

    For lines that start with a letter or digit (data lines) the first token
    is the text up to the first ASCII whitespace, so this reads the raw line
    without splitting it -- cheap enough to run in a filter.
    """
    c = _col(line)
    n = len(HEADER_FIRST_TOKEN)
    nxt = F.substring(c, n + 1, 1)
    return c.startswith(HEADER_FIRST_TOKEN) & ((F.length(c) == n) | nxt.isin(" ", "\t", "\n", "\x0b", "\f", "\r"))


def tokens(line: Column | str) -> Column:
    """Trim U+0020 at both ends, then split on ASCII whitespace runs.

    A leading separator gives a first empty token and a trailing one a last
    empty token; an empty line gives one empty token.
    """
    return F.split(F.trim(_col(line)), ASCII_WHITESPACE_RUN)


def first_token(line: Column | str) -> Column:
    """Token 0 of :func:`tokens` without splitting the whole line.

    After trimming spaces, the first token is the text before the first ASCII
    whitespace character (empty when the line starts with one).
    """
    return F.regexp_extract(F.trim(_col(line)), r"^[^ \t\n\x0B\f\r]*", 0)


def token(toks: Column, i: int) -> Column:
    """Token ``i`` (0-based), null when absent."""
    return F.get(toks, F.lit(i))


def truncated_int(text: Column, type_name: str = "int") -> Column:
    """A plain decimal number truncated toward zero; anything else is null."""
    whole = F.regexp_extract(text, r"^([+-]?[0-9]+)", 1)
    return F.when(text.rlike(DECIMAL_NUMBER), whole.try_cast(type_name))


def truncated_number(text: Column, type_name: str = "bigint") -> Column:
    """A decimal or exponent-notation number truncated toward zero.

    Plain decimals keep their integer digits exactly; exponent forms such as
    ``3.1234E+08`` go through a wide decimal first.
    """
    plain = truncated_int(text, type_name)
    scientific = F.when(text.rlike(FLOAT_NUMBER),
                        text.try_cast("decimal(38,18)").try_cast(type_name))
    return F.coalesce(plain, scientific)


def lenient_double(text: Column) -> Column:
    """A decimal or exponent-notation number as double; anything else is null."""
    return F.when(text.rlike(FLOAT_NUMBER), text.try_cast("double"))
