"""JSON checks for landed documents, JVM-side.

Spark's JSON parser reads the first value of a text and ignores whatever
follows it, so on its own it cannot tell one value from a value followed by
more text.  Parsing the text inside two different wrappers,
``[`` text ``]`` and ``{"v":`` text ``}``, closes that gap: after a complete
first value, a ``]`` breaks the object wrapper, a ``}`` breaks the array
wrapper, and a ``,`` must be followed by a value in one and by a key in the
other, so anything but whitespace after the first value fails one of the two
parses.  Both succeed exactly when the text is one JSON value.  An object may
repeat a key; readers take its last value.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


# Standard JSON only: Spark also takes single quotes, NaN and leading zeros unless told otherwise.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "allowNumericLeadingZeros": "false",
          "allowUnquotedFieldNames": "false", "allowComments": "false"}


def _c(text: Column | str) -> Column:
    return F.col(text) if isinstance(text, str) else text


def is_one_json_value(text: Column | str) -> Column:
    """True when the whole text is exactly one JSON value (whitespace around it allowed)."""
    c = _c(text)
    as_field = F.from_json(F.concat(F.lit('{"v":'), c, F.lit("}")), "v string, _bad string",
                           {**STRICT, "columnNameOfCorruptRecord": "_bad"})
    return F.when(c.isNotNull(), F.coalesce(F.size(_in_array(c)) == 1, F.lit(False)) & as_field["_bad"].isNull())


def _in_array(text: Column) -> Column:
    """The text's values as compact JSON texts, read as the elements of an array; null when invalid."""
    return F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", STRICT)


def one_line_json(text: Column | str) -> Column:
    """One-line serialisation of the parsed value; key order and number spelling may change.

    An object that repeats a key, which the session may not let the parser take,
    is copied compactly as it is.
    """
    c = _c(text)
    return F.coalesce(F.to_json(F.try_parse_json(c)), F.get(_in_array(c), F.lit(0)))


def strict_one_line_json(text: Column | str, what: Column | str) -> Column:
    """Like :func:`one_line_json`, but an invalid body raises and fails the run."""
    c = _c(text)
    return F.when(is_one_json_value(c), one_line_json(c)).otherwise(
        F.raise_error(F.concat(F.lit("invalid JSON body: "), F.coalesce(_c(what), F.lit("?")))))
