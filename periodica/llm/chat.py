"""Chat formatting with a grammar that reads back exactly what was written.

A turn is written as ``<s>[INST] role [/INST] text</s>``.  Each rendered turn is
parsed again; where the parser does not return the source, because the text
itself holds a control string, a backslash goes into every control string of the
source (``</s>`` becomes ``<\\/s>``, and ``<\\/s>`` becomes ``<\\\\/s>``).  The
parser takes one backslash out of each such string, so every text comes back,
and ordinary texts are written as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, MIDDLE, CLOSE = "<s>[INST] ", " [/INST] ", "</s>"
#: A control string, with any number of backslashes after its first character.
CONTROL = r"([<\[])(\\*)(/?s>|/?INST\])"
ESCAPED = r"([<\[])\\(\\*)(/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """One more backslash in every control string."""
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """One backslash less in every escaped control string."""
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def render(role: Column, text: Column) -> Column:
    """One turn of the grammar."""
    return F.concat(F.lit(OPEN), role, F.lit(MIDDLE), text, F.lit(CLOSE))


def parse(formatted: Column) -> Column:
    """The turns of a formatted text: an array of (role, text)."""
    parts = F.split(formatted, CLOSE, -1)

    def turn(part: Column) -> Column:
        body = F.substr(part, F.lit(len(OPEN) + 1))
        role = F.substring_index(body, MIDDLE, 1)
        text = F.substr(body, F.char_length(role) + len(MIDDLE) + 1)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)


def render_safely(role: Column, text: Column) -> Column:
    """The turn as it is if the parser returns its source; otherwise with its control strings escaped."""
    plain = render(role, text)
    same = parse(plain) == F.array(F.struct(role.alias("role"), text.alias("text")))
    return F.when(same, plain).otherwise(render(escape(role), escape(text)))


def format_chats(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text", learn_role: str = "assistant") -> DataFrame:
    """One row per conversation: id, ``formatted`` and ``loss_spans``.

    ``loss_spans`` lists (start, length), in characters and from 1, of the texts
    of ``learn_role`` inside ``formatted``.  Turns go by turn number, then role,
    then text, null numbers first; null roles and texts count as empty; repeated
    rows are turns of their own.  Other columns are ignored, whatever their names.
    """
    order = Window.partitionBy("conv").orderBy("turn", "role", "text")
    rows = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"),
                        F.coalesce(F.col(role_col), F.lit("")).alias("role"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = (rows.withColumn("rendered", render_safely(F.col("role"), F.col("text")))
            .withColumn("at", F.row_number().over(order))
            .withColumn("end", F.sum(F.char_length("rendered")).over(order.rowsBetween(Window.unboundedPreceding, 0))))
    head = F.char_length(F.substring_index("rendered", MIDDLE, 1)) + len(MIDDLE)
    size = F.char_length("rendered") - head - len(CLOSE)
    span = F.when(F.col("role") == learn_role,
                  F.struct((F.col("end") - len(CLOSE) - size + 1).cast("int").alias("start"), size.alias("length")))
    parts = F.sort_array(F.collect_list(F.struct("at", "rendered", span.alias("span"))))
    chats = rows.groupBy("conv").agg(parts.alias("parts"))
    return chats.select(F.col("conv").alias(conv_col), F.array_join("parts.rendered", "").alias("formatted"),
                        F.filter("parts.span", lambda part: part.isNotNull()).alias("loss_spans"))


def read_chats(chats: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """What formatted conversations say: id, ``turns`` (role, text), and ``loss_text``, all text under the spans."""
    learnt = F.transform("loss_spans", lambda span: unescape(F.substr(F.col("formatted"), span["start"], span["length"])))
    return chats.select(conv_col, "formatted", parse(F.col("formatted")).alias("turns"),
                        F.array_join(learnt, "").alias("loss_text"))
