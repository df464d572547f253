"""Small helpers shared by the vectorised functions of this package."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def utf8(text: Column) -> Column:
    """The UTF-8 bytes of a text column; null becomes empty.

    Python's ``bytes.split()`` and ``bytes.lower()`` act on ASCII white space
    and A-Z only, which is what the word definitions of this package ask for.
    """
    return F.coalesce(text.cast("string"), F.lit("")).cast("binary")


def unused_name(rows: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``rows`` is called so."""
    taken = {column.lower() for column in rows.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def slices(column: pa.Array, max_bytes: int = 1 << 20) -> Iterator[list[bytes]]:
    """The values of a binary column in runs of about ``max_bytes``; never an empty run."""
    run, held = [], 0
    for value in column:
        data = value.as_py() or b""
        run.append(data)
        held += len(data)
        if held >= max_bytes:
            yield run
            run, held = [], 0
    if run:
        yield run


def struct_array(kind: pa.StructType, columns: list) -> pa.StructArray:
    """Columns (lists or numpy arrays) as one struct array of the given type."""
    return pa.StructArray.from_arrays(
        [pa.array(values, field.type) for values, field in zip(columns, kind, strict=True)],
        fields=list(kind))


def joinable(side: DataFrame) -> DataFrame:
    """A grouped table, dealt out evenly, as the small side of a join on its group key.

    Without this Spark would join it where it was grouped, and could not split
    the other side's rows of a frequent key over several tasks.
    """
    return side.hint("rebalance")
