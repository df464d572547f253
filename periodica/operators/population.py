"""Population documents: JSON records to ``(year, population)`` rows.

A document holds one JSON record per non-blank line: usually an envelope
``{"data": [{"Year", "Population", ...}, ...]}``, sometimes flat records.  The
envelope/flat choice is made per record, not per file.  Leaves are declared as
strings so that ``"2013"``, ``2013`` and ``3.1234E+08`` all survive the read;
the casts then truncate decimals exactly.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import repeat

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from periodica.functions import json as J
from periodica.functions import text as T
from periodica.layout import DEFAULT_LAYOUT, Layout
from periodica.operators.history import snapshot_changes

RECORD_SCHEMA = ("data array<struct<Year:string,Nation:string,Population:string>>, "
                 "Year string, Population string")


def json_lines(docs: DataFrame, body: str = "body", keep: list[str] | None = None) -> DataFrame:
    """``(source_path, line, is_valid)`` for every non-blank line of every document."""
    keep = keep or []
    return (docs.select("source_path", *keep, F.explode(F.split(F.col(body), "\n")).alias("line"))
            .where(~F.col("line").rlike(r"^\s*$"))
            .withColumn("is_valid", J.is_one_json_value("line")))


def records(docs: DataFrame, body: str = "body") -> DataFrame:
    """Parsed records ``(source_path, rec)`` of the valid JSON lines."""
    return records_keep(docs, [], body)


def records_keep(docs: DataFrame, keep: list[str], body: str = "body") -> DataFrame:
    """Parsed records of the valid JSON lines, carrying extra document columns."""
    return (json_lines(docs, body, keep).where("is_valid")
            .select("source_path", *keep, F.from_json("line", RECORD_SCHEMA).alias("rec")))


def _typed(year, population):
    return [T.truncated_number(year, "int").alias("year"),
            T.truncated_number(population, "bigint").alias("population")]


def envelope_rows(recs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per element of each record's ``data`` array (empty arrays give none)."""
    keep = keep or ["source_path"]
    return (recs.where(F.col("rec.data").isNotNull())
            .select(*keep, F.explode("rec.data").alias("d"))
            .select(*keep, *_typed(F.col("d.Year"), F.col("d.Population"))))


def flat_rows(recs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per record without a ``data`` array, from its own Year and Population."""
    keep = keep or ["source_path"]
    return (recs.where(F.col("rec.data").isNull())
            .select(*keep, *_typed(F.col("rec.Year"), F.col("rec.Population"))))


def population_rows(recs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Per record: envelope elements, or the record itself when it has no data array.

    One ``explode_outer`` over a per-record array does both cases in a single
    pass: flat records contribute a one-element array of their own fields.
    """
    keep = keep or ["source_path"]
    own = F.array(F.struct(F.col("rec.Year").alias("Year"),
                           F.lit(None).cast("string").alias("Nation"),
                           F.col("rec.Population").alias("Population")))
    items = F.when(F.col("rec.data").isNotNull(), F.col("rec.data")).otherwise(own)
    return (recs.select(*keep, F.explode(items).alias("d"))
            .select(*keep, *_typed(F.col("d.Year"), F.col("d.Population"))))


def parse_population_envelope(docs: DataFrame) -> DataFrame:
    return envelope_rows(records(docs))


def parse_population_flat(docs: DataFrame) -> DataFrame:
    return flat_rows(records(docs))


def parse_population(docs: DataFrame) -> DataFrame:
    """``(source_path, year, population)`` choosing envelope or flat per record."""
    return population_rows(records(docs))


def population_rejects(docs: DataFrame) -> DataFrame:
    """Per document and problem, how many lines, records or rows yield nothing usable."""
    lines = json_lines(docs)
    invalid = lines.where(~F.col("is_valid")).select("source_path", F.lit("invalid_json").alias("problem"))
    recs = lines.where("is_valid").select("source_path",
                                          F.from_json("line", RECORD_SCHEMA).alias("rec"))
    empty = (recs.where(F.size("rec.data") == 0)
             .select("source_path", F.lit("empty_data").alias("problem")))
    rows = population_rows(recs)
    bad_rows = rows.select(
        "source_path",
        F.when(F.col("year").isNull(), F.lit("null_year"))
         .when(F.col("population").isNull(), F.lit("null_population")).alias("problem")
    ).where(F.col("problem").isNotNull())
    return (invalid.unionByName(empty).unionByName(bad_rows)
            .groupBy("source_path", "problem").agg(F.count(F.lit(1)).alias("n")))


def validate_json(docs: DataFrame, body: str = "body", strict: bool = False) -> DataFrame:
    """``(source_path, is_valid, json)``: whole body exactly one JSON value, re-serialised.

    With ``strict`` an invalid body raises when the result is computed.
    """
    valid = J.is_one_json_value(body)
    out = docs.select("source_path", valid.alias("is_valid"), F.col(body).alias("_b"))
    if strict:
        line = F.when(F.col("is_valid"), J.one_line_json("_b")).otherwise(
            F.raise_error(F.concat(F.lit("invalid JSON body: "), F.col("source_path"))))
    else:
        line = F.when(F.col("is_valid"), J.one_line_json("_b"))
    return out.select("source_path", "is_valid", line.alias("json"))


SCAN_SCHEMA = RECORD_SCHEMA


def scan_json(docs: DataFrame) -> DataFrame:
    """Records of documents with every leaf declared as text: ``(data, Year, Population)``."""
    return records(docs).select("rec.data", "rec.Year", "rec.Population")


JSON_TYPES = {str: "string", float: "number", bool: "boolean", type(None): "null", list: "array", tuple: "object"}


def value_paths(text: str) -> Iterator[tuple[str, str]]:
    """``(json_path, json_type)`` of every value in a JSON text; a name repeated in one object counts each time."""
    waiting = [("$", json.loads(text, object_pairs_hook=tuple, parse_int=float))]
    while waiting:
        path, value = waiting.pop()
        yield path.encode("utf-8", "replace").decode(), JSON_TYPES[type(value)]
        if isinstance(value, tuple):
            waiting += [(f"{path}.{name}", inner) for name, inner in value]
        elif isinstance(value, list):
            waiting += zip(repeat(f"{path}[]"), value)


def structure_changes(docs: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """``(prev_date, ingest_date, json_path, json_type, change)`` between consecutive dated documents.

    Fields come at any depth and may repeat within an object, which Spark's own
    JSON types do not show, so each line's distinct fields are listed in Python.
    """

    @F.arrow_udf("array<struct<json_path: string, json_type: string>>")
    def fields(lines: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("json_path", pa.string()), ("json_type", pa.string())]))
        return pa.array([[{"json_path": path, "json_type": name} for path, name in set(value_paths(line.as_py()))]
                         for line in lines], kind)

    uri = layout.dataset_uri(layout.population_dataset)
    path = rf"\A\Q{uri}\Eingest_dt=([0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}})/\Q{layout.population_file}\E\z"
    dated = (docs.withColumn("ingest_date", F.try_to_date(F.regexp_extract("source_path", path, 1), "yyyy/MM/dd"))
             .where("year(ingest_date) > 0"))
    found = (json_lines(dated, keep=["ingest_date"]).where("is_valid").select("ingest_date", F.explode(fields("line")).alias("field"))
             .select("ingest_date", "field.*", F.lit(True).alias("present")).distinct())
    return snapshot_changes(found, ["json_path", "json_type"], "present").select(
        "prev_date", "ingest_date", "json_path", "json_type", F.when(F.col("present"), "added").otherwise("removed").alias("change"))
