"""Readers for the landing-zone tables, with declared schemas (no inference).

The landing zone is described by six tables:

* ``landing_objects`` -- the object listing of the landing bucket;
* ``landed_lines`` -- one row per line of each landed series text file;
* ``population_docs`` -- landed population documents, one row per object;
* ``listing_pages`` -- fetched pages of the source directory listing;
* ``fetched_files`` -- downloaded payloads not yet landed;
* ``manifest_log`` -- every put written to the ingest manifest.

Each is read from ``<folder>/<name>.parquet``.  Declaring the schema skips the
footer-inference pass and pins the column types the operators rely on.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "landed_lines": "source_path string, value string",
    "landed_other_lines": "source_path string, value string",
    "archived_catalogs": "source_path string, value string",
    "landing_objects": "object_path string, size_bytes bigint, last_modified timestamp, etag string",
    "listing_pages": "page_url string, fetched_at timestamp, http_status int, html string",
    "fetched_files": "fetch_id bigint, url string, fetched_at timestamp, http_status int, content binary",
    "manifest_log": "source_path string, status string, notes string, env string, updated_at string",
    "population_docs": "source_path string, body string",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landing-zone table from ``<folder>/<name>.parquet``."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass
class LandingZone:
    """The three tables that describe what has landed: listing, lines and documents."""

    objects: DataFrame
    lines: DataFrame
    documents: DataFrame

    def union(self, other: "LandingZone") -> "LandingZone":
        return LandingZone(self.objects.unionByName(other.objects),
                           self.lines.unionByName(other.lines),
                           self.documents.unionByName(other.documents))


def landing_zone(spark: SparkSession, folder: str) -> LandingZone:
    return LandingZone(read_table(spark, folder, "landing_objects"),
                       read_table(spark, folder, "landed_lines"),
                       read_table(spark, folder, "population_docs"))
