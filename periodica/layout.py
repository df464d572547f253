"""Names, prefixes and patterns of the landing zone, gathered in one place.

Every operator takes a :class:`Layout` so that buckets, dataset prefixes, file
names and source URLs are parameters rather than literals scattered through the
code.  The defaults describe the labour-productivity series and the yearly
population document.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Layout:
    # Object store bucket that holds the landing zone.
    bucket: str = "landing-example-test"
    # Bucket that older landed files move to, under the same keys.
    archive_bucket: str = "archive-example-test"
    # Dataset names; a dataset's objects live under landing/<dataset>/ingest_dt=...
    series_dataset: str = "labour/pr"
    population_dataset: str = "population"
    # The file each dataset's analytics read from a snapshot.
    series_file: str = "pr.data.1.AllData"
    population_file: str = "population.json"
    # The file of a series snapshot that gives each series a title.
    catalogue_file: str = "pr.catalog"
    # Source URLs: the series directory listing and the population API.
    series_url: str = "https://stats.example.org/pub/time.series/pr/"
    population_url: str = "https://api.example.org/population/"
    # File names found in a directory listing page (case-sensitive, unanchored).
    listing_pattern: str = r"pr\.[A-Za-z0-9_.]+"
    # Writer names recorded in the manifest notes.
    series_writer: str = "series_sync"
    population_writer: str = "population_sync"
    # Report folder under the analytics root.
    reports_prefix: str = "analytics/reports/"

    @property
    def root(self) -> str:
        return f"s3://{self.bucket}/"

    def dataset_prefix(self, dataset: str) -> str:
        """Key prefix of a dataset, e.g. ``landing/labour/pr/``."""
        return f"landing/{dataset}/"

    def dataset_uri(self, dataset: str) -> str:
        """Full object-path prefix of a dataset."""
        return self.root + self.dataset_prefix(dataset)

    @property
    def datasets(self) -> tuple[str, str]:
        return (self.series_dataset, self.population_dataset)

    def required_file(self, dataset: str) -> str:
        return self.series_file if dataset == self.series_dataset else self.population_file


DEFAULT_LAYOUT = Layout()
