"""Column expressions for object paths, snapshot dates and UTC formatting."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from periodica.layout import Layout

# Everything before the first dated ingest_dt= segment.
BEFORE_INGEST_DT = r"^(.*?)ingest_dt=[0-9]{4}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The whole YYYY[/MM[/DD]] run after the first dated ingest_dt=, in one match.
INGEST_DT_RUN = r"ingest_dt=([0-9]{4}(?:/[0-9]{2}){0,2})"


def ingest_date(path: Column | str) -> Column:
    """Snapshot date of an object path; missing month or day is 1.

    Paths without ``ingest_dt=`` and four digits give null.  An impossible date
    such as month 13 raises when evaluated, failing the query, whatever the
    session's ANSI setting.  One regex match per row captures
    ``YYYY[/MM[/DD]]``; the parts are then cut at fixed positions.
    """
    p = _col(path)
    run = F.regexp_extract(p, INGEST_DT_RUN, 1)
    month = F.coalesce(F.nullif(F.substring(run, 6, 2), F.lit("")), F.lit("01"))
    day = F.coalesce(F.nullif(F.substring(run, 9, 2), F.lit("")), F.lit("01"))
    date = F.try_to_date(F.concat(F.substring(run, 1, 4), F.lit("-"), month, F.lit("-"), day),
                         "yyyy-MM-dd")
    impossible = F.raise_error(F.concat(F.lit("impossible snapshot date in "), p)).cast("date")
    return F.when(run != "", F.coalesce(date, impossible))


def day_path(date: Column) -> Column:
    """``YYYY/MM/DD`` zero padded."""
    return F.date_format(date, "yyyy/MM/dd")


def snapshot_prefix(path: Column | str, date: Column) -> Column:
    """Path up to ``ingest_dt=`` followed by the padded ``YYYY/MM/DD/``."""
    head = F.regexp_extract(_col(path), BEFORE_INGEST_DT, 1)
    return F.when(date.isNotNull(), F.concat(head, F.lit("ingest_dt="), day_path(date), F.lit("/")))


def last_segment(path: Column | str) -> Column:
    """Text after the last '/' (empty for a path ending in '/')."""
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)


def dataset_of(path: Column | str) -> Column:
    """Path text between ``landing/`` and ``/ingest_dt=``; null when absent."""
    ds = F.regexp_extract(_col(path), r"/landing/(.+?)/ingest_dt=", 1)
    return F.nullif(ds, F.lit(""))


def dataset_by_prefix(path: Column | str, layout: Layout) -> Column:
    """Known dataset whose object prefix the path starts with, else null."""
    p = _col(path)
    expr = None
    for ds in layout.datasets:
        cond = p.startswith(layout.dataset_uri(ds))
        expr = F.when(cond, F.lit(ds)) if expr is None else expr.when(cond, F.lit(ds))
    return expr


def key_of(path: Column | str, layout: Layout) -> Column:
    """Object key: the path without the bucket root."""
    p = _col(path)
    root = layout.root
    return F.when(p.startswith(root), F.substring(p, len(root) + 1, 1 << 30)).otherwise(p)


def utc_wallclock(ts: Column | str) -> Column:
    """A timestamp as UTC wall-clock ``timestamp_ntz``, whatever the session zone.

    Counted from the epoch, not from local time: an hour that a zone repeats in
    autumn has two instants for each local time.
    """
    seconds = (F.unix_micros(_col(ts).cast("timestamp")).cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    return F.expr("timestamp_ntz'1970-01-01 00:00:00'") + F.make_dt_interval(secs=seconds)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.to_date(utc_wallclock(ts))


def parse_utc(text: Column | str) -> Column:
    """An ISO time without zone (``YYYY-MM-DDTHH:MM:SS[.ffffff]``) read as UTC."""
    return F.concat(_col(text), F.lit("Z")).try_cast("timestamp")


def iso_utc(ts: Column | str) -> Column:
    """``YYYY-MM-DDTHH:MM:SS.ffffff`` in UTC, the fraction omitted when zero."""
    wall = utc_wallclock(ts)
    whole = F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.date_format(wall, "SSSSSS")
    return F.when(frac == "000000", whole).otherwise(F.concat(whole, F.lit("."), frac))


def resolve_url(base_url: Column | str, name: Column | str) -> Column:
    """Directory of a URL (query and last segment removed) followed by a bare name."""
    base = F.regexp_replace(F.regexp_replace(_col(base_url), r"[?#].*$", ""), r"[^/]*$", "")
    return F.concat(base, _col(name))
