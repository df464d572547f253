"""Jobs without reference SQL, checked against plain-Python brute force on the same tables."""

import datetime as dt
import json
import re

import pyarrow.parquet as pq

from periodica import runs


def _py_tokens(line):
    return re.split(r"[ \t\n\x0b\f\r]+", line.strip(" "))


def _py_obs(lines):
    out = []
    for line in lines:
        if not line or not re.match(r"[A-Za-z0-9]", line):
            continue
        t = _py_tokens(line)
        if t[0] == "series_id":
            continue
        get = lambda i: t[i] if i < len(t) else None
        y, v = get(1), get(3)
        year = None
        if y is not None and re.fullmatch(r"[+-]?[0-9]+(\.[0-9]*)?", y):
            n = int(re.match(r"[+-]?[0-9]+", y).group(0))
            year = n if -2**31 <= n < 2**31 else None
        value = None
        if v is not None and re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", v):
            value = float(v)
        out.append((t[0], get(2), year, value))
    return out


def _py_best_year(obs):
    sums = {}
    for sid, _, year, value in obs:
        key = (sid, year)
        cur = sums.get(key, None)
        if value is not None:
            sums[key] = (cur or 0.0) + value
        else:
            sums.setdefault(key, None)
    best = {}
    for (sid, year), s in sums.items():
        rank = (s is not None, s if s is not None else 0.0, year is not None, year if year is not None else 0)
        if sid not in best or rank > best[sid][0]:
            best[sid] = (rank, year, s)
    return {sid: (y, None if s is None else round(s, 6)) for sid, (_, y, s) in best.items()}


def _fetched(sf_dir):
    return pq.read_table(f"{sf_dir}/fetched_files.parquet").to_pylist()


def test_decode_utf8_matches_python(spark, sf001):
    got = {r.fetch_id: r.text for r in runs.decode_utf8(spark, sf001).collect()}
    for row in _fetched(sf001):
        c = row["content"]
        assert got[row["fetch_id"]] == (None if c is None else bytes(c).decode("utf-8", "replace"))


def test_validate_json_matches_python(spark, sf001):
    got = {r.source_path: r for r in runs.validate_json(spark, sf001).collect()}
    for row in pq.read_table(f"{sf001}/population_docs.parquet").to_pylist():
        try:
            expected = json.loads(row["body"])
            valid = True
        except ValueError:
            valid = False
        assert got[row["source_path"]].is_valid == valid
        if valid:
            assert json.loads(got[row["source_path"]].json) == expected


def test_daily_run_matches_parsing_the_landed_payload(spark, sf001):
    day = runs.RUN_DAY
    ok = [r for r in _fetched(sf001) if r["http_status"] == 200
          and r["url"] == "https://stats.example.org/pub/time.series/pr/pr.data.1.AllData"
          and r["fetched_at"].astimezone(dt.timezone.utc).date() == day]
    payload = max(ok, key=lambda r: (r["fetched_at"], r["fetch_id"]))["content"]
    text = bytes(payload).decode("utf-8", "replace")
    lines = text.split("\n")
    if lines and lines[-1] == "":
        lines = lines[:-1]
    expected = _py_best_year(_py_obs(lines))
    got = {r.series_id: (r.best_year, None if r.summed_value_for_best_year is None
                         else round(r.summed_value_for_best_year, 6))
           for r in runs.daily_run(spark, sf001).collect()}
    assert got == expected


def test_series_ingest_receipt_lists_listed_successful_files(spark, sf001):
    receipt = runs.ingest_series_snapshot(spark, sf001).collect()[0]
    day = runs.RUN_DAY
    pages = [p for p in pq.read_table(f"{sf001}/listing_pages.parquet").to_pylist()
             if p["http_status"] == 200 and p["fetched_at"].astimezone(dt.timezone.utc).date() == day]
    listed = {m for p in pages for m in re.findall(r"pr\.[A-Za-z0-9_.]+", p["html"])}
    base = "https://stats.example.org/pub/time.series/pr/"
    fetched = {r["url"][len(base):] for r in _fetched(sf001)
               if r["http_status"] == 200 and r["url"].startswith(base)
               and r["fetched_at"].astimezone(dt.timezone.utc).date() == day}
    expected = sorted(f"landing/labour/pr/ingest_dt={day:%Y/%m/%d}/{n}" for n in listed & fetched)
    assert receipt.status == "ok" and receipt.uploaded_keys == expected


def test_population_ingest_lands_one_line_json(spark, sf001):
    rows = runs.land_json(spark, sf001).collect()
    assert rows and all("\n" not in r.body for r in rows)
    for r in rows:
        json.loads(r.body)


def test_land_json_rejects_invalid_bodies(spark):
    import pytest
    from periodica.operators import landing as L
    # A made-up fetch whose body is cut off mid-document.
    fetched = spark.createDataFrame(
        [(1, "https://api.example.org/population/records", dt.datetime(2026, 3, 12, 6, tzinfo=dt.timezone.utc),
          200, b'{"data":[{"Year"')],
        "fetch_id bigint, url string, fetched_at timestamp, http_status int, content binary")
    with pytest.raises(Exception):
        L.population_payloads(fetched).collect()
