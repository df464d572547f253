"""Reference SQL for the jobs in :mod:`periodica.runs`, written for DuckDB.

Each constant states, over the raw landing-zone tables registered as views
under their own names, what one job returns.  The tests run these in DuckDB
and compare with the Spark result; they are a second, independent statement
of the parsing and reporting rules, not a code path of the library.
"""

# Snapshot date pattern: ingest_dt= and four digits, optional /MM, optional /DD.
_DT = r"ingest_dt=([0-9]{4})(?:/([0-9]{2}))?(?:/([0-9]{2}))?"
_ROOT = "s3://landing-example-test/"
_SERIES_URI = _ROOT + "landing/labour/pr/"
_POP_URI = _ROOT + "landing/population/"
_WS = r"[ \t\n\x0B\f\r]+"
_DEC = r"^[+-]?[0-9]+(\.[0-9]*)?$"
_NUM = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _date_of(col: str) -> str:
    return (f"CASE WHEN regexp_matches({col}, '{_DT}') THEN make_date("
            f"CAST(regexp_extract({col}, '{_DT}', 1) AS INTEGER), "
            f"COALESCE(CAST(NULLIF(regexp_extract({col}, '{_DT}', 2), '') AS INTEGER), 1), "
            f"COALESCE(CAST(NULLIF(regexp_extract({col}, '{_DT}', 3), '') AS INTEGER), 1)) END")


def _year_of(tok: str) -> str:
    return (f"CASE WHEN regexp_matches({tok}, '{_DEC}') "
            f"THEN TRY_CAST(regexp_extract({tok}, '^([+-]?[0-9]+)', 1) AS INTEGER) END")


def _value_of(tok: str) -> str:
    return f"CASE WHEN regexp_matches({tok}, '{_NUM}') THEN TRY_CAST({tok} AS DOUBLE) END"


def _toks(col: str) -> str:
    return f"string_split_regex(trim({col}), '{_WS}')"


# Typed observations of the newest series snapshot's data file.
NEWEST_SERIES_OBSERVATIONS = f"""
WITH dated AS (
  SELECT {_date_of('object_path')} AS d FROM landing_objects
  WHERE starts_with(object_path, '{_SERIES_URI}')
), newest AS (SELECT max(d) AS d FROM dated),
lines AS (
  SELECT l.value FROM landed_lines l, newest n
  WHERE l.source_path = '{_SERIES_URI}ingest_dt=' || strftime(n.d, '%Y/%m/%d') || '/pr.data.1.AllData'
), toks AS (
  SELECT {_toks('value')} AS t FROM lines WHERE regexp_matches(value, '^[A-Za-z0-9]')
)
SELECT t[1] AS series_id, t[3] AS period, {_year_of('t[2]')} AS year, {_value_of('t[4]')} AS value
FROM toks WHERE t[1] <> 'series_id'
"""

# Raw lines of the newest series snapshot's data file.
NEWEST_SERIES_LINES = f"""
WITH dated AS (
  SELECT {_date_of('object_path')} AS d FROM landing_objects
  WHERE starts_with(object_path, '{_SERIES_URI}')
), newest AS (SELECT max(d) AS d FROM dated)
SELECT l.source_path, l.value FROM landed_lines l, newest n
WHERE l.source_path = '{_SERIES_URI}ingest_dt=' || strftime(n.d, '%Y/%m/%d') || '/pr.data.1.AllData'
"""

def _series_history(full_dates_only: bool = False) -> str:
    only_full = (" AND regexp_matches(source_path, 'ingest_dt=[0-9]{4}/[0-9]{2}/[0-9]{2}/')"
                 if full_dates_only else "")
    return f"""
WITH lines AS (
  SELECT {_date_of('source_path')} AS ingest_date, value FROM landed_lines
  WHERE starts_with(source_path, '{_SERIES_URI}') AND ends_with(source_path, '/pr.data.1.AllData'){only_full}
), toks AS (
  SELECT ingest_date, {_toks('value')} AS t FROM lines
  WHERE ingest_date IS NOT NULL AND regexp_matches(value, '^[A-Za-z0-9]')
)
SELECT ingest_date, t[1] AS series_id, t[3] AS period, {_year_of('t[2]')} AS year,
       {_value_of('t[4]')} AS value
FROM toks WHERE t[1] <> 'series_id'
"""


# Typed observations of every dated series data file, tagged with the date.
SERIES_HISTORY = _series_history()
# The same, over paths with a full ingest_dt=YYYY/MM/DD date only.
SERIES_HISTORY_FULL_DATES = _series_history(full_dates_only=True)

SCAN_TEXT = f"SELECT value FROM ({NEWEST_SERIES_LINES})"

PARSE_TIME_SERIES = f"SELECT series_id, period, year, value FROM ({NEWEST_SERIES_OBSERVATIONS})"

FILTER_DATA_LINES = "SELECT source_path, value FROM landed_lines WHERE regexp_matches(value, '^[A-Za-z0-9]')"

TOKENIZE_LINE = f"""
SELECT source_path, value, t[1] AS tok0, t[2] AS tok1, t[3] AS tok2, t[4] AS tok3,
       CAST(len(t) AS INTEGER) AS n_tokens
FROM (SELECT source_path, value, {_toks('value')} AS t FROM landed_lines)
"""

LENIENT_CAST = f"""
SELECT source_path, value AS line, t[2] AS year_token, t[4] AS value_token,
       {_year_of('t[2]')} AS year, {_value_of('t[4]')} AS value
FROM (SELECT source_path, value, {_toks('value')} AS t FROM landed_lines)
"""

YEARLY_SUM = f"""
SELECT series_id, year, sum(value) AS year_sum
FROM ({NEWEST_SERIES_OBSERVATIONS}) GROUP BY series_id, year
"""

BEST_YEAR_PER_SERIES = f"""
SELECT series_id, best_year, summed_value_for_best_year FROM (
  SELECT series_id, year AS best_year, year_sum AS summed_value_for_best_year,
         row_number() OVER (PARTITION BY series_id
                            ORDER BY year_sum DESC NULLS LAST, year DESC NULLS LAST) AS rn
  FROM ({YEARLY_SUM})
) WHERE rn = 1
"""

SERIES_SUMMARY = f"""
SELECT series_id, min(year) AS min_year, max(year) AS max_year, count(year) AS n_obs,
       avg(value) AS mean_value
FROM ({NEWEST_SERIES_OBSERVATIONS}) GROUP BY series_id
"""

TOP_SERIES = f"""
SELECT CAST(row_number() OVER (ORDER BY n_obs DESC, series_id) AS INTEGER) AS rank,
       series_id, n_obs, min_year, max_year, mean_value
FROM ({SERIES_SUMMARY}) ORDER BY n_obs DESC, series_id LIMIT 10
"""

NOTEBOOK_TOP_SERIES = f"""
SELECT rank, series_id, min_year, max_year, n_obs, mean_value FROM ({TOP_SERIES})
"""

PREVIEW = f"""
SELECT series_id, period, year, value FROM ({NEWEST_SERIES_OBSERVATIONS})
ORDER BY series_id NULLS FIRST, year NULLS FIRST, period NULLS FIRST, value NULLS FIRST LIMIT 5
"""

DUPLICATE_OBSERVATIONS = f"""
SELECT series_id, year, period, count(*) AS n_rows, count(DISTINCT value) AS n_distinct_values,
       min(value) AS min_value, max(value) AS max_value
FROM ({NEWEST_SERIES_OBSERVATIONS}) GROUP BY series_id, year, period HAVING count(*) >= 2
"""

PERIOD_PROFILE = f"""
SELECT series_id, period, count(*) AS n_rows, count(DISTINCT year) AS n_years,
       min(year) AS min_year, max(year) AS max_year
FROM ({NEWEST_SERIES_OBSERVATIONS}) GROUP BY series_id, period
"""

def _line_quarantine(lines_sql: str) -> str:
    return f"""
SELECT source_path, line, reason FROM (
  SELECT source_path, value AS line, CASE
    WHEN NOT regexp_matches(value, '^[A-Za-z0-9]') THEN 'dropped'
    WHEN t[1] = 'series_id' THEN 'header'
    WHEN len(t) < 4 THEN 'short'
    WHEN ({_year_of('t[2]')}) IS NULL THEN 'bad_year'
    WHEN ({_value_of('t[4]')}) IS NULL THEN 'bad_value' END AS reason
  FROM (SELECT source_path, value, {_toks('value')} AS t FROM ({lines_sql}))
) WHERE reason IS NOT NULL
"""


# Rejected lines of the newest series snapshot's data file, with the first reason.
LINE_QUARANTINE = _line_quarantine(NEWEST_SERIES_LINES)
# Rejected lines of every landed file.
LINE_QUARANTINE_ALL = _line_quarantine("SELECT source_path, value FROM landed_lines")

SERIES_HISTORY_ROWS = f"SELECT ingest_date, series_id, period, year, value FROM ({SERIES_HISTORY})"

_KEY_VALUES = f"""
SELECT ingest_date, series_id, year, period, round(sum(value), 3) AS v
FROM ({SERIES_HISTORY}) WHERE year IS NOT NULL AND period IS NOT NULL
GROUP BY ingest_date, series_id, year, period
"""

OBSERVATION_REVISIONS = f"""
WITH kv AS ({_KEY_VALUES}),
dates AS (SELECT DISTINCT ingest_date FROM kv),
pairs AS (SELECT ingest_date AS d, lag(ingest_date) OVER (ORDER BY ingest_date) AS p FROM dates)
SELECT c.series_id, c.year, c.period, pr.p AS prev_date, c.ingest_date, b.v AS prev_value,
       c.v AS value, c.v - b.v AS delta
FROM kv c JOIN pairs pr ON c.ingest_date = pr.d
JOIN kv b ON b.ingest_date = pr.p AND b.series_id = c.series_id AND b.year = c.year AND b.period = c.period
WHERE c.v IS DISTINCT FROM b.v
"""

SNAPSHOT_DIFF = f"""
WITH h AS (SELECT * FROM ({SERIES_HISTORY}) WHERE year IS NOT NULL AND period IS NOT NULL),
dates AS (SELECT DISTINCT ingest_date FROM h ORDER BY ingest_date DESC LIMIT 2),
ab AS (SELECT min(ingest_date) AS a, max(ingest_date) AS b FROM dates),
k AS (
  SELECT series_id, year, period, bool_or(ingest_date = ab.a) AS in_a, bool_or(ingest_date = ab.b) AS in_b
  FROM h, ab WHERE ingest_date IN (ab.a, ab.b) GROUP BY series_id, year, period
)
SELECT series_id, year, period, CASE WHEN in_b THEN 'added' ELSE 'removed' END AS change
FROM k WHERE in_a <> in_b
"""

def _best_by_snapshot(history: str) -> str:
    return f"""
SELECT ingest_date, series_id, year AS best_year, year_sum AS s FROM (
  SELECT ingest_date, series_id, year, year_sum,
         row_number() OVER (PARTITION BY ingest_date, series_id
                            ORDER BY year_sum DESC NULLS LAST, year DESC NULLS LAST) AS rn
  FROM (SELECT ingest_date, series_id, year, sum(value) AS year_sum FROM ({history})
        GROUP BY ingest_date, series_id, year)
) WHERE rn = 1
"""


_BEST_BY_SNAPSHOT = _best_by_snapshot(SERIES_HISTORY)

BEST_YEAR_CHANGES = f"""
WITH b AS ({_BEST_BY_SNAPSHOT}),
newest AS (SELECT max(ingest_date) AS d FROM b)
SELECT x.series_id, x.best_year AS best_year_a, y.best_year AS best_year_b, x.s AS sum_a, y.s AS sum_b
FROM b x JOIN b y ON x.series_id = y.series_id, newest n
WHERE x.ingest_date = DATE '2026-03-04' AND y.ingest_date = n.d
  AND x.best_year IS DISTINCT FROM y.best_year
"""

SERIES_FIRST_SEEN = f"""
WITH h AS (SELECT * FROM ({SERIES_HISTORY_FULL_DATES})),
first AS (
  SELECT series_id, year, period, min(ingest_date) AS first_seen FROM h
  WHERE year IS NOT NULL AND period IS NOT NULL GROUP BY series_id, year, period
)
SELECT series_id, year, period, first_seen FROM first
WHERE first_seen > (SELECT min(ingest_date) FROM h)
"""

BACKFILL_BEST_YEAR = f"""
WITH run_dates AS (
  SELECT DISTINCT {_date_of('object_path')} AS d FROM landing_objects
  WHERE starts_with(object_path, '{_SERIES_URI}')
)
SELECT ingest_date AS run_date, series_id, best_year, s AS summed_value_for_best_year
FROM ({_best_by_snapshot(SERIES_HISTORY_FULL_DATES)}) WHERE ingest_date IN (SELECT d FROM run_dates)
"""

PARSE_INGEST_DATE = f"""
SELECT object_path, d AS ingest_date,
       CASE WHEN d IS NOT NULL THEN regexp_extract(object_path, '^(.*?)ingest_dt=[0-9]{{4}}', 1)
            || 'ingest_dt=' || strftime(d, '%Y/%m/%d') || '/' END AS snapshot_prefix
FROM (SELECT object_path, {_date_of('object_path')} AS d FROM landing_objects)
"""

LATEST_SNAPSHOT = f"""
WITH o AS (
  SELECT CASE WHEN starts_with(object_path, '{_SERIES_URI}') THEN 'labour/pr'
              WHEN starts_with(object_path, '{_POP_URI}') THEN 'population' END AS dataset,
         {_date_of('object_path')} AS d
  FROM landing_objects
), m AS (SELECT dataset, max(d) AS d FROM o WHERE dataset IS NOT NULL GROUP BY dataset)
SELECT m.dataset, m.d AS ingest_date,
       '{_ROOT}landing/' || m.dataset || '/ingest_dt=' || strftime(m.d, '%Y/%m/%d') || '/' AS snapshot_prefix,
       (SELECT count(*) FROM o WHERE o.dataset = m.dataset AND o.d = m.d) AS n_objects
FROM m
"""

LATEST_SNAPSHOT_WITH_FILE = f"""
WITH c AS (
  SELECT CASE WHEN starts_with(object_path, '{_SERIES_URI}') THEN 'labour/pr'
              WHEN starts_with(object_path, '{_POP_URI}') THEN 'population' END AS dataset,
         object_path, size_bytes, {_date_of('object_path')} AS ingest_date,
         regexp_extract(object_path, '([^/]*)$', 1) AS file
  FROM landing_objects WHERE size_bytes > 0
)
SELECT dataset, ingest_date, object_path, size_bytes FROM (
  SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY ingest_date DESC, object_path) AS rn
  FROM c WHERE ingest_date IS NOT NULL AND (
    (dataset = 'labour/pr' AND file = 'pr.data.1.AllData') OR (dataset = 'population' AND file = 'population.json'))
) WHERE rn = 1
"""

LANDING_CATALOG = f"""
SELECT substr(object_path, {len(_ROOT) + 1}) AS key, object_path, size_bytes FROM landing_objects
WHERE starts_with(object_path, '{_ROOT}landing/labour/pr/ingest_dt=')
"""

LATE_LANDED_OBJECTS = f"""
SELECT object_path, ingest_date, landed_date, CAST(landed_date - ingest_date AS INTEGER) AS days_late
FROM (SELECT object_path, {_date_of('object_path')} AS ingest_date,
             CAST(timezone('UTC', last_modified) AS DATE) AS landed_date FROM landing_objects)
WHERE landed_date > ingest_date
"""

_DATASET_OF = "NULLIF(regexp_extract(object_path, '/landing/(.+?)/ingest_dt=', 1), '')"

LANDING_VOLUME_BY_DAY = f"""
SELECT dataset, ingest_date, count(*) AS n_objects, sum(size_bytes) AS total_bytes,
       count(*) FILTER (WHERE size_bytes = 0) AS n_empty, max(last_modified) AS max_last_modified
FROM (SELECT {_DATASET_OF} AS dataset, {_date_of('object_path')} AS ingest_date, size_bytes, last_modified
      FROM landing_objects)
WHERE dataset IS NOT NULL AND ingest_date IS NOT NULL GROUP BY dataset, ingest_date
"""

INGEST_RECEIPT = f"""
SELECT dataset, ingest_date, 'ok' AS status, count(*) AS n_keys, list_sort(list(DISTINCT key)) AS keys
FROM (SELECT {_DATASET_OF} AS dataset, {_date_of('object_path')} AS ingest_date,
             substr(object_path, {len(_ROOT) + 1}) AS key FROM landing_objects)
WHERE dataset IS NOT NULL AND ingest_date IS NOT NULL GROUP BY dataset, ingest_date
"""

_PATTERN = r"pr\.[A-Za-z0-9_.]+"

EXTRACT_LISTED_FILES = f"""
SELECT page_url, fetched_at, CAST(position AS INTEGER) AS position, name FROM (
  SELECT page_url, fetched_at, unnest(m) AS name, unnest(range(1, len(m) + 1)) AS position
  FROM (SELECT page_url, fetched_at, regexp_extract_all(html, '{_PATTERN}') AS m FROM listing_pages)
)
"""

_LISTED = f"""
SELECT DISTINCT CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_date, page_url,
       unnest(regexp_extract_all(html, '{_PATTERN}')) AS name
FROM listing_pages WHERE http_status = 200
"""

DISTINCT_LISTED_FILES = f"""
SELECT fetch_date, name, CAST(row_number() OVER (PARTITION BY fetch_date ORDER BY name) AS INTEGER) AS rank
FROM (SELECT DISTINCT fetch_date, name FROM ({_LISTED}))
"""

RESOLVE_FILE_URL = f"""
SELECT fetch_date, name,
       regexp_replace(regexp_replace(min(page_url), '[?#].*$', ''), '[^/]*$', '') || name AS url
FROM ({_LISTED}) GROUP BY fetch_date, name
"""

FETCH_OUTCOMES = f"""
WITH listed AS (SELECT * FROM ({RESOLVE_FILE_URL}) WHERE fetch_date = DATE '2026-03-12'),
f AS (
  SELECT url, count(*) AS n_fetches, arg_max(http_status, (fetched_at, fetch_id)) AS last_status,
         bool_or(http_status = 200) AS any_ok
  FROM fetched_files WHERE CAST(timezone('UTC', fetched_at) AS DATE) = DATE '2026-03-12' GROUP BY url
)
SELECT l.name, l.url, COALESCE(f.n_fetches, 0) AS n_fetches, f.last_status,
       CASE WHEN COALESCE(f.any_ok, false) THEN 'ok' WHEN COALESCE(f.n_fetches, 0) = 0 THEN 'not_fetched'
            WHEN f.last_status IS NULL THEN 'timeout' ELSE 'failed' END AS outcome
FROM listed l LEFT JOIN f ON l.url = f.url
"""

LISTING_CHANGES = f"""
WITH n AS (SELECT DISTINCT fetch_date, name FROM ({_LISTED})),
d AS (SELECT fetch_date, lag(fetch_date) OVER (ORDER BY fetch_date) AS p FROM (SELECT DISTINCT fetch_date FROM n))
SELECT d.fetch_date, c.name, 'added' AS change FROM d JOIN n c ON c.fetch_date = d.fetch_date
WHERE d.p IS NOT NULL AND NOT EXISTS (SELECT 1 FROM n b WHERE b.fetch_date = d.p AND b.name = c.name)
UNION ALL
SELECT d.fetch_date, b.name, 'removed' AS change FROM d JOIN n b ON b.fetch_date = d.p
WHERE NOT EXISTS (SELECT 1 FROM n c WHERE c.fetch_date = d.fetch_date AND c.name = b.name)
"""

SNAPSHOT_COMPLETENESS = f"""
WITH listed AS (SELECT DISTINCT fetch_date AS ingest_date, name FROM ({_LISTED})),
landed AS (
  SELECT DISTINCT {_date_of('object_path')} AS ingest_date, regexp_extract(object_path, '([^/]*)$', 1) AS name
  FROM landing_objects
  WHERE size_bytes > 0 AND regexp_matches(object_path,
        '^s3://landing-example-test/landing/labour/pr/ingest_dt=[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}/[^/]+$')
), j AS (
  SELECT COALESCE(l.ingest_date, d.ingest_date) AS ingest_date, COALESCE(l.name, d.name) AS name,
         l.name IS NOT NULL AS is_l, d.name IS NOT NULL AS is_d
  FROM listed l FULL JOIN landed d ON l.ingest_date = d.ingest_date AND l.name = d.name
)
SELECT ingest_date, count(*) FILTER (WHERE is_l) AS n_listed, count(*) FILTER (WHERE is_d) AS n_landed,
       count(*) FILTER (WHERE is_l AND NOT is_d) AS n_missing, count(*) FILTER (WHERE is_d AND NOT is_l) AS n_unlisted,
       COALESCE(list_sort(list(name) FILTER (WHERE is_l AND NOT is_d)), []) AS missing
FROM j GROUP BY ingest_date
"""

_CLASSIFIED = """
SELECT fetch_id, fetched_at, http_status, content,
       CASE WHEN starts_with(url, 'https://stats.example.org/pub/time.series/pr/') THEN 'labour/pr'
            WHEN starts_with(url, 'https://api.example.org/population/') THEN 'population' END AS dataset,
       CAST(timezone('UTC', fetched_at) AS DATE) AS ingest_date,
       CASE WHEN starts_with(url, 'https://api.example.org/population/') THEN 'population.json'
            ELSE regexp_extract(regexp_replace(url, '[?#].*$', ''), '([^/]*)$', 1) END AS file_name
FROM fetched_files
"""

FORMAT_PARTITION_PATH = f"""
SELECT fetch_id, ingest_date,
       CASE WHEN dataset IS NOT NULL THEN 'landing/' || dataset || '/ingest_dt=' || strftime(ingest_date, '%Y/%m/%d') || '/' END AS ingest_prefix,
       CASE WHEN dataset IS NOT NULL THEN 'landing/' || dataset || '/ingest_dt=' || strftime(ingest_date, '%Y/%m/%d') || '/' || file_name END AS object_key,
       'analytics/reports/run_date=' || strftime(ingest_date, '%Y-%m-%d') || '/' AS report_prefix,
       CASE WHEN microsecond(timezone('UTC', fetched_at)) % 1000000 = 0
            THEN strftime(timezone('UTC', fetched_at), '%Y-%m-%dT%H:%M:%S')
            ELSE strftime(timezone('UTC', fetched_at), '%Y-%m-%dT%H:%M:%S.%f') END AS fetched_iso
FROM ({_CLASSIFIED})
"""

_LANDED = f"""
SELECT dataset, ingest_date, file_name,
       'landing/' || dataset || '/ingest_dt=' || strftime(ingest_date, '%Y/%m/%d') || '/' || file_name AS key,
       content
FROM (
  SELECT *, row_number() OVER (PARTITION BY dataset, ingest_date, file_name
                               ORDER BY fetched_at DESC, fetch_id DESC) AS rn
  FROM ({_CLASSIFIED}) WHERE http_status = 200 AND dataset IS NOT NULL
) WHERE rn = 1
"""

LAND_FILES = f"SELECT dataset, ingest_date, file_name, key, content FROM ({_LANDED})"

MANIFEST_RECORDS = f"""
SELECT '{_ROOT}' || key AS source_path, 'SUCCESS' AS status,
       CASE WHEN dataset = 'population' THEN 'population_sync' ELSE 'series_sync' END AS notes,
       'dev' AS env, TIMESTAMPTZ '2026-03-12 07:00:00+00' AS updated_at
FROM ({_LANDED})
"""

_PUTS = """
SELECT source_path, status, notes, env, CAST(updated_at || 'Z' AS TIMESTAMPTZ) AS updated_at FROM manifest_log
"""

MANIFEST_UPSERT = f"""
SELECT source_path, w.status, w.notes, w.env, w.updated_at FROM (
  SELECT source_path, max({{'updated_at': updated_at, 'status': status, 'notes': notes, 'env': env}}) AS w
  FROM ({_PUTS}) GROUP BY source_path
)
"""

MANIFEST_HISTORY_BY_PATH = f"""
SELECT source_path, count(*) AS n_puts,
       count(DISTINCT (source_path, status, notes, env, updated_at)) AS n_distinct_puts,
       min(CAST(updated_at || 'Z' AS TIMESTAMPTZ)) AS first_put, max(CAST(updated_at || 'Z' AS TIMESTAMPTZ)) AS last_put,
       bool_or(status = 'FAILED') AS any_failed
FROM manifest_log GROUP BY source_path
"""

MANIFEST_ORPHANS = """
WITH o AS (SELECT DISTINCT object_path AS path FROM landing_objects WHERE NOT ends_with(object_path, '/')),
m AS (SELECT DISTINCT source_path AS path FROM manifest_log)
SELECT path, 'no_manifest' AS side FROM o WHERE path NOT IN (SELECT path FROM m)
UNION ALL
SELECT path, 'no_object' AS side FROM m WHERE path NOT IN (SELECT path FROM o)
"""

MANIFEST_STATE_BY_DAY = f"""
WITH p AS (SELECT *, CAST(timezone('UTC', updated_at) AS DATE) AS put_date FROM ({_PUTS})),
days AS (SELECT unnest(generate_series(min(put_date), max(put_date), INTERVAL 1 DAY))::DATE AS as_of_date FROM p),
s AS (
  SELECT d.as_of_date, p.source_path,
         max({{'updated_at': p.updated_at, 'status': p.status, 'notes': p.notes, 'env': p.env}}) AS w
  FROM days d JOIN p ON p.put_date <= d.as_of_date GROUP BY d.as_of_date, p.source_path
)
SELECT as_of_date, source_path, w.status, w.notes, w.env, w.updated_at FROM s
"""

YEARLY_SUM_BY_SNAPSHOT = f"""
SELECT ingest_date, series_id, year, sum(value) AS year_sum, count(*) AS n_rows
FROM ({SERIES_HISTORY}) GROUP BY ingest_date, series_id, year
"""


def _trunc(text: str, type_name: str) -> str:
    """A JSON leaf read as a decimal number truncated toward zero, else null."""
    return (f"CASE WHEN regexp_matches({text}, '{_DEC}') "
            f"THEN TRY_CAST(regexp_extract({text}, '^([+-]?[0-9]+)', 1) AS {type_name}) "
            f"WHEN regexp_matches({text}, '{_NUM}') "
            f"THEN TRY_CAST(trunc(TRY_CAST({text} AS DECIMAL(38,18))) AS {type_name}) END")


def _population_rows(docs_sql: str, kinds: tuple[str, ...] = ("env", "flat")) -> str:
    """Rows (source_path, kind, year, population) of the valid JSON lines of documents."""
    return f"""
WITH lines AS (
  SELECT source_path, unnest(string_split(body, chr(10))) AS line FROM ({docs_sql})
), recs AS (
  SELECT source_path, line,
         CASE WHEN json_valid(line) THEN json_type(json_extract(line, '$.data')) END AS dt
  FROM lines WHERE NOT regexp_matches(line, '^[ \\t\\n\\x0B\\f\\r]*$') AND json_valid(line)
), items AS (
  SELECT source_path, 'env' AS kind, unnest(from_json(json_extract(line, '$.data'), '["JSON"]')) AS e
  FROM recs WHERE dt = 'ARRAY'
  UNION ALL
  SELECT source_path, 'flat' AS kind, CAST(line AS JSON) AS e FROM recs WHERE dt IS NULL OR dt = 'NULL'
)
SELECT source_path, kind,
       {_trunc("json_extract_string(e, '$.Year')", 'INTEGER')} AS year,
       {_trunc("json_extract_string(e, '$.Population')", 'BIGINT')} AS population
FROM items WHERE kind IN ({", ".join(f"'{k}'" for k in kinds)})
"""


PARSE_POPULATION_ENVELOPE = (f"SELECT source_path, year, population FROM "
                             f"({_population_rows('SELECT * FROM population_docs', ('env',))})")
PARSE_POPULATION_FLAT = (f"SELECT source_path, year, population FROM "
                         f"({_population_rows('SELECT * FROM population_docs', ('flat',))})")

POPULATION_HISTORY = f"""
SELECT {_date_of('source_path')} AS ingest_date, year, population
FROM ({_population_rows("SELECT * FROM population_docs WHERE ends_with(source_path, '/population.json')")})
WHERE {_date_of('source_path')} IS NOT NULL
"""

_NEWEST_POPULATION_DOCS = f"""
WITH dated AS (
  SELECT {_date_of('object_path')} AS d FROM landing_objects WHERE starts_with(object_path, '{_POP_URI}')
), newest AS (SELECT max(d) AS d FROM dated)
SELECT p.source_path, p.body FROM population_docs p, newest n
WHERE p.source_path = '{_POP_URI}ingest_dt=' || strftime(n.d, '%Y/%m/%d') || '/population.json'
"""

PROCESSED_POPULATION = f"SELECT year, population FROM ({_population_rows(_NEWEST_POPULATION_DOCS)})"

REPORT_JOINED = f"""
SELECT o.series_id, o.period, o.year, o.value, p.population
FROM ({NEWEST_SERIES_OBSERVATIONS}) o LEFT JOIN ({PROCESSED_POPULATION}) p ON o.year = p.year
"""

POPULATION_COVERAGE = f"""
WITH o AS (SELECT year, count(*) AS n_obs FROM ({NEWEST_SERIES_OBSERVATIONS}) GROUP BY year),
p AS (SELECT year, count(*) AS n FROM ({PROCESSED_POPULATION}) WHERE year IS NOT NULL GROUP BY year)
SELECT o.year, o.n_obs, COALESCE(p.n, 0) AS n_population_rows, COALESCE(p.n, 0) > 0 AS has_population
FROM o LEFT JOIN p ON o.year = p.year
"""

POPULATION_REJECTS = f"""
WITH lines AS (
  SELECT source_path, unnest(string_split(body, chr(10))) AS line FROM population_docs
), nonblank AS (
  SELECT source_path, line FROM lines WHERE NOT regexp_matches(line, '^[ \\t\\n\\x0B\\f\\r]*$')
), problems AS (
  SELECT source_path, 'invalid_json' AS problem FROM nonblank WHERE NOT json_valid(line)
  UNION ALL
  SELECT source_path, 'empty_data' FROM nonblank
  WHERE CASE WHEN json_valid(line) AND json_type(json_extract(line, '$.data')) = 'ARRAY'
             THEN json_array_length(json_extract(line, '$.data')) = 0 ELSE false END
  UNION ALL
  SELECT source_path, CASE WHEN year IS NULL THEN 'null_year' ELSE 'null_population' END
  FROM ({_population_rows('SELECT * FROM population_docs')}) WHERE year IS NULL OR population IS NULL
)
SELECT source_path, problem, count(*) AS n FROM problems GROUP BY source_path, problem
"""

LATEST_VS_ALLDATA = f"""
WITH files AS (
  SELECT DISTINCT source_path, {_date_of('source_path')} AS d,
         regexp_extract(source_path, '([^/]*)$', 1) AS f
  FROM landed_lines
  WHERE starts_with(source_path, '{_SERIES_URI}') AND regexp_matches(source_path, 'ingest_dt=[0-9]{{4}}')
), both_days AS (
  SELECT d FROM files WHERE f IN ('pr.data.0.Latest', 'pr.data.1.AllData') GROUP BY d
  HAVING count(DISTINCT f) = 2
), picked AS (
  SELECT f.d AS ingest_date, f.f = 'pr.data.0.Latest' AS is_latest, l.value
  FROM landed_lines l JOIN files f ON l.source_path = f.source_path
  WHERE f.d IN (SELECT d FROM both_days) AND f.f IN ('pr.data.0.Latest', 'pr.data.1.AllData')
), toks AS (
  SELECT ingest_date, is_latest, {_toks('value')} AS t FROM picked WHERE regexp_matches(value, '^[A-Za-z0-9]')
), obs AS (
  SELECT ingest_date, is_latest, t[1] AS series_id, t[3] AS period, {_year_of('t[2]')} AS year,
         {_value_of('t[4]')} AS value
  FROM toks WHERE t[1] <> 'series_id'
), per AS (
  SELECT ingest_date, series_id, year, period,
         round(sum(CASE WHEN is_latest THEN value END), 3) AS latest_value,
         round(sum(CASE WHEN NOT is_latest THEN value END), 3) AS alldata_value,
         bool_or(is_latest) AS in_latest, bool_or(NOT is_latest) AS in_alldata
  FROM obs WHERE year IS NOT NULL AND period IS NOT NULL GROUP BY ingest_date, series_id, year, period
)
SELECT ingest_date, series_id, year, period, latest_value, alldata_value,
       CASE WHEN in_alldata THEN 'differs' ELSE 'missing' END AS status
FROM per WHERE in_latest AND (NOT in_alldata OR latest_value IS DISTINCT FROM alldata_value)
"""

_DAY = "DATE '2026-03-12'"
_DAY_PREFIX = "landing/labour/pr/ingest_dt=2026/03/12/"

# Keys and payloads the series ingest of 2026-03-12 lands: listed and fetched OK that day.
SERIES_FILES_LANDED_ON_DAY = f"""
WITH listed AS (
  SELECT DISTINCT unnest(regexp_extract_all(html, '{_PATTERN}')) AS name FROM listing_pages
  WHERE http_status = 200 AND CAST(timezone('UTC', fetched_at) AS DATE) = {_DAY}
), fetched AS (
  SELECT regexp_extract(url, '([^/]*)$', 1) AS name, content,
         row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) AS rn
  FROM fetched_files
  WHERE http_status = 200 AND starts_with(url, 'https://stats.example.org/pub/time.series/pr/')
    AND CAST(timezone('UTC', fetched_at) AS DATE) = {_DAY}
)
SELECT '{_DAY_PREFIX}' || f.name AS key, f.content FROM fetched f JOIN listed l ON f.name = l.name WHERE f.rn = 1
"""

INGEST_SERIES_RECEIPT = f"""
SELECT 'ok' AS status, 'dev' AS env, 'landing-example-test' AS landing_bucket,
       list_sort(list(DISTINCT key)) AS uploaded_keys
FROM ({SERIES_FILES_LANDED_ON_DAY})
"""

INGEST_POPULATION_RECEIPT = """
SELECT 'ok' AS status, 'dev' AS env, 'landing-example-test' AS landing_bucket,
       'landing/population/ingest_dt=2026/03/12/population.json' AS s3_key
"""

INGEST_SNAPSHOT_RECEIPTS = f"""
SELECT 'labour/pr' AS dataset, status, env, landing_bucket, uploaded_keys AS keys FROM ({INGEST_SERIES_RECEIPT})
UNION ALL
SELECT 'population', 'ok', 'dev', 'landing-example-test',
       ['landing/population/ingest_dt=2026/03/12/population.json']
"""

SERIES_GAPS = f"""
WITH q AS (
  SELECT DISTINCT series_id, period, year FROM ({NEWEST_SERIES_OBSERVATIONS})
  WHERE year IS NOT NULL AND period IN ('Q01', 'Q02', 'Q03', 'Q04')
), span AS (SELECT series_id, min(year) AS y0, max(year) AS y1 FROM q GROUP BY series_id),
missing AS (
  SELECT s.series_id, p.period, y.year
  FROM span s, LATERAL (SELECT unnest(range(s.y0, s.y1 + 1)) AS year) y,
       (SELECT unnest(['Q01', 'Q02', 'Q03', 'Q04']) AS period) p
  WHERE NOT EXISTS (SELECT 1 FROM q WHERE q.series_id = s.series_id AND q.year = y.year AND q.period = p.period)
), runs AS (SELECT *, year - row_number() OVER (PARTITION BY series_id, period ORDER BY year) AS run FROM missing)
SELECT series_id, period, CAST(min(year) AS INTEGER) AS first_year, CAST(max(year) AS INTEGER) AS last_year
FROM runs GROUP BY series_id, period, run
"""

MANIFEST_COVERAGE_BY_DAY = f"""
WITH p AS (SELECT *, CAST(timezone('UTC', updated_at) AS DATE) AS put_date FROM ({_PUTS})),
o AS (
  SELECT {_DATASET_OF} AS dataset, object_path, {_date_of('object_path')} AS ingest_date
  FROM landing_objects WHERE NOT ends_with(object_path, '/')
), seen AS (
  SELECT o.object_path, max({{'updated_at': p.updated_at, 'status': p.status}}) AS last
  FROM o JOIN p ON p.source_path = o.object_path AND p.put_date <= o.ingest_date GROUP BY o.object_path
)
SELECT dataset, ingest_date, count(*) AS n_objects,
       count(*) FILTER (WHERE COALESCE(s.last.status = 'SUCCESS', false)) AS n_covered,
       count(*) FILTER (WHERE NOT COALESCE(s.last.status = 'SUCCESS', false)) AS n_uncovered
FROM o LEFT JOIN seen s USING (object_path)
WHERE dataset IS NOT NULL AND ingest_date IS NOT NULL GROUP BY dataset, ingest_date
"""


def best_year_of_snapshot(day: str) -> str:
    """Best-year report of the series snapshot of one day."""
    return f"""
SELECT series_id, best_year, s AS summed_value_for_best_year FROM ({_BEST_BY_SNAPSHOT})
WHERE ingest_date = DATE '{day}'
"""


# Reports written for run dates 2026-03-11 (snapshot 2026-03-10) and 2026-03-12 (newest snapshot).
CSV_REPORTS_BY_RUN_DATE = f"""
SELECT DATE '2026-03-11' AS run_date, * FROM ({best_year_of_snapshot('2026-03-10')})
UNION ALL
SELECT DATE '2026-03-12' AS run_date, * FROM ({BEST_YEAR_PER_SERIES})
"""

FOOTNOTE_FLAGS = f"""
WITH o AS (
  SELECT t[1] AS series_id, t[5] AS footnote_code, {_year_of('t[2]')} AS year
  FROM (SELECT {_toks('value')} AS t FROM ({NEWEST_SERIES_LINES}) WHERE regexp_matches(value, '^[A-Za-z0-9]'))
  WHERE t[1] <> 'series_id' AND t[5] IN ('P', 'R')
)
SELECT series_id, footnote_code, count(*) AS n_obs,
       COALESCE(list_sort(list(DISTINCT year) FILTER (WHERE year IS NOT NULL)), []) AS years
FROM o GROUP BY series_id, footnote_code
"""

YEAR_OVER_YEAR_GROWTH = f"""
WITH v AS (
  SELECT series_id, period, year, avg(DISTINCT value) AS value FROM ({NEWEST_SERIES_OBSERVATIONS})
  WHERE year IS NOT NULL AND period IS NOT NULL AND value IS NOT NULL GROUP BY series_id, period, year
)
SELECT b.series_id, b.period, b.year, b.value, a.value AS prev_value, b.value / nullif(a.value, 0) AS ratio
FROM v b JOIN v a ON a.series_id = b.series_id AND a.period = b.period AND a.year = b.year - 1
"""

REVISION_SIZE_BY_AGE = f"""
WITH v AS (
  SELECT ingest_date AS d, series_id, year, period, avg(DISTINCT value) AS value FROM ({SERIES_HISTORY_FULL_DATES})
  WHERE year IS NOT NULL AND value IS NOT NULL AND period IN ('Q01', 'Q02', 'Q03', 'Q04')
  GROUP BY ALL
), days AS (SELECT d, lag(d) OVER (ORDER BY d) AS before FROM (SELECT DISTINCT ingest_date AS d FROM ({SERIES_HISTORY_FULL_DATES}))),
r AS (
  SELECT (year(b.d) - b.year) * 4 + quarter(b.d) - CAST(substr(b.period, 3) AS BIGINT) AS age_quarters, b.value - a.value AS change
  FROM v b JOIN days ON days.d = b.d JOIN v a ON a.d = days.before AND a.series_id = b.series_id AND a.year = b.year AND a.period = b.period
  WHERE abs(b.value - a.value) > 1e-9
)
SELECT age_quarters, count(*) AS n_revisions, count(*) FILTER (WHERE change > 0) AS n_up, avg(abs(change)) AS mean_size,
       quantile_cont(abs(change), 0.25) AS p25_size, quantile_cont(abs(change), 0.5) AS median_size,
       quantile_cont(abs(change), 0.75) AS p75_size, max(abs(change)) AS max_size
FROM r GROUP BY age_quarters
"""

PUBLISH_LABELLED_REPORT = f"""
WITH newest AS (SELECT max({_date_of('object_path')}) AS d FROM landing_objects WHERE starts_with(object_path, '{_SERIES_URI}')),
lines AS (
  SELECT trim(split_part(value, chr(9), 1), e' \\t\\n\\x0B\\f\\r') AS series_id,
         nullif(trim(substr(value, strpos(value, chr(9)) + 1), e' \\t\\n\\x0B\\f\\r'), '') AS title, strpos(value, chr(9)) AS tab
  FROM landed_other_lines, newest WHERE source_path = '{_SERIES_URI}ingest_dt=' || strftime(d, '%Y/%m/%d') || '/pr.catalog'
), titles AS (
  SELECT series_id, min(CASE WHEN tab > 0 THEN title END) AS series_title FROM lines
  WHERE series_id NOT IN ('', 'series_id') GROUP BY series_id
)
SELECT series_id, series_title, best_year, summed_value_for_best_year, b.series_id IS NOT NULL AS in_data
FROM ({BEST_YEAR_PER_SERIES}) b FULL JOIN titles t USING (series_id)
"""

SERIES_VERSIONS = f"""
WITH v AS (
  SELECT ingest_date AS d, series_id, year, period, round(sum(value), 3) AS value FROM ({SERIES_HISTORY_FULL_DATES}) GROUP BY ALL
), days AS (SELECT d, row_number() OVER (ORDER BY d) AS n FROM (SELECT DISTINCT d FROM v)),
runs AS (
  SELECT v.*, n, n - row_number() OVER (PARTITION BY series_id, year, period, value ORDER BY n) AS run FROM v JOIN days USING (d)
), spans AS (
  SELECT series_id, year, period, value, min(d) AS valid_from, max(n) + 1 AS after FROM runs GROUP BY series_id, year, period, value, run
)
SELECT series_id, year, period, value, valid_from, d AS valid_to FROM spans LEFT JOIN days ON n = after
"""

RECONCILE_SECTOR_FILES = f"""
WITH files AS (
  SELECT DISTINCT source_path, {_date_of('source_path')} AS ingest_date, regexp_extract(source_path, '[^/]+$') AS file_name
  FROM landed_other_lines
  WHERE regexp_full_match(source_path, '{_SERIES_URI}ingest_dt=[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}/pr[.]data[.][0-9]+[.][^/]+')
), sector AS (
  SELECT DISTINCT ingest_date, file_name, t[1] AS series_id, t[3] AS period, {_year_of('t[2]')} AS year, {_value_of('t[4]')} AS value
  FROM (SELECT source_path, {_toks('value')} AS t FROM landed_other_lines WHERE regexp_matches(value, '^[A-Za-z0-9]'))
  JOIN files USING (source_path) WHERE t[1] <> 'series_id'
), alldata AS (SELECT DISTINCT * FROM ({SERIES_HISTORY_FULL_DATES})),
checked AS (
  SELECT s.*, EXISTS (SELECT 1 FROM alldata a WHERE a.ingest_date = s.ingest_date AND a.series_id IS NOT DISTINCT FROM s.series_id
      AND a.year IS NOT DISTINCT FROM s.year AND a.period IS NOT DISTINCT FROM s.period) AS has_key,
    EXISTS (SELECT 1 FROM alldata a WHERE a.ingest_date = s.ingest_date AND a.series_id IS NOT DISTINCT FROM s.series_id
      AND a.year IS NOT DISTINCT FROM s.year AND a.period IS NOT DISTINCT FROM s.period
      AND a.value IS NOT DISTINCT FROM s.value) AS has_value
  FROM sector s
)
SELECT f.ingest_date, f.file_name, count(c.file_name) AS n_obs, count_if(has_value) AS n_confirmed,
       count_if(has_key AND NOT has_value) AS n_differs, count_if(NOT has_key) AS n_absent
FROM files f LEFT JOIN checked c USING (ingest_date, file_name) GROUP BY ALL
"""

_TRIM = r"e' \t\n\x0B\f\r'"

CATALOGUE_CHANGES = f"""
WITH lines AS (
  SELECT TRY_CAST(replace(regexp_extract(source_path, 'ingest_dt=([0-9/]+)/', 1), '/', '-') AS DATE) AS d,
         trim(split_part(value, chr(9), 1), {_TRIM}) AS series_id,
         CASE WHEN strpos(value, chr(9)) > 0 THEN nullif(trim(substr(value, strpos(value, chr(9)) + 1), {_TRIM}), '') END AS title
  FROM (FROM archived_catalogs UNION ALL FROM landed_other_lines)
  WHERE regexp_full_match(source_path, 's3://(archive|landing)-example-test/landing/labour/pr/ingest_dt=[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}/pr[.]catalog')
), titles AS (
  SELECT d, series_id, min(title) AS title FROM lines
  WHERE d IS NOT NULL AND title IS NOT NULL AND series_id NOT IN ('', 'series_id') GROUP BY ALL
), days AS (SELECT d, lag(d) OVER (ORDER BY d) AS p FROM (SELECT DISTINCT d FROM titles)),
now AS (SELECT days.*, series_id, title FROM titles JOIN days USING (d) WHERE p IS NOT NULL),
old AS (SELECT days.*, series_id, title FROM titles JOIN days ON titles.d = days.p)
SELECT series_id, p AS prev_date, d AS ingest_date,
       CASE WHEN old.title IS NULL THEN 'added' WHEN now.title IS NULL THEN 'removed' ELSE 'changed' END AS change,
       old.title AS prev_title, now.title AS series_title
FROM now FULL JOIN old USING (d, p, series_id) WHERE now.title IS DISTINCT FROM old.title
"""

_TITLES = f"SELECT series_id, series_title AS title FROM ({PUBLISH_LABELLED_REPORT}) WHERE series_title IS NOT NULL"
_KEY_MEANS = f"""
SELECT series_id, period, year, avg(DISTINCT value) AS value FROM ({NEWEST_SERIES_OBSERVATIONS})
WHERE year IS NOT NULL AND period IS NOT NULL AND value IS NOT NULL GROUP BY ALL
"""

INDUSTRY_REPORT = f"""
WITH named AS (
  SELECT series_id, nullif(trim(split_part(title, ',', 1), {_TRIM}), '') AS measure,
         nullif(trim(split_part(title, ',', 2), {_TRIM}), '') AS industry, nullif(trim(split_part(title, ',', 3), {_TRIM}), '') AS unit
  FROM ({_TITLES})
)
SELECT measure, unit, industry, year, grouping(industry) = 1 AS is_total, count(*) AS n_series, avg(value) AS mean_value
FROM ({_KEY_MEANS}) JOIN named USING (series_id)
WHERE period = 'Q05' AND measure IS NOT NULL AND industry IS NOT NULL AND unit IS NOT NULL
GROUP BY GROUPING SETS ((measure, unit, industry, year), (measure, unit, year))
"""

REBASE_INDEX_SERIES = f"""
WITH v AS ({_KEY_MEANS})
SELECT v.*, b.value AS base_value, CASE WHEN b.value <> 0 THEN 100 * (v.value / b.value) END AS rebased_value
FROM v LEFT JOIN v b ON b.series_id = v.series_id AND b.period = 'Q05' AND b.year = 2017
WHERE v.series_id IN (SELECT series_id FROM ({_TITLES}) WHERE regexp_matches(title, '(^|,)[ \\t\\n\\x0B\\f\\r]*index', 'i'))
"""

VALUE_OUTLIERS = f"""
WITH v AS ({_KEY_MEANS}),
n AS (
  SELECT a.series_id, a.period, a.year, a.value, list(b.value) AS near, median(b.value) AS mid
  FROM v a JOIN v b ON b.series_id = a.series_id AND b.period = a.period AND b.year <> a.year AND abs(b.year::BIGINT - a.year) <= 5
  GROUP BY ALL
), s AS (SELECT *, list_aggregate(list_transform(near, lambda x: abs(x - mid)), 'median') AS spread FROM n WHERE len(near) >= 4)
SELECT series_id, period, year, value, len(near) AS n_neighbours, mid AS local_median, spread AS local_spread
FROM s WHERE round(abs(value - mid), 6) > round(5 * spread, 6)
"""

OVERDUE_SNAPSHOTS = f"""
WITH closed AS (
  SELECT unnest(range(DATE '2026-03-02', (SELECT max(last_modified)::DATE FROM landing_objects), INTERVAL 1 DAY))::DATE AS d
), owed AS (SELECT * FROM closed, (VALUES ('labour/pr', 'pr.data.1.AllData'), ('population', 'population.json')) t(dataset, file)),
found AS (
  SELECT dataset, d, o.object_path AS path, o.object_path = prefix || file AND o.size_bytes > 0 AS arrived
  FROM (SELECT *, '{_ROOT}landing/' || dataset || '/ingest_dt=' || strftime(d, '%Y/%m/%d') || '/' AS prefix FROM owed)
  LEFT JOIN landing_objects o ON starts_with(o.object_path, prefix) AND o.last_modified::DATE <= d AND NOT ends_with(o.object_path, '/')
)
SELECT dataset, d AS ingest_date, count(path) AS n_objects FROM found GROUP BY ALL HAVING NOT coalesce(bool_or(arrived), false)
"""
