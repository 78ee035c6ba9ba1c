"""Reference SQL (DuckDB dialect) stating what the file jobs return."""

from tarmac.sources.ontime import HEADER_FIELD0, NUMERIC_POSITIONS, ONTIME_FIELDS

_NUMERIC_OK = " AND ".join(f"regexp_full_match(f[{i + 1}], '(NA|-?[0-9]+)?')"
                           for i in NUMERIC_POSITIONS)


def _typed(i: int, kind: str) -> str:
    f = f"f[{i + 1}]"
    if kind == "string":
        return f"CASE WHEN {f} NOT IN ('NA', '') THEN {f} END"
    cast = "DOUBLE" if kind == "double" else "INTEGER"
    return f"CASE WHEN regexp_full_match({f}, '-?[0-9]+') THEN TRY_CAST({f} AS {cast}) END"


_FIELDS = ",\n       ".join(f"{_typed(i, kind)} AS {name}"
                             for i, (name, kind) in enumerate(ONTIME_FIELDS))

_KIND = f"""CASE WHEN len(f) = 29 AND f[1] = '{HEADER_FIELD0}' THEN 'header'
            WHEN len(f) = 29 AND {_NUMERIC_OK} THEN 'record'
            WHEN len(f) = 29 THEN 'bad_number' ELSE 'malformed' END"""

LINE_PARTS_CTE = """parts AS (
  SELECT src_file, line_no, string_split(regexp_replace(value, '\\r$', ''), ',') AS f
  FROM ontime_lines)"""

VALIDATION_SQL = f"""
WITH {LINE_PARTS_CTE}
SELECT src_file, {_KIND} AS kind, count(*) AS n_lines FROM parts GROUP BY ALL"""

LOAD_RECORDS_SQL = f"""
WITH {LINE_PARTS_CTE}
SELECT src_file, line_no,
       {_FIELDS}
FROM parts WHERE ({_KIND}) = 'record'"""

BLOB_LINES_CTE = """pieces AS (
  SELECT path, received_at, string_split(body, chr(10)) AS p FROM ontime_blobs),
kept AS (
  SELECT path, received_at,
         CASE WHEN p[len(p)] = '' THEN p[1:len(p) - 1] ELSE p END AS ls FROM pieces),
blob_lines AS (
  SELECT path, CAST(unnest(generate_series(1, len(ls))) AS BIGINT) AS line_no,
         regexp_replace(unnest(ls), '\\r$', '') AS line
  FROM kept)"""

BLOB_LINES_SQL = f"""
WITH {BLOB_LINES_CTE}
SELECT path, line_no, line FROM blob_lines"""

WHOLE_FILE_SQL = f"""
WITH {BLOB_LINES_CTE},
split AS (SELECT path, line_no, string_split(line, ',') AS f FROM blob_lines)
SELECT b.path, b.received_at, count(s.line_no) AS n_lines,
       count(s.line_no) FILTER (WHERE len(s.f) = 29 AND s.f[1] <> 'Year') AS n_records
FROM ontime_blobs b LEFT JOIN split s ON s.path = b.path
GROUP BY b.path, b.received_at"""

LOAD_INBOX_SQL = f"""
WITH {BLOB_LINES_CTE},
parts AS (SELECT path, line_no, string_split(line, ',') AS f FROM blob_lines)
SELECT path, line_no,
       {_FIELDS}
FROM parts WHERE ({_KIND}) = 'record'"""

NGRAM_BY_YEAR_SQL = """
WITH p AS (SELECT string_split(value, chr(9)) AS f FROM unigram_lines),
v AS (
  SELECT f FROM p
  WHERE len(f) = 5 AND regexp_full_match(f[2], '-?[0-9]+') AND regexp_full_match(f[3], '-?[0-9]+')
    AND regexp_full_match(f[4], '-?[0-9]+') AND regexp_full_match(f[5], '-?[0-9]+'))
SELECT TRY_CAST(f[2] AS INTEGER) AS year, count(*) AS n_entries,
       CAST(sum(TRY_CAST(f[3] AS BIGINT)) AS BIGINT) AS total_matches
FROM v GROUP BY 1"""

CORPUS_LINE_COUNT_SQL = """
SELECT count(*) AS n_lines FROM unigram_lines"""

RANGE_SQL = """
SELECT range AS id FROM range((SELECT count(*) FROM ontime_lines))"""

INBOX_MEAN_DELAY_SQL = f"""
WITH {BLOB_LINES_CTE},
parts AS (SELECT path, line_no, string_split(line, ',') AS f FROM blob_lines),
records AS (
  SELECT {_typed(8, "string")} AS carrier, {_typed(1, "int")} AS month,
         {_typed(16, "string")} AS origin, {_typed(17, "string")} AS dest,
         {_typed(14, "double")} AS arr_delay
  FROM parts WHERE len(f) = 29 AND f[1] <> 'Year')
SELECT carrier, month, origin, dest, count(*) AS n_valid, avg(arr_delay) AS mean_delay
FROM records WHERE arr_delay IS NOT NULL GROUP BY carrier, month, origin, dest"""

# Records whose year precedes the year of the file that delivered them.
LATE_ROWS_SQL = """
WITH records AS (
    SELECT src_file, line_no, value, TRY_CAST(split_part(value, ',', 1) AS INT) AS year
    FROM ontime_lines
    WHERE len(string_split(value, ',')) = 29 AND regexp_matches(value, '^-?[0-9]+,')
), years AS (SELECT src_file, max(year) AS file_year FROM ontime_files GROUP BY src_file)
SELECT src_file, line_no, file_year::INT AS file_year, year, value
FROM records JOIN years USING (src_file) WHERE year < file_year
"""
