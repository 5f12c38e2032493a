"""Equivalent SQL (DuckDB dialect) for CSV-line ingest.

The statements are generated from the same field layouts the Spark parser
uses, so that a change of layout changes both.
"""

from __future__ import annotations

from tarmac.sources.schemas import FLIGHT_CSV_FIELDS, FLIGHT_REQUIRED, WEATHER_CSV_FIELDS, WEATHER_REQUIRED


def _parsed_sql(feed: str, sep: str, fields, required, quoted_empty_is_null: bool) -> str:
    field = f'"(?:[^"]|"")*"|[^{sep}"]*'
    whole = f"(?:{field})(?:{sep}(?:{field}))*"
    empty_quoted = "NULL" if quoted_empty_is_null else "''"
    raws = []
    typed = []
    bad_num, bad_date, too_long = [], [], []
    for i, (name, spark_type, max_len) in enumerate(fields):
        f = f"f[{i + 1}]"
        raws.append(
            f"CASE WHEN {f} LIKE '\"%' THEN (CASE WHEN {f} = '\"\"' THEN {empty_quoted} "
            f"ELSE replace(substr({f}, 2, length({f}) - 2), '\"\"', '\"') END) "
            f"WHEN {f} = '' THEN NULL ELSE {f} END AS r{i}"
        )
        if spark_type == "string":
            typed.append(f"r{i} AS {name}")
            if max_len is not None:
                too_long.append(f"coalesce(length(r{i}) > {max_len}, false)")
        elif spark_type == "timestamp_ntz":
            pat = r"^([0-9]{2})\.([0-9]{2})\.([0-9]{4}) ([0-9]{2}):([0-9]{2})$"
            part = lambda k: f"CAST(regexp_extract(r{i}, '{pat}', {k}) AS INT)"
            typed.append(
                f"CASE WHEN regexp_matches(r{i}, '{pat}') THEN "
                f"try(make_timestamp({part(3)}, {part(2)}, {part(1)}, {part(4)}, {part(5)}, 0)) END AS {name}"
            )
            bad_date.append(f"(r{i} IS NOT NULL AND {name} IS NULL)")
        else:
            sql_type = {"int": "INTEGER"}.get(spark_type, spark_type.upper())
            typed.append(f"TRY_CAST(r{i} AS {sql_type}) AS {name}")
            bad_num.append(f"(r{i} IS NOT NULL AND {name} IS NULL)")

    def anyof(xs):
        return " OR ".join(xs) if xs else "false"

    missing = " OR ".join(f"{c} IS NULL" for c in required)
    n = len(fields)
    return f"""
WITH l AS (
  SELECT file_name, line_no, feed, line, regexp_replace(line, '\\r$', '') AS text
  FROM feed_lines WHERE feed = '{feed}' AND line_no > 1),
s AS (
  SELECT *, CASE WHEN regexp_full_match(text, '{whole}')
                 THEN regexp_extract_all('{sep}' || text, '{sep}({field})', 1) END AS f
  FROM l),
r AS (SELECT *, {", ".join(raws)} FROM s),
t AS (SELECT *, {", ".join(typed)} FROM r)
SELECT *,
  CASE WHEN f IS NULL THEN 'malformed_quotes'
       WHEN len(f) <> {n} THEN 'wrong_field_count'
       WHEN {anyof(bad_date)} THEN 'bad_date'
       WHEN {anyof(bad_num)} THEN 'bad_number'
       WHEN {anyof(too_long)} THEN 'text_too_long'
       WHEN {missing} THEN 'missing_required' END AS reason
FROM t
"""


PARSED_FLIGHT_LINES_SQL = _parsed_sql("flights", ",", FLIGHT_CSV_FIELDS, FLIGHT_REQUIRED, False)
PARSED_WEATHER_LINES_SQL = _parsed_sql("weather", ";", WEATHER_CSV_FIELDS, WEATHER_REQUIRED, True)

FEED_LINE_REJECTS_SQL = f"""
SELECT file_name, line_no, feed, line, reason FROM ({PARSED_FLIGHT_LINES_SQL}) p WHERE reason IS NOT NULL
UNION ALL
SELECT file_name, line_no, feed, line, reason FROM ({PARSED_WEATHER_LINES_SQL}) p WHERE reason IS NOT NULL
"""


def ingest_flight_csv_sql(run_ts: str) -> str:
    """Good flight lines as typed landing rows stamped ``run_ts`` (``YYYY-MM-DD HH:MM:SS``)."""
    cols = ", ".join(
        ["year", "quarter", "month", "flight_date", "reporting_airline", "tail_number", "flight_number",
         "origin", "dest", "crs_dep_time", "dep_time", "dep_delay_minutes", "cancelled",
         "cancellation_code", "air_time", "distance", "weather_delay"]
    )
    return f"""
SELECT file_name, line_no, {cols}, TIMESTAMP '{run_ts}' AS loaded_ts
FROM ({PARSED_FLIGHT_LINES_SQL}) p WHERE reason IS NULL
"""


def ingest_weather_csv_sql(run_ts: str) -> str:
    """Good weather lines as typed landing rows stamped ``run_ts``."""
    cols = ", ".join(name for name, _, _ in WEATHER_CSV_FIELDS)
    return f"""
SELECT file_name, line_no, split_part(split_part(file_name, 'weather_', 2), '_', 1) AS icao_code, {cols},
       TIMESTAMP '{run_ts}' AS loaded_ts
FROM ({PARSED_WEATHER_LINES_SQL}) p WHERE reason IS NULL
"""

INGEST_COUNTS_SQL = f"""
SELECT feed, file_name, count(*) FILTER (WHERE reason IS NULL) AS good_lines,
       count(*) FILTER (WHERE reason IS NOT NULL) AS bad_lines
FROM (SELECT feed, file_name, reason FROM ({PARSED_FLIGHT_LINES_SQL}) a
      UNION ALL SELECT feed, file_name, reason FROM ({PARSED_WEATHER_LINES_SQL}) b) p
GROUP BY feed, file_name
"""
