"""Independent DuckDB statements of what the jobs compute, used to test them.

Each constant is a complete DuckDB query over the input tables registered as
views under their own names (``uof_feed``, ``fetch_requests``,
``page_responses``, ``filter_selections``, ``sql_requests``). They restate the
rules with window functions over the raw feed instead of the run-by-run
machinery, so agreement between the two is evidence for both.
"""

from __future__ import annotations

from incidentstar.functions.text import WHITESPACE


def _title(v: str) -> str:
    return (
        f"array_to_string(list_transform(regexp_extract_all({v}, '\\pL+|\\PL+'), "
        "lambda w: upper(left(w, 1)) || lower(substr(w, 2))), '')"
    )


def _location(s: str) -> str:
    t = f"CASE WHEN {s} IN ('-', '') THEN NULL WHEN {s} = 'OOJ' THEN 'Out of Jurisdiction' ELSE {_title(s)} END"
    return f"CASE WHEN lower({t}) = 'out of jurisdiction' THEN 'Out of Jurisdiction' ELSE {t} END"


_WS = WHITESPACE.replace("'", "''")
_DATE_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?"

# Every feed row with its cleaned columns (no de-duplication).
CLEANED_ROWS_CTE = f"""
stripped AS (
  SELECT *, trim(precinct, '{_WS}') AS s_precinct, trim(sector, '{_WS}') AS s_sector, trim(beat, '{_WS}') AS s_beat,
         trim(subject_gender, '{_WS}') AS s_gender, trim(subject_race, '{_WS}') AS s_race,
         trim(incident_type, '{_WS}') AS s_type, trim(occured_date_time, '{_WS}') AS s_time
  FROM uof_feed
),
parts AS (
  SELECT *, regexp_full_match(s_time, '{_DATE_RE}') AND left(s_time, 4) <> '0000' AS shaped,
    regexp_extract(s_type, '(?i)level[{_WS}]*([0-9]+)', 1) AS p_level
  FROM stripped
),
valid AS (
  SELECT *, (p_date IS NOT NULL AND p_hour < 24 AND p_minute < 60 AND p_second < 60) AS ok_time FROM (
    SELECT *,
      CASE WHEN shaped THEN try_cast(substr(s_time, 1, 10) AS DATE) END AS p_date,
      CASE WHEN shaped AND length(s_time) > 10 THEN try_cast(substr(s_time, 12, 2) AS INTEGER) ELSE 0 END AS p_hour,
      CASE WHEN shaped AND length(s_time) > 10 THEN try_cast(substr(s_time, 15, 2) AS INTEGER) ELSE 0 END AS p_minute,
      CASE WHEN shaped AND length(s_time) > 16 THEN try_cast(substr(s_time, 18, 2) AS INTEGER) ELSE 0 END AS p_second
    FROM parts)
),
cleaned AS (
  SELECT ingest_seq, run_no, landed_at, uniqueid, incident_num, officer_id, subject_id, incident_type,
    {_location('s_precinct')} AS precinct,
    {_location('s_sector')} AS sector,
    CASE WHEN s_beat IN ('-', '99', '') THEN NULL ELSE s_beat END AS beat,
    CASE WHEN s_gender IN ('-', '') THEN 'Unknown' ELSE s_gender END AS subject_gender,
    coalesce(nullif(CASE WHEN s_race = 'Nat Hawaiian/Oth Pac Islander' THEN 'Native Hawaiian/Other Pacific Islander'
                         ELSE s_race END, ''), 'Not Specified') AS subject_race,
    CASE WHEN ok_time THEN p_date END AS incident_date,
    CASE WHEN ok_time THEN lpad(CAST(p_hour AS VARCHAR), 2, '0') || ':' || lpad(CAST(p_minute AS VARCHAR), 2, '0') END
      AS incident_time,
    CASE WHEN ok_time THEN CAST(year(p_date) AS BIGINT) END AS incident_year,
    CASE WHEN ok_time THEN CAST(month(p_date) AS BIGINT) END AS incident_month,
    CASE WHEN ok_time THEN dayname(p_date) END AS day_of_week,
    CASE WHEN ok_time THEN CAST(p_hour AS BIGINT) END AS hour_of_day,
    s_type AS incident_type_raw,
    CASE WHEN p_level <> '' THEN try_cast(p_level AS BIGINT) END AS force_level,
    'Level ' || CAST(CASE WHEN p_level <> '' THEN try_cast(p_level AS BIGINT) END AS VARCHAR) AS force_level_label
  FROM valid
)"""

# Runs, de-duplication and the star after every run.
STAR_CTE = CLEANED_ROWS_CTE + """,
runs AS (
  SELECT run_no, min(landed_at) AS landed_at, count(*) FILTER (WHERE uniqueid IS NULL) AS null_keys
  FROM uof_feed GROUP BY run_no
),
survivors AS (
  SELECT c.* FROM cleaned c JOIN runs r USING (run_no) WHERE r.null_keys = 0
  QUALIFY row_number() OVER (PARTITION BY c.run_no, c.uniqueid ORDER BY c.ingest_seq) = 1
),
labels AS (
  SELECT 'incident_types' AS dim, coalesce(incident_type_raw, 'None') AS name, run_no, ingest_seq,
         coalesce(force_level, 0) AS force_level FROM survivors
  UNION ALL SELECT 'precincts', precinct, run_no, ingest_seq, NULL FROM survivors
  UNION ALL SELECT 'sectors', sector, run_no, ingest_seq, NULL FROM survivors
  UNION ALL SELECT 'races', subject_race, run_no, ingest_seq, NULL FROM survivors
  UNION ALL SELECT 'genders', subject_gender, run_no, ingest_seq, NULL FROM survivors
),
first_labels AS (
  SELECT * FROM labels WHERE name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY dim, name ORDER BY run_no, ingest_seq) = 1
),
dims AS (
  SELECT dim, CAST(row_number() OVER (PARTITION BY dim ORDER BY run_no, ingest_seq) AS BIGINT) AS dim_key, name,
         CAST(force_level AS BIGINT) AS force_level
  FROM first_labels
),
latest AS (
  SELECT s.*, arg_min(s.landed_at, s.run_no) OVER (PARTITION BY s.uniqueid) AS created_at
  FROM survivors s
  QUALIFY row_number() OVER (PARTITION BY s.uniqueid ORDER BY s.run_no DESC) = 1
),
fact AS (
  SELECT l.uniqueid, coalesce(l.incident_num, 'None') AS incident_num, t.dim_key AS type_id, l.incident_date,
         l.incident_time, l.incident_year, l.day_of_week, l.hour_of_day, p.dim_key AS precinct_id,
         s.dim_key AS sector_id, l.beat, coalesce(l.officer_id, 'None') AS officer_id,
         coalesce(l.subject_id, 'None') AS subject_id, r.dim_key AS race_id, g.dim_key AS gender_id,
         l.created_at, l.landed_at AS updated_at
  FROM latest l
  JOIN dims t ON t.dim = 'incident_types' AND t.name = coalesce(l.incident_type_raw, 'None')
  LEFT JOIN dims p ON p.dim = 'precincts' AND p.name = l.precinct
  LEFT JOIN dims s ON s.dim = 'sectors' AND s.name = l.sector
  LEFT JOIN dims r ON r.dim = 'races' AND r.name = l.subject_race
  LEFT JOIN dims g ON g.dim = 'genders' AND g.name = l.subject_gender
),
v AS (
  SELECT f.uniqueid, f.incident_num, t.name AS type_name, t.force_level, f.incident_date, f.incident_time,
         f.incident_year, f.day_of_week, f.hour_of_day, p.name AS precinct_name, s.name AS sector_name, f.beat,
         f.officer_id, f.subject_id, r.name AS race_name, g.name AS gender_name
  FROM fact f
  JOIN dims t ON t.dim = 'incident_types' AND t.dim_key = f.type_id
  LEFT JOIN dims p ON p.dim = 'precincts' AND p.dim_key = f.precinct_id
  LEFT JOIN dims s ON s.dim = 'sectors' AND s.dim_key = f.sector_id
  LEFT JOIN dims r ON r.dim = 'races' AND r.dim_key = f.race_id
  LEFT JOIN dims g ON g.dim = 'genders' AND g.dim_key = f.gender_id
),
d AS (
  SELECT * FROM v WHERE incident_year IS NOT NULL
    AND (force_level IS NOT NULL OR (SELECT count(force_level) FROM v) = 0)
    AND (precinct_name IS NOT NULL OR (SELECT count(precinct_name) FROM v) = 0)
    AND (race_name IS NOT NULL OR (SELECT count(race_name) FROM v) = 0)
    AND (gender_name IS NOT NULL OR (SELECT count(gender_name) FROM v) = 0)
)"""


def _with(cte: str, body: str) -> str:
    """``WITH`` the given common table expressions, then ``body``."""
    return "WITH " + cte.strip() + "\n" + body


CLEAN_PRECINCT_SQL = _with(CLEANED_ROWS_CTE, "SELECT ingest_seq, precinct FROM cleaned")
CLEAN_SECTOR_SQL = _with(CLEANED_ROWS_CTE, "SELECT ingest_seq, sector FROM cleaned")
CLEAN_BEAT_SQL = _with(CLEANED_ROWS_CTE, "SELECT ingest_seq, beat FROM cleaned")
CLEAN_GENDER_SQL = _with(CLEANED_ROWS_CTE, "SELECT ingest_seq, subject_gender FROM cleaned")
CLEAN_RACE_SQL = _with(CLEANED_ROWS_CTE, "SELECT ingest_seq, subject_race FROM cleaned")
PARSED_DATES_SQL = _with(
    CLEANED_ROWS_CTE,
    "SELECT ingest_seq, incident_date, incident_time, incident_year, incident_month, day_of_week, hour_of_day FROM cleaned",
)
FORCE_LEVELS_SQL = _with(
    CLEANED_ROWS_CTE, "SELECT ingest_seq, incident_type_raw, force_level, force_level_label FROM cleaned"
)
IDS_AS_TEXT_SQL = "SELECT ingest_seq, uniqueid, incident_num, officer_id, subject_id FROM uof_feed"
NULL_KEYS_PER_RUN_SQL = """
SELECT run_no, count(*) FILTER (WHERE uniqueid IS NULL) AS null_keys,
       count(*) FILTER (WHERE uniqueid IS NULL) = 0 AS passes
FROM uof_feed GROUP BY run_no"""
DUPLICATE_KEYS_PER_RUN_SQL = """
SELECT run_no, count(*) AS rows, count(DISTINCT uniqueid) AS distinct_keys,
       count(*) - count(DISTINCT uniqueid) - count(*) FILTER (WHERE uniqueid IS NULL) AS surplus
FROM uof_feed GROUP BY run_no"""
UNEXPECTED_GENDERS_SQL = _with(CLEANED_ROWS_CTE, """
SELECT subject_gender AS value, count(*) AS rows FROM cleaned
WHERE subject_gender IS NOT NULL AND subject_gender NOT IN ('Male', 'Female', 'Unknown')
GROUP BY subject_gender""")
QUALITY_REPORT_SQL = _with(CLEANED_ROWS_CTE, """
SELECT run_no, count(*) AS rows, count(*) FILTER (WHERE uniqueid IS NULL) AS null_keys,
       count(*) - count(DISTINCT uniqueid) - count(*) FILTER (WHERE uniqueid IS NULL) AS surplus,
       count(DISTINCT subject_gender) FILTER (WHERE subject_gender NOT IN ('Male', 'Female', 'Unknown'))
         AS unexpected_genders,
       count(*) FILTER (WHERE incident_date IS NULL) AS unparsed_times,
       CASE WHEN count(*) FILTER (WHERE uniqueid IS NULL) > 0 THEN 'failed' ELSE 'ok' END AS status
FROM cleaned GROUP BY run_no""")
FIRST_ROW_PER_KEY_SQL = """
WITH runs AS (SELECT run_no FROM uof_feed GROUP BY run_no HAVING count(*) FILTER (WHERE uniqueid IS NULL) = 0)
SELECT run_no, uniqueid, min(ingest_seq) AS ingest_seq, count(*) - 1 AS removed
FROM uof_feed JOIN runs USING (run_no) GROUP BY run_no, uniqueid"""
CLEANED_RECORDS_SQL = _with(STAR_CTE, """
SELECT run_no, uniqueid, incident_num, incident_type, precinct, sector, beat, officer_id, subject_id, subject_race,
       subject_gender, incident_date, incident_time, incident_year, incident_month, day_of_week, hour_of_day,
       incident_type_raw, force_level, force_level_label
FROM survivors""")
STAR_FACT_SQL = _with(STAR_CTE, "SELECT * FROM fact")
STAR_DIMENSIONS_SQL = _with(STAR_CTE, "SELECT dim, dim_key, name, force_level FROM dims")
RESOLVED_KEYS_SQL = _with(STAR_CTE, """
SELECT s.run_no, s.uniqueid, t.dim_key AS type_id, p.dim_key AS precinct_id, se.dim_key AS sector_id,
       r.dim_key AS race_id, g.dim_key AS gender_id, CAST(coalesce(s.force_level, 0) AS BIGINT) AS stored_level
FROM survivors s
JOIN dims t ON t.dim = 'incident_types' AND t.name = coalesce(s.incident_type_raw, 'None')
LEFT JOIN dims p ON p.dim = 'precincts' AND p.name = s.precinct
LEFT JOIN dims se ON se.dim = 'sectors' AND se.name = s.sector
LEFT JOIN dims r ON r.dim = 'races' AND r.name = s.subject_race
LEFT JOIN dims g ON g.dim = 'genders' AND g.name = s.subject_gender""")
AUDIT_ROWS_SQL = _with(STAR_CTE + """,
firsts AS (SELECT uniqueid, min(run_no) AS first_run FROM survivors GROUP BY uniqueid),
per_run AS (
  SELECT s.run_no, count(*) AS fetched, count(*) FILTER (WHERE f.first_run = s.run_no) AS new
  FROM survivors s JOIN firsts f USING (uniqueid) GROUP BY s.run_no
)""", """
SELECT CAST(row_number() OVER (ORDER BY r.run_no) AS BIGINT) AS log_id, r.landed_at AS run_timestamp,
       CAST(coalesce(p.fetched, 0) AS BIGINT) AS records_fetched, CAST(coalesce(p.new, 0) AS BIGINT) AS records_new,
       CAST(coalesce(p.fetched - p.new, 0) AS BIGINT) AS records_updated,
       CASE WHEN r.null_keys > 0 THEN 'uniqueid is missing in ' || r.null_keys || ' records' END AS errors,
       CASE WHEN r.null_keys > 0 THEN 'failed' ELSE 'success' END AS status
FROM runs r LEFT JOIN per_run p USING (run_no)""")
INCIDENT_VIEW_SQL = _with(STAR_CTE, "SELECT * FROM v")
DEFAULT_FILTER_ROWS_SQL = _with(STAR_CTE, "SELECT * FROM d")
FILTER_OPTIONS_SQL = _with(STAR_CTE, """
SELECT filter, value, CAST(row_number() OVER (PARTITION BY filter ORDER BY num NULLS LAST, value) AS BIGINT) AS pos
FROM (
  SELECT DISTINCT 'level' AS filter, CAST(force_level AS VARCHAR) AS value, force_level AS num FROM v
    WHERE force_level IS NOT NULL
  UNION SELECT DISTINCT 'precinct', precinct_name, NULL FROM v WHERE precinct_name IS NOT NULL
  UNION SELECT DISTINCT 'race', race_name, NULL FROM v WHERE race_name IS NOT NULL
  UNION SELECT DISTINCT 'gender', gender_name, NULL FROM v WHERE gender_name IS NOT NULL
)""")
YEAR_BOUNDS_SQL = _with(STAR_CTE, """
SELECT CAST(coalesce(min(incident_year), 0) AS BIGINT) AS min_year,
       CAST(coalesce(max(incident_year), 9999) AS BIGINT) AS max_year FROM v""")
YEAR_RANGE_2018_2021_SQL = _with(STAR_CTE, "SELECT uniqueid, incident_year FROM v WHERE incident_year BETWEEN 2018 AND 2021")
IN_LISTS_SQL = _with(STAR_CTE, """
SELECT uniqueid, force_level, precinct_name FROM v
WHERE force_level IN (1, 2) AND precinct_name IN ('North', 'Out of Jurisdiction') AND gender_name IN ('Male', 'Female')""")
DISTINCT_INCIDENTS_DEFAULT_SQL = _with(STAR_CTE, "SELECT count(DISTINCT incident_num) AS incidents, count(*) AS rows FROM d")
LEVEL_COUNTS_DEFAULT_SQL = _with(STAR_CTE, """
SELECT count(*) FILTER (WHERE force_level = 1) AS level_1, count(*) FILTER (WHERE force_level = 2) AS level_2,
       count(*) FILTER (WHERE force_level = 3) AS level_3 FROM d""")


def _count_by(cols: str, ranked: bool = False) -> str:
    keys = [c.strip() for c in cols.split(",")]
    nn = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    rank = f", CAST(row_number() OVER (ORDER BY count(*) DESC, {keys[0]}) AS BIGINT) AS rank" if ranked else ""
    return _with(STAR_CTE, f"SELECT {cols}, count(*) AS count{rank} FROM d WHERE {nn} GROUP BY {cols}")


ROWS_PER_YEAR_SQL = _count_by("incident_year")
ROWS_PER_LEVEL_SQL = _count_by("force_level")
ROWS_PER_PRECINCT_SQL = _count_by("precinct_name", ranked=True)
ROWS_PER_HOUR_SQL = _count_by("hour_of_day")
ROWS_PER_WEEKDAY_SQL = _count_by("day_of_week", ranked=True)
ROWS_PER_RACE_SQL = _count_by("race_name", ranked=True)
ROWS_PER_RACE_LEVEL_SQL = _count_by("race_name, force_level")
ROWS_PER_GENDER_SQL = _count_by("gender_name")
ROWS_PER_GENDER_LEVEL_SQL = _count_by("gender_name, force_level")
LEVEL_SHARES_SQL = _with(STAR_CTE, """
SELECT force_level, count(*) AS count, count(*) / sum(count(*)) OVER () AS share
FROM d WHERE force_level IS NOT NULL GROUP BY force_level""")
ALL_BREAKDOWNS_SQL = _with(STAR_CTE, """
SELECT 'year' AS breakdown, CAST(incident_year AS VARCHAR) AS k1, NULL AS k2, count(*) AS count FROM d
  WHERE incident_year IS NOT NULL GROUP BY 2
UNION ALL SELECT 'level', CAST(force_level AS VARCHAR), NULL, count(*) FROM d WHERE force_level IS NOT NULL GROUP BY 2
UNION ALL SELECT 'precinct', precinct_name, NULL, count(*) FROM d WHERE precinct_name IS NOT NULL GROUP BY 2
UNION ALL SELECT 'hour', CAST(hour_of_day AS VARCHAR), NULL, count(*) FROM d WHERE hour_of_day IS NOT NULL GROUP BY 2
UNION ALL SELECT 'weekday', day_of_week, NULL, count(*) FROM d WHERE day_of_week IS NOT NULL GROUP BY 2
UNION ALL SELECT 'race', race_name, NULL, count(*) FROM d WHERE race_name IS NOT NULL GROUP BY 2
UNION ALL SELECT 'race_level', race_name, CAST(force_level AS VARCHAR), count(*) FROM d
  WHERE race_name IS NOT NULL AND force_level IS NOT NULL GROUP BY 2, 3
UNION ALL SELECT 'gender', gender_name, NULL, count(*) FROM d WHERE gender_name IS NOT NULL GROUP BY 2
UNION ALL SELECT 'gender_level', gender_name, CAST(force_level AS VARCHAR), count(*) FROM d
  WHERE gender_name IS NOT NULL AND force_level IS NOT NULL GROUP BY 2, 3""")
NEWEST_INCIDENTS_SQL = _with(STAR_CTE, """
SELECT CAST(row_number() OVER (ORDER BY incident_date DESC NULLS LAST, uniqueid) AS BIGINT) AS pos, uniqueid,
       incident_date, type_name, precinct_name, race_name, gender_name
FROM v ORDER BY incident_date DESC NULLS LAST, uniqueid LIMIT 100""")
TOP_OFFICERS_SQL = _with(STAR_CTE, """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, officer_id) AS BIGINT) AS rank, officer_id, count(*) AS rows,
       count(DISTINCT incident_num) AS incidents, count(DISTINCT subject_id) AS subjects
FROM fact GROUP BY officer_id ORDER BY rows DESC, officer_id LIMIT 50""")
INCIDENT_SIZES_SQL = _with(STAR_CTE, """
SELECT rows_per_incident, count(*) AS incidents
FROM (SELECT incident_num, count(*) AS rows_per_incident FROM fact GROUP BY incident_num) GROUP BY rows_per_incident""")
LATE_ROWS_PER_RUN_SQL = _with(STAR_CTE, """
SELECT run_no, count(*) AS rows,
       count(*) FILTER (WHERE date_diff('day', incident_date, CAST(timezone('UTC', landed_at) AS DATE)) > 30) AS late,
       count(*) FILTER (WHERE incident_date IS NULL) AS unparsed
FROM survivors GROUP BY run_no""")
SELECTION_COUNTS_SQL = _with(STAR_CTE + """,
b AS (SELECT coalesce(min(incident_year), 0) AS lo, coalesce(max(incident_year), 9999) AS hi,
             count(force_level) > 0 AS has_level, count(precinct_name) > 0 AS has_precinct,
             count(race_name) > 0 AS has_race, count(gender_name) > 0 AS has_gender FROM v),
passing AS (
  SELECT s.selection_id, v.incident_num, v.force_level, v.incident_year FROM filter_selections s, b, v
  WHERE v.incident_year BETWEEN coalesce(s.year_from, b.lo) AND coalesce(s.year_to, b.hi)
    AND CASE WHEN s.levels IS NULL THEN (NOT b.has_level OR v.force_level IS NOT NULL)
             WHEN len(s.levels) = 0 THEN TRUE ELSE coalesce(list_contains(s.levels, v.force_level), FALSE) END
    AND CASE WHEN s.precincts IS NULL THEN (NOT b.has_precinct OR v.precinct_name IS NOT NULL)
             WHEN len(s.precincts) = 0 THEN TRUE ELSE coalesce(list_contains(s.precincts, v.precinct_name), FALSE) END
    AND CASE WHEN s.races IS NULL THEN (NOT b.has_race OR v.race_name IS NOT NULL)
             WHEN len(s.races) = 0 THEN TRUE ELSE coalesce(list_contains(s.races, v.race_name), FALSE) END
    AND CASE WHEN s.genders IS NULL THEN (NOT b.has_gender OR v.gender_name IS NOT NULL)
             WHEN len(s.genders) = 0 THEN TRUE ELSE coalesce(list_contains(s.genders, v.gender_name), FALSE) END
)""", """
SELECT s.selection_id, count(p.incident_num) AS rows, count(DISTINCT p.incident_num) AS incidents
FROM filter_selections s LEFT JOIN passing p USING (selection_id) GROUP BY s.selection_id""")

RECORD_VERSIONS_SQL = _with(STAR_CTE + """,
states AS (
  SELECT uniqueid, run_no, coalesce(incident_num, 'None') AS incident_num, coalesce(incident_type_raw, 'None') AS type_name,
         CAST(coalesce(force_level, 0) AS BIGINT) AS force_level, incident_date, incident_time, precinct AS precinct_name,
         sector AS sector_name, beat, coalesce(officer_id, 'None') AS officer_id, coalesce(subject_id, 'None') AS subject_id,
         subject_race AS race_name, subject_gender AS gender_name
  FROM survivors
),
paired AS (
  SELECT s.*, (SELECT max(p.run_no) FROM states p WHERE p.uniqueid = s.uniqueid AND p.run_no < s.run_no) AS previous FROM states s
),
starts AS (
  SELECT n.* FROM paired n LEFT JOIN states o ON o.uniqueid = n.uniqueid AND o.run_no = n.previous
  WHERE n.previous IS NULL OR n.incident_num <> o.incident_num OR n.type_name <> o.type_name OR n.force_level <> o.force_level
    OR n.incident_date IS DISTINCT FROM o.incident_date OR n.incident_time IS DISTINCT FROM o.incident_time
    OR n.precinct_name IS DISTINCT FROM o.precinct_name OR n.sector_name IS DISTINCT FROM o.sector_name
    OR n.beat IS DISTINCT FROM o.beat OR n.officer_id <> o.officer_id OR n.subject_id <> o.subject_id
    OR n.race_name IS DISTINCT FROM o.race_name OR n.gender_name IS DISTINCT FROM o.gender_name
)""", """
SELECT uniqueid, row_number() OVER w AS version, run_no AS from_run, lead(run_no) OVER w AS to_run,
       incident_num, type_name, force_level, incident_date, incident_time, precinct_name, sector_name, beat, officer_id,
       subject_id, race_name, gender_name
FROM starts WINDOW w AS (PARTITION BY uniqueid ORDER BY run_no)""")
WATERMARK_GAP_SQL = _with(STAR_CTE + """,
timed AS (
  SELECT s.run_no, s.uniqueid,
         s.incident_date + to_microseconds((p_hour * 3600 + p_minute * 60 + p_second) * CAST(1000000 AS BIGINT)
           + CAST(rpad(left(coalesce(nullif(regexp_extract(v.s_time, '[.]([0-9]+)$', 1), ''), '0'), 6), 6, '0') AS BIGINT)) AS at
  FROM survivors s JOIN valid v USING (ingest_seq)
),
marks AS (
  SELECT r.run_no, (SELECT max(t.at) FROM timed t WHERE t.run_no < r.run_no) AS watermark
  FROM (SELECT DISTINCT run_no FROM timed) r
),
judged AS (
  SELECT t.*, m.watermark, m.watermark IS NULL OR coalesce(t.at > m.watermark, false) AS taken,
         min(t.run_no) OVER (PARTITION BY t.uniqueid) = t.run_no AS fresh
  FROM timed t JOIN marks m USING (run_no)
)""", """
SELECT run_no, watermark, count(*) FILTER (WHERE taken), count(*) FILTER (WHERE NOT taken AND fresh), count(*) FILTER (WHERE NOT taken AND NOT fresh)
FROM judged GROUP BY run_no, watermark""")
HIDDEN_DUPLICATES_SQL = _with(STAR_CTE, """
SELECT incident_year, incident_num, officer_id, subject_id, count(*) AS copies, list(uniqueid ORDER BY uniqueid) AS keys,
       count(DISTINCT (type_id, incident_date, incident_time, day_of_week, hour_of_day, precinct_id, sector_id, beat, race_id, gender_id)) = 1 AS same_values
FROM fact WHERE incident_year IS NOT NULL AND 'None' NOT IN (incident_num, officer_id, subject_id)
GROUP BY ALL HAVING count(*) > 1""")
