"""Each job against an independent DuckDB statement of the same result."""

import tempfile

import duckdb
import pytest

from conftest import TABLES, data_dir, duck, duck_rows, norm_rows, spark_rows
from incidentstar.plans import duckdb_sql as D
from incidentstar.plans import jobs

CASES = [
    (jobs.ids_to_string, D.IDS_AS_TEXT_SQL),
    (jobs.check_null_keys, D.NULL_KEYS_PER_RUN_SQL),
    (jobs.check_duplicate_keys, D.DUPLICATE_KEYS_PER_RUN_SQL),
    (jobs.parse_dates, D.PARSED_DATES_SQL),
    (jobs.clean_precinct, D.CLEAN_PRECINCT_SQL),
    (jobs.clean_sector, D.CLEAN_SECTOR_SQL),
    (jobs.clean_beat, D.CLEAN_BEAT_SQL),
    (jobs.clean_gender, D.CLEAN_GENDER_SQL),
    (jobs.clean_race, D.CLEAN_RACE_SQL),
    (jobs.extract_force_level, D.FORCE_LEVELS_SQL),
    (jobs.check_unexpected_values, D.UNEXPECTED_GENDERS_SQL),
    (jobs.quality_report, D.QUALITY_REPORT_SQL),
    (jobs.dedup_keep_first, D.FIRST_ROW_PER_KEY_SQL),
    (jobs.clean_all, D.CLEANED_RECORDS_SQL),
    (jobs.run_late_rows, D.LATE_ROWS_PER_RUN_SQL),
    (jobs.star_fact_final, D.STAR_FACT_SQL),
    (jobs.star_dimensions, D.STAR_DIMENSIONS_SQL),
    (jobs.resolve_foreign_keys, D.RESOLVED_KEYS_SQL),
    (jobs.record_versions, D.RECORD_VERSIONS_SQL),
    (jobs.watermark_load_gap, D.WATERMARK_GAP_SQL),
    (jobs.hidden_duplicates, D.HIDDEN_DUPLICATES_SQL),
    (jobs.incident_view, D.INCIDENT_VIEW_SQL),
    (jobs.filter_default_rows, D.DEFAULT_FILTER_ROWS_SQL),
    (jobs.filter_options, D.FILTER_OPTIONS_SQL),
    (jobs.filter_year_bounds, D.YEAR_BOUNDS_SQL),
    (jobs.filter_year_range, D.YEAR_RANGE_2018_2021_SQL),
    (jobs.filter_in_lists, D.IN_LISTS_SQL),
    (jobs.kpi_distinct_incidents, D.DISTINCT_INCIDENTS_DEFAULT_SQL),
    (jobs.kpi_level_counts, D.LEVEL_COUNTS_DEFAULT_SQL),
    (jobs.count_by_year, D.ROWS_PER_YEAR_SQL),
    (jobs.count_by_level, D.ROWS_PER_LEVEL_SQL),
    (jobs.share_by_level, D.LEVEL_SHARES_SQL),
    (jobs.count_by_precinct, D.ROWS_PER_PRECINCT_SQL),
    (jobs.count_by_hour, D.ROWS_PER_HOUR_SQL),
    (jobs.count_by_weekday, D.ROWS_PER_WEEKDAY_SQL),
    (jobs.count_by_race, D.ROWS_PER_RACE_SQL),
    (jobs.count_race_by_level, D.ROWS_PER_RACE_LEVEL_SQL),
    (jobs.count_by_gender, D.ROWS_PER_GENDER_SQL),
    (jobs.count_gender_by_level, D.ROWS_PER_GENDER_LEVEL_SQL),
    (jobs.report_all_breakdowns, D.ALL_BREAKDOWNS_SQL),
    (jobs.latest_incidents, D.NEWEST_INCIDENTS_SQL),
    (jobs.officer_row_counts, D.TOP_OFFICERS_SQL),
    (jobs.incident_size_distribution, D.INCIDENT_SIZES_SQL),
    (jobs.selection_filtered_counts, D.SELECTION_COUNTS_SQL),
]


_derived: dict[str, str] = {}


def tables_for(folder: str) -> str:
    """A folder of input tables; ``odd_keyed`` is the odd tables without null-key feed rows.

    Every run of the odd feed holds a null key and so fails validation; dropping
    those rows lets the odd labels, dates and repeats reach the star.
    """
    if folder != "odd_keyed":
        return data_dir(folder)
    if folder not in _derived:
        out = tempfile.mkdtemp(prefix="run-odd-")
        src = data_dir("odd")
        con = duckdb.connect()
        for t in TABLES:
            cond = " WHERE uniqueid IS NOT NULL" if t == "uof_feed" else ""
            con.execute(f"COPY (SELECT * FROM '{src}/{t}.parquet'{cond}) TO '{out}/{t}.parquet' (FORMAT PARQUET)")
        _derived[folder] = out
    return _derived[folder]


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "odd_keyed"])
@pytest.mark.parametrize("job,sql", [c for c in CASES if c[1]], ids=[c[0].__name__ for c in CASES if c[1]])
def test_job_matches_duckdb(spark, folder, job, sql):
    tables = tables_for(folder)
    got = norm_rows(spark_rows(job(spark, tables)))
    want = norm_rows(duck_rows(duck(tables), sql))
    assert len(got) == len(want)
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "odd_keyed"])
def test_audit_rows_match_duckdb(spark, folder):
    tables = tables_for(folder)
    log = jobs.star(spark, tables).update_log()
    got = norm_rows(spark_rows(log))
    want = norm_rows(duck_rows(duck(tables), D.AUDIT_ROWS_SQL))
    assert got == want
