"""Filter selections against per-selection filtering, and the shape of key plans."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from incidentstar.operators.clean import standardise
from incidentstar.operators.dims import label_candidates
from incidentstar.plans import filters as FL
from incidentstar.plans import jobs
from incidentstar.plans import reports as R
from incidentstar.plans import selections as SEL
from incidentstar.plans.backfill import latest_per_key
from incidentstar.sources.feed import read_feed, read_table


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_selection_figures_match_one_filter_per_selection(spark, folder):
    tables = data_dir(folder)
    view = jobs.view(spark, tables)
    present = FL.options_present(view)
    kpis = {r["selection_id"]: tuple(r[1:]) for r in jobs.selection_kpis(spark, tables).collect()}
    by_year = {}
    for r in jobs.selection_counts_by_year(spark, tables).collect():
        by_year.setdefault(r["selection_id"], {})[r["incident_year"]] = r["count"]
    selections = read_table(spark, tables, "filter_selections").orderBy("selection_id").limit(25).collect()
    for s in selections:
        rows = FL.filter_view(
            view, present, year_lo=s["year_from"], year_hi=s["year_to"],
            level=s["levels"], precinct=s["precincts"], race=s["races"], gender=s["genders"],
        )
        inc = R.kpi_distinct_incidents(rows).collect()[0]["incidents"]
        lv = tuple(R.kpi_level_counts(rows).collect()[0])
        assert kpis[s["selection_id"]] == (inc, *lv), s["selection_id"]
        years = {r["incident_year"]: r["count"] for r in R.count_by(rows, "incident_year").collect()}
        assert by_year.get(s["selection_id"], {}) == years


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_and_reports_run_without_python(spark):
    tables = data_dir("sf0.001")
    for df in [standardise(read_feed(spark, tables)), jobs.report_all_breakdowns(spark, tables),
               jobs.selection_kpis(spark, tables)]:
        text = plan(df)
        assert "EvalPython" not in text and "PythonUDF" not in text


def test_dimension_joins_are_broadcast_and_years_prune(spark):
    tables = data_dir("sf0.001")
    view = jobs.view(spark, tables)
    text = plan(view)
    assert text.count("BroadcastHashJoin") == 5
    fact = jobs.star(spark, tables).fact()
    pruned = fact.where(F.col("incident_year").between(2018, 2021))
    assert "PartitionFilters: [isnotnull(incident_year" in plan(pruned)


def test_star_build_sorts_no_rows_before_they_are_shuffled(spark):
    rows = read_feed(spark, data_dir("sf0.001"))
    newest = latest_per_key(rows.select("uniqueid", "run_no", "officer_id", F.col("landed_at").alias("updated_at")))
    for df in [newest, label_candidates(rows.drop("incident_type").withColumns({"incident_type_raw": F.lit("x"), "force_level": F.lit(1)}))]:
        assert "Sort" not in plan(df).split("Exchange hashpartitioning")[-1]


def test_incidents_alike_are_counted_together(spark):
    fields = "incident_num string, incident_year long, force_level long, precinct_name string, race_name string, gender_name string"
    rows = [(f"{k}", 2020, 1 + k % 2, "North", "A", "Male") for k in range(40)] + [("0", 2021, 1, "South", None, "Male"), ("0", 2021, 1, "South", None, "Male")]
    view = spark.createDataFrame(rows, fields).repartition(3)
    cells = ["v2020 v1 vNorth vA vMale", "v2020 v2 vNorth vA vMale", "v2021 v1 vSouth n vMale"]
    numbers = spark.createDataFrame([(cell.replace(" ", "\u0001"), n) for n, cell in enumerate(cells)], "cell string, number long")
    assert {(tuple(r["cells"]), r["incidents"]) for r in SEL.cell_sets(view, numbers).collect()} == {((0,), 19), ((1,), 20), ((0, 2), 1)}
    lists = "levels array<long>, precincts array<string>, races array<string>, genders array<string>"
    chosen = [(10**9 * k, None, None, [1 + k % 2], [], [], []) for k in range(70)] + [(-5, 2021, None, [], [], [], []), (-6, None, None, [9], [], [], [])]
    selections = spark.createDataFrame(chosen, f"selection_id long, year_from long, year_to long, {lists}")
    found = {r[0]: tuple(r[1:]) for r in SEL.selection_filtered_counts(view, selections, dict.fromkeys(FL.FILTERS, True), (2020, 2021)).collect()}
    assert found == {10**9 * k: (20, 20) if k % 2 else (22, 20) for k in range(70)} | {-5: (2, 1), -6: (0, 0)}
