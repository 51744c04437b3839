"""Dashboard filters over the reporting view.

A filter on a column is given as ``None`` (its default: every option selected,
which drops nulls; off when the column has no options), ``[]`` (cleared: off)
or a list of values (exact, case-sensitive membership; nulls fail). The year
range is always applied and a null year never passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Filter name and the view column it applies to.
FILTERS = {"level": "force_level", "precinct": "precinct_name", "race": "race_name", "gender": "gender_name"}
DEFAULT_MIN_YEAR = 0
DEFAULT_MAX_YEAR = 9999


def filter_options(view: DataFrame) -> DataFrame:
    """Distinct non-null values per filter as text, ranked: levels numerically, names by binary order."""
    pairs = F.explode(
        F.array(*[F.struct(F.lit(f).alias("filter"), F.col(c).cast("string").alias("value"),
                           (F.col(c) if f == "level" else F.lit(None).cast("long")).alias("num"))
                  for f, c in FILTERS.items()])
    )
    values = view.select(pairs.alias("p")).select("p.*").where(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("filter").orderBy(F.col("num").asc_nulls_last(), F.col("value"))
    return values.select("filter", "value", F.row_number().over(w).cast("long").alias("pos"))


def year_bounds(view: DataFrame) -> DataFrame:
    """Lowest and highest non-null year; 0 and 9999 when every year is null."""
    return view.agg(
        F.coalesce(F.min("incident_year"), F.lit(DEFAULT_MIN_YEAR)).cast("long").alias("min_year"),
        F.coalesce(F.max("incident_year"), F.lit(DEFAULT_MAX_YEAR)).cast("long").alias("max_year"),
    )


def options_present(view: DataFrame) -> dict[str, bool]:
    """Whether each filter column has at least one non-null value (one small aggregation)."""
    row = view.agg(*[F.count(F.col(c)).alias(f) for f, c in FILTERS.items()]).collect()[0]
    return {f: row[f] > 0 for f in FILTERS}


def year_range(view: DataFrame, lo: int, hi: int) -> DataFrame:
    """Rows with ``lo <= incident_year <= hi``; null years never pass."""
    return view.where(F.col("incident_year").between(lo, hi))


def in_lists(view: DataFrame, **lists: list | None) -> DataFrame:
    """Membership filters joined by AND; an empty list (or ``None``) switches a filter off."""
    out = view
    for name, values in lists.items():
        if values:
            out = out.where(F.col(FILTERS[name]).isin(list(values)))
    return out


def filter_predicate(
    present: dict[str, bool],
    year_lo: int | None = None,
    year_hi: int | None = None,
    **lists: list | None,
) -> Column:
    """The dashboard predicate for one selection (see the module docstring)."""
    year = F.col("incident_year")
    pred = year.isNotNull()
    if year_lo is not None:
        pred = pred & (year >= year_lo)
    if year_hi is not None:
        pred = pred & (year <= year_hi)
    for name, column in FILTERS.items():
        values = lists.get(name)
        if values is None:
            if present[name]:
                pred = pred & F.col(column).isNotNull()
        elif len(values) > 0:
            pred = pred & F.col(column).isin(list(values))
    return pred


def filter_view(view: DataFrame, present: dict[str, bool] | None = None, year_lo: int | None = None,
                year_hi: int | None = None, **lists: list | None) -> DataFrame:
    """Rows passing the dashboard filters; with no arguments, the default filters."""
    present = options_present(view) if present is None else present
    return view.where(filter_predicate(present, year_lo, year_hi, **lists))
