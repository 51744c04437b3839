"""The sixteen-column reporting view: the fact joined to its five dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentstar.operators.dims import DIMENSIONS, dimension_table
from incidentstar.operators.joins import maybe_broadcast

VIEW_FIELDS = [
    "uniqueid",
    "incident_num",
    "type_name",
    "force_level",
    "incident_date",
    "incident_time",
    "incident_year",
    "day_of_week",
    "hour_of_day",
    "precinct_name",
    "sector_name",
    "beat",
    "officer_id",
    "subject_id",
    "race_name",
    "gender_name",
]


def incident_view(fact: DataFrame, dims: DataFrame, dim_bytes: dict[str, int] | None = None,
                  only: list[str] | None = None) -> DataFrame:
    """Inner join to the type dimension, left joins to the other four.

    Every dimension is broadcast when its measured size allows, so the fact is
    scanned once and never shuffled. ``only`` limits the optional dimensions
    joined to those a report needs, since Spark keeps an unused left join.
    """
    out = fact
    for d in DIMENSIONS:
        if only is not None and d.table != "incident_types" and d.view_name not in only:
            continue
        table = dimension_table(dims, d.table)
        size = None if dim_bytes is None else dim_bytes.get(d.table, 0)
        how = "inner" if d.table == "incident_types" else "left"
        out = out.join(maybe_broadcast(table, size), d.key, how)
    cols = [c for c in VIEW_FIELDS if c in out.columns]
    return out.select(*cols)
