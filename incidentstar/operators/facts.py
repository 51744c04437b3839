"""Fact rows: foreign-key resolution, projection and upsert.

A fact row is one officer/subject pairing within an incident, keyed by
``uniqueid``. An upsert inserts unseen keys and overwrites every column of a
matched key, nulls included, keeping ``created_at`` and resetting ``updated_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentstar.operators.dims import DIMENSIONS, MISSING_TEXT, dimension_table, label_expressions
from incidentstar.operators.joins import maybe_broadcast
from incidentstar.schemas import FACT_FIELDS, FACT_SCHEMA


def resolve_foreign_keys(
    records: DataFrame,
    dims: DataFrame,
    dim_bytes: dict[str, int] | None = None,
    missing_text: str = MISSING_TEXT,
) -> DataFrame:
    """Swap the five cleaned labels for dimension keys (left joins on the label).

    A null precinct, sector, race or gender gives a null key; the type always
    resolves because a missing type is named ``missing_text``. Adds
    ``stored_level``: the type's level, 0 when the type has none. Each
    dimension is broadcast when its measured size allows, so the records are
    never shuffled for these lookups.
    """
    labels = label_expressions(missing_text)
    out = records
    for d in DIMENSIONS:
        table = dimension_table(dims, d.table)
        if d.table == "incident_types":
            table = table.withColumnRenamed("force_level", "stored_level")
        lab = "_label_" + d.table
        table = table.withColumnRenamed(d.name, lab)
        size = None if dim_bytes is None else dim_bytes.get(d.table, 0)
        out = out.withColumn(lab, labels[d.table]).join(maybe_broadcast(table, size), lab, "left").drop(lab)
    return out


def project_fact(resolved: DataFrame, created_at: str = "created_at", updated_at: str = "updated_at",
                 missing_text: str = MISSING_TEXT, extra: tuple[str, ...] = ()) -> DataFrame:
    """The stored fact columns; required text columns become ``missing_text`` when null. ``extra`` columns follow."""
    required = {c: F.coalesce(F.col(c), F.lit(missing_text)) for c in ("incident_num", "officer_id", "subject_id")}
    renamed = {"created_at": F.col(created_at), "updated_at": F.col(updated_at)}
    cols = [(required | renamed).get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name) for f in FACT_SCHEMA.fields]
    return resolved.select(*cols, *extra)


def matched_rows(old_fact: DataFrame, batch: DataFrame, batch_keys_bytes: int | None = None) -> DataFrame:
    """``uniqueid``, ``created_at`` and ``type_id`` of the stored rows whose keys are in ``batch``.

    The batch keys are the small side (broadcast when their measured size
    allows), so the old fact is scanned for three columns but never shuffled.
    """
    keys = maybe_broadcast(batch.select("uniqueid"), batch_keys_bytes)
    return old_fact.select("uniqueid", "created_at", "type_id").join(keys, "uniqueid", "left_semi")


def upsert_rows(batch: DataFrame, matched: DataFrame) -> DataFrame:
    """``batch`` (fact-shaped rows) as it goes into the fact: known keys keep their ``created_at``.

    Adds ``known`` and ``old_type_id``, the type of the row that is replaced.
    """
    old = matched.select("uniqueid", F.col("created_at").alias("_old_created"), F.col("type_id").alias("old_type_id"), F.lit(True).alias("known"))
    rows = batch.join(old, "uniqueid", "left").withColumn("created_at", F.coalesce("_old_created", "created_at"))
    return rows.withColumn("known", F.coalesce("known", F.lit(False))).drop("_old_created")
