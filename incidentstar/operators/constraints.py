"""Integrity rules of the star: keys, uniqueness, required columns, foreign keys."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incidentstar.operators.dims import DIMENSIONS, label_expressions


class ConstraintError(ValueError):
    """A load would publish a star that breaks an integrity rule."""


REQUIRED_FACT_COLUMNS = ["incident_num", "type_id", "officer_id", "subject_id"]
# Rule name of each dimension's foreign key.
FK_RULES = {
    "incident_types": "fk_type",
    "precincts": "fk_precinct",
    "sectors": "fk_sector",
    "races": "fk_race",
    "genders": "fk_gender",
}


def check_constraints(fact: DataFrame, dims: DataFrame) -> DataFrame:
    """One row per rule with the number of offending rows; a correct star gives 0 everywhere.

    The fact is scanned once for its own rules; each foreign-key rule is an
    anti join of the fact's distinct keys against the dimension's keys, so the
    fact itself is never shuffled for them.
    """
    spark = fact.sparkSession
    required_null = None
    for c in REQUIRED_FACT_COLUMNS:
        cond = F.col(c).isNull()
        required_null = cond if required_null is None else required_null | cond
    f = fact.agg(
        (F.count(F.lit(1)) - F.count_distinct("uniqueid")).alias("fact_key_unique"),
        F.count_if(required_null).alias("fact_required_not_null"),
    )
    d = dims.groupBy("dim").agg(
        (F.count(F.lit(1)) - F.count_distinct("dim_key")).alias("k"),
        (F.count(F.lit(1)) - F.count_distinct("name")).alias("n"),
        F.count_if(F.col("name").isNull()).alias("z"),
    ).agg(
        F.coalesce(F.sum("k"), F.lit(0)).alias("dim_key_unique"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("dim_name_unique"),
        F.coalesce(F.sum("z"), F.lit(0)).alias("dim_name_not_null"),
    )
    fk_parts = []
    for dim in DIMENSIONS:
        keys = dims.where(F.col("dim") == dim.table).select(F.col("dim_key").alias(dim.fact_key)).distinct()
        per_key = fact.where(F.col(dim.fact_key).isNotNull()).groupBy(dim.fact_key).agg(F.count(F.lit(1)).alias("n"))
        missing = per_key.join(keys, dim.fact_key, "left_anti").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("v"))
        fk_parts.append(missing.select(F.lit(FK_RULES[dim.table]).alias("rule"), F.col("v").cast("long").alias("violations")))
    # Both sides are single-row aggregates: combine them on a constant key.
    rules = f.withColumn("_one", F.lit(1)).join(d.withColumn("_one", F.lit(1)), "_one")
    base = rules.select(
        F.explode(
            F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).cast("long").alias("violations"))
                      for r in ["fact_key_unique", "fact_required_not_null", "dim_key_unique",
                                "dim_name_unique", "dim_name_not_null"]])
        ).alias("x")
    ).select("x.*")
    out = base
    for p in fk_parts:
        out = out.unionByName(p)
    return out


def assert_constraints(fact: DataFrame, dims: DataFrame) -> None:
    """Raise ``ConstraintError`` naming every broken rule."""
    _raise_for({r["rule"]: r["violations"] for r in check_constraints(fact, dims).collect()})


def _raise_for(violations: dict[str, int | None]) -> None:
    bad = [(rule, n) for rule, n in violations.items() if n]
    if bad:
        raise ConstraintError(f"star breaks integrity rules: {bad}")


def unresolved_labels() -> Column:
    """Whether a record has a label without a dimension key, after its keys were looked up."""
    labels = label_expressions()
    return reduce(or_, (labels[d.table].isNotNull() & F.col(d.fact_key).isNull() for d in DIMENSIONS))


def assert_batch(rows: DataFrame, unresolved: int) -> None:
    """The rules that a batch of fact rows can break: unique keys, required columns, foreign keys.

    A fact that keeps the rules still keeps them with the batch, whose rows
    replace those of the same keys. So a load checks its own rows only.
    """
    assert_loads(rows.withColumn("load", F.lit(0)), unresolved)


def assert_loads(rows: DataFrame, unresolved: int) -> None:
    """The same for many batches at once, told apart by ``load``; a key may come once in each."""
    required_null = reduce(or_, (F.col(c).isNull() for c in REQUIRED_FACT_COLUMNS))
    found = rows.agg((F.count(F.lit(1)) - F.count_distinct("uniqueid", "load")).alias("fact_key_unique"), F.count_if(required_null).alias("fact_required_not_null")).first().asDict()
    _raise_for(found | {"fk_label": unresolved})


def assert_dimensions(dims: DataFrame) -> None:
    """Keys and names of each dimension are unique, and no name is null."""
    each = dims.groupBy("dim").agg((F.count(F.lit(1)) - F.count_distinct("dim_key")).alias("k"), (F.count(F.lit(1)) - F.count_distinct("name")).alias("n"), F.count_if(F.col("name").isNull()).alias("z"))
    found = each.agg(F.sum("k").alias("dim_key_unique"), F.sum("n").alias("dim_name_unique"), F.sum("z").alias("dim_name_not_null")).first().asDict()
    _raise_for(found)
