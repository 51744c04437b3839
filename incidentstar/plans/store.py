"""Versioned star store on Parquet with an append-only commit log.

Parquet has no ``MERGE``, so a load never changes a file. It writes its rows into
fresh folders and then appends one row per applied run to the commit log. That
row names every folder that makes up the new version, most of them shared with
the version before. Readers take the newest version named in the log, so they see
committed versions only; a load stopped part-way leaves unreferenced folders and
no trace in any table.

The fact has two parts. ``incidents`` holds whole years. ``recent`` holds the
rows that later loads delivered, which replace rows of the same key; so a daily
run writes its own rows and no others, whatever years they describe. When recent
rows have become a fixed share of the fact, they are merged into the years they
touch, and only those years are written again.

The commit log doubles as the audit log: a refresh run's audit row is written
by the same append that publishes its version, so the star and the audit can
never disagree, and a restart resumes after the last committed run.

Layout below the store root::

    dimensions/v00000007-<id>/dim=<table>/           five label dimensions
    incidents/incident_year=<y>/load=v00000001-<id>/ the fact, by years
    recent/load=v00000007-<id>/                      rows that replace or extend it
    commits/                                         commit and audit rows
    checkpoints/run-<n>-<id>/                        cleaned CSV per run
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incidentstar.functions.observed import observed
from incidentstar.operators.dims import DIMENSIONS, DIMENSIONS_SCHEMA, dimension_table
from incidentstar.operators.joins import maybe_broadcast
from incidentstar.schemas import FACT_FIELDS, FACT_SCHEMA, UPDATE_LOG_FIELDS
from incidentstar.session import few_rows

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("commit_id", T.LongType()),
        T.StructField("kind", T.StringType()),  # 'refresh' (audited) or 'load'
        T.StructField("log_id", T.LongType()),
        T.StructField("run_no", T.IntegerType()),
        T.StructField("run_timestamp", T.TimestampType()),
        T.StructField("records_fetched", T.LongType()),
        T.StructField("records_new", T.LongType()),
        T.StructField("records_updated", T.LongType()),
        T.StructField("errors", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("dims_load", T.StringType()),
        T.StructField("years", T.MapType(T.StringType(), T.StringType())),  # year -> load that holds it whole
        T.StructField("recent", T.ArrayType(T.StringType())),  # later loads, oldest first; see up_to
        T.StructField("recent_rows", T.LongType()),
        T.StructField("recent_key_bytes", T.LongType()),
        T.StructField("fact_rows", T.LongType()),
        T.StructField("level_1", T.LongType()),
        T.StructField("level_2", T.LongType()),
        T.StructField("level_3", T.LongType()),
        T.StructField("dim_bytes", T.MapType(T.StringType(), T.LongType())),
    ]
)
COMMIT_FIELDS = COMMIT_SCHEMA.fieldNames()

STAR_TABLES = [d.table for d in DIMENSIONS] + ["incidents", "update_log"]


#: Recent rows are merged into their years when the fact has fewer than this many times as many, or after so many loads.
MERGE_SHARE, MERGE_LOADS = 8, 24
#: Name of the folder of rows without a year, as Spark spells it.
NO_YEAR = "__HIVE_DEFAULT_PARTITION__"
#: Stands between a load and the last of its steps that a version takes.
STEP = "@"


def up_to(load: str, step: int) -> str:
    """Names the rows of a load's first steps, as a version lists them."""
    return f"{load}{STEP}{step}"


@dataclass
class Head:
    """The newest committed version of the star: the loads that make it up, and its figures."""

    version: int
    dims_load: str
    years: dict[str, str] = field(default_factory=dict)
    recent: list[str] = field(default_factory=list)
    recent_rows: int = 0
    recent_key_bytes: int = 0
    fact_rows: int = 0
    levels: tuple[int, int, int] = (0, 0, 0)
    dim_bytes: dict[str, int] = field(default_factory=dict)

    @classmethod
    def of(cls, commits: list[dict]) -> "Head | None":
        """The version that the newest of ``commits`` with one has published."""
        rows = [c for c in commits if c["version"] is not None]
        if not rows:
            return None
        r = max(rows, key=lambda c: (c["version"], c["commit_id"]))
        return cls(r["version"], r["dims_load"], dict(r["years"]), list(r["recent"]), r["recent_rows"], r["recent_key_bytes"],
                   r["fact_rows"], (r["level_1"], r["level_2"], r["level_3"]), dict(r["dim_bytes"]))

    def fields(self) -> dict:
        """The commit fields that publish this version."""
        own = {k: getattr(self, k) for k in ("version", "dims_load", "years", "recent", "recent_rows", "recent_key_bytes", "fact_rows", "dim_bytes")}
        return own | {f"level_{k}": n for k, n in enumerate(self.levels, 1)}


class StarStore:
    """Star tables of one deployment, kept below ``root`` (a shared folder)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.commits_path = f"{self.root}/commits"

    # -- creation -----------------------------------------------------------
    def init(self) -> "StarStore":
        """Create the commit log if absent; existing data is left alone."""
        empty = self.spark.createDataFrame([], COMMIT_SCHEMA)
        empty.coalesce(1).write.mode("ignore").parquet(self.commits_path)
        return self

    # -- commit log ---------------------------------------------------------
    def commits(self) -> DataFrame:
        return self.spark.read.schema(COMMIT_SCHEMA).parquet(self.commits_path)

    def commit_rows(self) -> list[dict]:
        """All commit rows (one per applied run or load; bounded by the number of runs)."""
        return [r.asDict() for r in self.commits().orderBy("commit_id").collect()]

    def head(self) -> Head | None:
        return Head.of(self.commit_rows())

    def append_commits(self, records: list[dict]) -> None:
        """Publish: one append job, the single commit point of a load or run."""
        rows = [tuple(rec.get(f) for f in COMMIT_FIELDS) for rec in records]
        few_rows(self.spark, rows, COMMIT_SCHEMA).write.mode("append").parquet(self.commits_path)

    # -- loads --------------------------------------------------------------
    def new_load(self, version: int) -> str:
        """A name for the folders of a load; names sort by version."""
        return f"v{version:08d}-{uuid.uuid4().hex[:12]}"

    def checkpoint_path(self, run_no: int | str) -> str:
        return f"{self.root}/checkpoints/run-{run_no}-{uuid.uuid4().hex[:12]}"

    def write_dimensions(self, dims: DataFrame, load: str) -> DataFrame:
        """Write the long dimension table (one folder per dimension) and read it back."""
        out = f"{self.root}/dimensions/{load}"
        dims.select(*DIMENSIONS_SCHEMA.fieldNames()).repartition("dim").write.options(**WRITE_OPTIONS).partitionBy("dim").parquet(out)
        return self.spark.read.schema(DIMENSIONS_SCHEMA).parquet(out).select(*DIMENSIONS_SCHEMA.fieldNames())

    def write_years(self, fact: DataFrame, load: str, rows: int) -> dict[str, str]:
        """Write whole years of the fact, about ``ROWS_PER_FILE`` rows per file; returns which load holds each.

        Rows are range-partitioned on (year, date, key) and sorted: files come out
        evenly sized, a dominant year is split across many tasks, and date
        predicates skip files by min/max statistics.
        """
        order = ["incident_year", "incident_date", "uniqueid"]
        seen = Observation()
        n = max(1, -(-int(rows) // ROWS_PER_FILE))
        laid_out = fact.repartitionByRange(n, *order).sortWithinPartitions(*order).withColumn("load", F.lit(load))
        laid_out = laid_out.observe(seen, F.collect_set(F.coalesce(F.col("incident_year").cast("string"), F.lit(NO_YEAR))).alias("years"))
        laid_out.write.mode("append").options(**WRITE_OPTIONS).partitionBy("incident_year", "load").parquet(f"{self.root}/incidents")
        return {year: load for year in observed(seen, years=[])["years"]}

    def write_recent(self, rows: DataFrame, load: str, *steps: str) -> None:
        """Write the rows of one load as they come, in few files; ``steps`` names the column of steps, if it has any."""
        rows.select(*FACT_FIELDS, *steps).write.options(**WRITE_OPTIONS).parquet(f"{self.root}/recent/load={load}")

    def merge_recent(self, head: Head) -> Head:
        """Merge the recent rows of ``head`` into the years they touch, old years of moved rows included.

        Other years stay as they are. The result is not published.
        """
        recent = self._recent(head, "uniqueid", "incident_year")
        replaced = self._years(head).join(maybe_broadcast(recent.select("uniqueid"), head.recent_key_bytes), "uniqueid", "left_semi")
        years = [r[0] for r in recent.select("incident_year").union(replaced.select("incident_year")).distinct().collect()]
        touched = F.col("incident_year").isin([y for y in years if y is not None])
        if None in years:
            touched = touched | F.col("incident_year").isNull()
        written = self.write_years(self.fact(head).where(touched), self.new_load(head.version), head.fact_rows)
        names = {NO_YEAR if y is None else str(y) for y in years}
        kept = {year: load for year, load in head.years.items() if year not in names}
        return replace(head, years=kept | written, recent=[], recent_rows=0, recent_key_bytes=0)

    # -- readers ------------------------------------------------------------
    def dimensions(self, head: Head | None = None) -> DataFrame:
        head = head or self.head()
        if head is None:
            return self.spark.createDataFrame([], DIMENSIONS_SCHEMA)
        df = self.spark.read.schema(DIMENSIONS_SCHEMA).parquet(f"{self.root}/dimensions/{head.dims_load}")
        return df.select(*DIMENSIONS_SCHEMA.fieldNames())

    def _years(self, head: Head) -> DataFrame:
        """The rows of whole years, replaced ones included."""
        if not head.years:
            return self.spark.createDataFrame([], FACT_SCHEMA)
        base = f"{self.root}/incidents"
        reader = self.spark.read.schema(T.StructType([*FACT_SCHEMA, T.StructField("load", T.StringType())])).option("basePath", base)
        return reader.parquet(*[f"{base}/incident_year={year}/load={load}" for year, load in head.years.items()]).select(*FACT_FIELDS)

    def recent_load(self, load: str) -> DataFrame:
        """The fact rows that one load has written."""
        return self.spark.read.schema(FACT_SCHEMA).parquet(f"{self.root}/recent/load={load}")

    def loads(self, names: list[str]) -> DataFrame:
        """The fact rows that several loads have written, with their ``load`` and ``step``; of some only the first steps."""
        base = f"{self.root}/recent"
        schema = T.StructType([*FACT_SCHEMA, T.StructField("step", T.IntegerType()), T.StructField("load", T.StringType())])
        if not names:
            return self.spark.createDataFrame([], schema)
        last = dict(name.partition(STEP)[::2] for name in names)
        rows = self.spark.read.schema(schema).option("basePath", base).parquet(*[f"{base}/load={load}" for load in last])
        for load, step in last.items():
            if step:
                rows = rows.where((F.col("load") != load) | (F.col("step") <= int(step)))
        return rows

    def _recent(self, head: Head, *fields: str) -> DataFrame:
        """The newest recent row of each key, or only some of its ``fields``."""
        fields = fields or FACT_FIELDS
        if len(head.recent) == 1 and STEP not in head.recent[0]:
            return self.recent_load(head.recent[0]).select(*fields)
        rows = self.loads(head.recent)
        return rows.groupBy("uniqueid").agg(F.max_by(F.struct(*fields), F.struct("load", "step")).alias("row")).select("row.*")

    def fact(self, head: Head | None = None) -> DataFrame:
        """The fact: recent rows, and those of whole years that none of them replaces.

        Recent keys are few next to the fact and broadcast up to a size, so the
        years are scanned and not shuffled.
        """
        head = head or self.head()
        if head is None:
            return self.spark.createDataFrame([], FACT_SCHEMA)
        if not head.recent:
            return self._years(head)
        recent = self._recent(head)
        keys = maybe_broadcast(self._recent(head, "uniqueid"), head.recent_key_bytes)
        return self._years(head).join(keys, "uniqueid", "left_anti").select(*FACT_FIELDS).unionByName(recent.select(*FACT_FIELDS))

    def update_log(self) -> DataFrame:
        return self.commits().where(F.col("kind") == "refresh").select(*UPDATE_LOG_FIELDS)

    def tables(self, head: Head | None = None) -> dict[str, DataFrame]:
        """The seven star tables with their declared schemas."""
        head = head or self.head()
        dims = self.dimensions(head)
        out = {d.table: dimension_table(dims, d.table) for d in DIMENSIONS}
        out["incidents"] = self.fact(head)
        out["update_log"] = self.update_log()
        return out

    def register_views(self, head: Head | None = None) -> dict[str, DataFrame]:
        """Expose the star tables as temporary views for SQL."""
        tables = self.tables(head)
        for name, df in tables.items():
            df.createOrReplaceTempView(name)
        return tables


# Target rows per fact file (roughly 50-100 MB of Parquet).
ROWS_PER_FILE = 1_000_000

# Loads are invisible until committed, so task output can be moved into place
# as tasks finish (committer v2) instead of by one final rename pass.
WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}
