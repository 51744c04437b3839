"""Keep the star current as runs land, one commit for each run.

A landing holds the rows of its runs, in as many files as they need, and a small
manifest for each run that is complete. The stream reads the manifests in
landing order, one in each micro-batch, and applies the whole run it names with
the validation, upsert and audit of the batch job. When several runs have landed,
the first micro-batch writes the rows of all of them in one pass; each is still
published by its own micro-batch, or by that of a later run whose manifest came
first. Late rows are applied like any other, so there is no watermark. Progress is kept twice: the stream's
checkpoint knows the manifests it has consumed and the commit log the runs that
were applied, so a micro-batch that is replayed after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentstar.plans.backfill import merge_when_due, prepare_runs
from incidentstar.plans.refresh import missing_key_message, pending_runs
from incidentstar.plans.store import StarStore
from incidentstar.session import few_rows
from incidentstar.sources.feed import conform

MANIFEST_SCHEMA = "run_no int"
#: Manifests that one job writes; the names of so many files sort in the order of writing.
MANIFESTS_PER_JOB = 1000


def land_runs(feed: DataFrame, landing: str) -> None:
    """Write the rows of all runs below ``landing`` and then a manifest for each, in run order.

    One task writes many manifests, as a job for each would take far longer than the file.
    """
    feed.withColumn("run", F.col("run_no")).write.mode("append").partitionBy("run").parquet(f"{landing}/runs")
    runs = sorted(r["run_no"] for r in feed.select("run_no").distinct().collect())
    for k in range(0, len(runs), MANIFESTS_PER_JOB):
        manifests = few_rows(feed.sparkSession, [(run_no,) for run_no in runs[k : k + MANIFESTS_PER_JOB]], MANIFEST_SCHEMA)
        manifests.write.mode("append").option("maxRecordsPerFile", 1).parquet(f"{landing}/manifests")


def stream_refresh(spark: SparkSession, landing: str, store: StarStore, checkpoint_dir: str) -> None:
    """Apply every landed run whose manifest was not seen yet, then stop (an available-now trigger)."""
    store.init()

    done = {c["run_no"] for c in store.commit_rows() if c["kind"] == "refresh"}
    written: list[dict] = []  # commit rows of runs whose rows are written, in the order of the runs

    def apply_batch(batch: DataFrame, epoch_id: int) -> None:
        session = batch.sparkSession  # all frames of a load belong to one session
        own = StarStore(session, store.root)
        for run_no in sorted({r["run_no"] for r in batch.collect()} - done):
            if all(run_no != w["run_no"] for w in written):
                landed = {r["run_no"] for r in session.read.schema(MANIFEST_SCHEMA).parquet(f"{landing}/manifests").collect()}
                pending = sorted(landed - done)
                rows = conform(session.read.parquet(f"{landing}/runs").where(F.col("run").isin(pending)).drop("run"))
                written[:] = prepare_runs(session, rows, own, [(r, at, missing_key_message(nulls) if nulls else None) for r, nulls, at in pending_runs(rows)])
            while run_no not in done:
                own.append_commits(written[:1])
                done.add(written.pop(0)["run_no"])

    manifests = spark.readStream.schema(MANIFEST_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{landing}/manifests")
    query = manifests.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    merge_when_due(store)
