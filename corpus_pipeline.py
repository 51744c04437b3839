"""From raw documents to packed training sequences, in stages that each read what the one before has written.

Every stage is a function of the session, the documents and the folder of input
tables (for labels), and returns a DataFrame: documents with the same columns,
from the last stage packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from incidentstar.llm.jaccard_join import one_of_each_group
from incidentstar.llm.jobs import ranks_file, table
from incidentstar.llm.packing import pack_documents
from incidentstar.llm.quality import keep_good_texts
from incidentstar.llm.source_mixture import mix_sources
from incidentstar.llm.toxicity import keep_harmless_texts
from incidentstar.session import new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model takes for harmless."""
    return keep_harmless_texts(docs, table(spark, folder, "labels"))


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose perplexity for a model of trusted text is usual for their language."""
    return keep_good_texts(docs, table(spark, folder, "labels").where("quality = 1"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return one_of_each_group(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out, so that sources have their share of words."""
    return mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents in sequences of token ids."""
    return pack_documents(docs, ranks_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", keep_quality),
    ("near copies", drop_near_copies),
    ("mixture", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``. Each result is written below the work folder and read again."""
    docs, out = table(spark, folder, "documents"), new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        path = f"{out}/{name.replace(' ', '_')}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
