"""Jobs that apply the operators to whole tables of a folder: documents, labels, pages, embeddings, conversations."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentstar.llm.alignment import alignment_report
from incidentstar.llm.context_tree import score_texts
from incidentstar.llm.hash_tree import even_tree, grown, place_documents, shard_of
from incidentstar.llm.jaccard_join import near_copies
from incidentstar.llm.packing import pack_documents
from incidentstar.llm.page_text import extract_text
from incidentstar.llm.quality import quality_verdicts
from incidentstar.llm.repetition import repetition_rules
from incidentstar.llm.snapshots import render_conversations
from incidentstar.llm.source_mixture import mixture_report
from incidentstar.llm.toxicity import toxicity_scores
from incidentstar.llm.vector_search import nearest_vectors


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def ranks_file(folder: str | None = None) -> str:
    """The byte-level vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def pieces_file(folder: str | None = None) -> str:
    """The subword model in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def in_fold(fold: int) -> Column:
    """Whether a document is in one of five folds, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == fold, F.lit(False))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(table(spark, folder, "pages"))


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document for a model of trusted text, and whether its language's limit keeps it."""
    return quality_verdicts(table(spark, folder, "documents"), table(spark, folder, "labels").where("quality = 1"))


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of four folds; the first fold is held out."""
    scored = toxicity_scores(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "labels").where(~in_fold(0)))
    return scored.select("doc_id", in_fold(0).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest_vectors(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def mixture_of_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mixture takes of each document."""
    return mixture_report(table(spark, folder, "documents"))


def repetition_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of repeated lines, words and n-grams of every document, and a verdict."""
    return repetition_rules(table(spark, folder, "documents"))


def near_copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_copies(table(spark, folder, "documents"), shingle_words=3, percent=90)


def scores_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document for a context-tree model of four folds; the second fold is held out."""
    return score_texts(table(spark, folder, "documents").select("doc_id", "text", in_fold(1).alias("held_out")))


def rendered_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """The longest log of every conversation, rendered."""
    return render_conversations(table(spark, folder, "conversations"))


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Packed pieces with a checksum in place of their token ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "step")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents in sequences of up to 2048 tokens, with a checksum of their token ids."""
    return with_checksums(pack_documents(table(spark, folder, "documents"), ranks_file()))


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, and how usual its linked ids are."""
    return alignment_report(table(spark, folder, "documents"), ranks_file(), pieces_file())


def sharded_documents(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Shard and slot of every document, by its id, and its shard if there were one more."""
    tree = even_tree(shards)
    placed = place_documents(table(spark, folder, "documents").select("doc_id", "text"), tree).select("row.doc_id", "size", "text_crc32", "shard", "slot")
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", shard_of(F.col("doc_id"), grown(tree)).alias("grown_shard"))
