"""Exact nearest vectors by inner product: matrix products of tiles, merged as a tree."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from incidentstar.llm.components import saved

QUERY_TILE = 1024
SHARD_ROWS = 8192
#: Top lists that are merged at a time.
MERGE_LISTS = 32


def _whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """vec_id and ints (64-bit, end to end): floor(scale * x) of each vector whose components are all finite numbers."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = [], []
            for name, vector in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if name is None or not vector.is_valid:
                    continue
                values = vector.values.cast(pa.float64()).to_numpy(zero_copy_only=False)
                if not vector.values.null_count and np.isfinite(values).all():
                    ids.append(name)
                    rows.append(np.floor(scale * values).astype(np.int64).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(rows, pa.binary())], names=["vec_id", "ints"])

    return vectors.select("vec_id", "embedding").mapInArrow(convert, "vec_id long, ints binary")


def _matrix(rows: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(rows), width), np.int64)
    for k, x in enumerate(rows):
        out[k, : len(x) // 8] = np.frombuffer(x, np.int64)
    return out


def tile_top(queries: pd.DataFrame, shard: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k highest products of each query (vec_id, ints) within a shard; ties to the smaller vec_id."""
    shard = shard.sort_values("vec_id")
    width = max((len(x) // 8 for part in (queries, shard) for x in part["ints"]), default=0)
    a, b, ids = _matrix(queries["ints"], width), _matrix(shard["ints"], width), shard["vec_id"].to_numpy()
    bound = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * width
    products = (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64) if bound < 2**53 else a @ b.T
    out = []
    for query, scores in zip(queries["vec_id"], products, strict=True):
        others = np.flatnonzero(ids != query)
        scores = scores[others]
        if len(scores) > k:
            least = np.partition(scores, len(scores) - k)[len(scores) - k]
            above = np.flatnonzero(scores > least)
            chosen = np.concatenate([above, np.flatnonzero(scores == least)[: k - len(above)]])
        else:
            chosen = np.arange(len(scores))
        out.append(pd.DataFrame({"query_id": query, "vec_id": ids[others[chosen]], "score": scores[chosen]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """The k other vectors with the highest inner product, for each row of ``vectors`` (vec_id, embedding) that is a query.

    Components count as floor(``scale`` * x), so scores are whole numbers and
    exact. Returns query_id, rank (from 1), vec_id and score; ties go to the
    smaller vec_id. Every tile of queries is multiplied with every shard of
    vectors; each product keeps k for a query, and their lists are merged a few
    at a time.

    Rows with a null id, a null vector or a component that is null or not finite
    take no part. A shorter vector has zeros at its end. A repeated row is a
    candidate each time; a query id that repeats is asked once, with its least
    vector, and never finds rows of its own id.
    """
    whole = saved(_whole_vectors(vectors, scale))
    queries = saved(whole.where(is_query).groupBy("vec_id").agg(F.min("ints").alias("ints")))
    tiles, shards = max(1, ceil(queries.count() / QUERY_TILE)), max(1, ceil(whole.count() / SHARD_ROWS))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    asked = queries.select(F.lit(True).alias("asks"), "vec_id", "ints", F.pmod(F.xxhash64("vec_id"), F.lit(tiles)).cast("int").alias("tile"), every(shards).alias("shard"))
    held = whole.withColumn("shard", part(shards)).select(F.lit(False).alias("asks"), "vec_id", "ints", every(tiles).alias("tile"), "shard")

    def multiply(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return tile_top(rows[rows["asks"]], rows[~rows["asks"]], k).assign(lists=key[1])

    best = asked.union(held).groupBy("tile", "shard").applyInPandas(multiply, "query_id long, vec_id long, score long, lists int")
    while True:
        shards = ceil(shards / MERGE_LISTS)
        best = best.withColumn("lists", F.floor(F.col("lists") / MERGE_LISTS).cast("int"))
        order = Window.partitionBy("query_id", "lists").orderBy(F.desc("score"), "vec_id")
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        if shards == 1:
            return best.select("query_id", "rank", "vec_id", "score")
