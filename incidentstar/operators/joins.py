"""Join helpers that broadcast a side only behind a measured size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A side is broadcast when its estimated size is under this many bytes.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
# Per-row overhead assumed on top of the text bytes when estimating size.
ROW_OVERHEAD_BYTES = 48


def estimate_bytes(df: DataFrame) -> int:
    """Rows times a fixed overhead plus the length of every text, and of every array, map or struct as JSON."""
    lengths = [F.lit(0)]
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.StringType, T.BinaryType)):
            lengths.append(F.octet_length(F.col(f.name)))
        elif isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            lengths.append(F.octet_length(F.to_json(F.col(f.name))))
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(sum(F.coalesce(c, F.lit(0)) for c in lengths)).alias("b")).first()
    return int(row["n"]) * ROW_OVERHEAD_BYTES + int(row["b"] or 0)


def maybe_broadcast(df: DataFrame, size_bytes: int | None = None, limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """``broadcast(df)`` when its size (given or measured) is under ``limit``; else ``df``.

    Without the hint Spark falls back to a shuffle join, and adaptive execution
    may still pick a broadcast at run time from the measured shuffle size.
    """
    size = estimate_bytes(df) if size_bytes is None else size_bytes
    return F.broadcast(df) if size <= limit else df
