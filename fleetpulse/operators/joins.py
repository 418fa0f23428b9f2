"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest dimension shipped whole to every executor: rows and approximate bytes.
DEFAULT_BROADCAST_ROWS = 500_000
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def _approx_row_bytes(df: DataFrame):
    parts = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.StringType, T.BinaryType)):
            parts.append(F.coalesce(F.octet_length(F.col(f.name)), F.lit(0)))
        else:
            parts.append(F.lit(8))
    return sum(parts[1:], parts[0]) if parts else F.lit(0)


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                       max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only after checking its size.

    One bounded pass reads at most ``max_rows + 1`` rows and adds up their
    approximate size. A side over either bound is left to a shuffle join,
    where adaptive execution splits skewed keys.
    """
    probe = df.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("n"),
                                       F.sum(_approx_row_bytes(df)).alias("b")).first()
    small = probe["n"] <= max_rows and (probe["b"] or 0) <= max_bytes
    return F.broadcast(df) if small else df
