"""Keep one row per key: the latest by an ordering, or the distinct rows.

``latest_per_key`` is an aggregation, not a window: each map task first keeps
its own latest row per key (partial aggregation), so a key repeated across a
third of the input still reaches the shuffle as one row per task instead of
landing whole in one sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

# Hidden per-file columns of Spark's file sources that give the order of lines.
FILE_ORDER = ("_metadata.file_path", "_metadata.row_index")


def with_file_order(df: DataFrame, name: str = "line_order") -> DataFrame:
    """Append a struct that sorts rows in file order (file name, then row).

    Must be applied right after a file scan, before any shuffle.
    """
    return df.withColumn(name, F.struct(F.col("_metadata.file_path").alias("file"),
                                        F.col("_metadata.row_index").alias("row")))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row with the largest ``order`` (compared left to right).

    Output columns keep their input order. Ties on ``order`` pick the largest
    remaining values, deterministically.
    """
    payload = [c for c in df.columns if c not in keys]
    ordered = list(order) + [c for c in payload if c not in order]
    best = F.max(F.struct(*[F.col(c) for c in ordered])).alias("_best")
    picked = df.groupBy(*keys).agg(best)
    return picked.select(*[F.col(c) if c in keys else F.col(f"_best.{c}").alias(c) for c in df.columns])
