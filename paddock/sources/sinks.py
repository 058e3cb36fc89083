"""Writers of processed and presentation tables, and readers of what they wrote.

Every write replaces the whole table, so rerunning a job never leaves rows of
two runs side by side. Partitioned tables replace every partition, including
ones absent from the new input (static overwrite, set on the writer so the
session setting cannot change the meaning).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_table(df: DataFrame, path: str) -> None:
    """Replace the Parquet table at ``path`` with ``df``."""
    df.write.mode("overwrite").parquet(path)


def write_partitioned(df: DataFrame, path: str, keys: list[str] | tuple[str, ...]) -> None:
    """Replace a table partitioned by ``keys``: one folder per key value.

    Rows are rebalanced on the keys first so each folder is written by as few
    tasks as possible; adaptive execution splits a key that holds too many
    rows over several tasks (and files) instead of sending it all to one.
    NULL keys form their own folder.

    The cost of such a write is dominated by the number of files, not bytes,
    so small shuffle partitions are not merged for it: the folders are
    spread over all ``spark.sql.shuffle.partitions`` tasks.
    """
    conf = df.sparkSession.conf
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = conf.get(key, None)
    conf.set(key, "false")
    try:
        (df.hint("rebalance", *keys)
           .write.mode("overwrite")
           .option("partitionOverwriteMode", "static")
           .partitionBy(*keys)
           .parquet(path))
    finally:
        if before is None:
            conf.unset(key)
        else:
            conf.set(key, before)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table written by :func:`write_table`."""
    return spark.read.parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table was written at ``path``; a write that was stopped leaves none."""
    try:
        spark.read.parquet(path)
        return True
    except AnalysisException:
        return False


def read_partitioned(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a partitioned table with its declared schema.

    The schema keeps partition keys at their written type (a BIGINT key is not
    narrowed to INT by partition discovery) and lets an empty table be read.
    """
    return spark.read.schema(schema).parquet(path)
