"""A stored table of which each version rewrites only some groups of rows.

A version is a folder with the new rows of the groups it changes, next to a list
of those groups. A reader takes each group from the latest version that lists
it, so groups nobody changed are never written again, and a group that lost all
its rows is listed without any. Versions are numbered upwards. A version that
was not finished is left out by the reader and replaced when it is written again.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, functions as F

from paddock.sources.sinks import write_table


class GroupedTable(NamedTuple):
    """The table at ``path``, whose rows are grouped by the column ``key``, which is never NULL."""

    path: str
    key: str

    def write(self, version: int, rows: DataFrame, groups: DataFrame) -> None:
        """Replace the rows of ``groups`` (their keys, each once) by ``rows``."""
        write_table(rows, f"{self.path}/rows/version={version}")
        write_table(groups.select(self.key), f"{self.path}/groups/version={version}")

    def read(self, spark: SparkSession, version: int) -> DataFrame:
        """All rows as of ``version``."""
        rows, groups = (spark.read.parquet(f"{self.path}/{part}").where(F.col("version") <= version) for part in ("rows", "groups"))
        return rows.join(groups.groupBy(self.key).agg(F.max("version").alias("version")), [self.key, "version"]).drop("version")
