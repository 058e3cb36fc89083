"""Table-to-table steps used by the ingestion jobs.

Each step is a function ``DataFrame -> DataFrame`` (or builds one from its
arguments) so a job is a list of steps applied left to right with
:func:`chain`. Steps only add projections; Catalyst collapses them into one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StringType

from paddock.functions.columns import marker_to_null
from paddock.sources.feeds import MISSING_MARKER

Step = Callable[[DataFrame], DataFrame]

# Lineage defaults: the author stamped on every loaded row and the name of the
# system the feeds come from.
DEFAULT_AUTHOR = "paddock"
DEFAULT_SOURCE = "Ergast"


def chain(df: DataFrame, steps: Iterable[Step]) -> DataFrame:
    """Apply ``steps`` to ``df`` from left to right."""
    for step in steps:
        df = df.transform(step)
    return df


def drop_columns(*names: str) -> Step:
    """Remove the named columns, keeping the order of the rest."""
    return lambda df: df.drop(*names)


def rename_columns(renames: Mapping[str, str]) -> Step:
    """Rename all columns at once from a mapping; names not in the table are ignored.

    Renaming in one projection means a swap ``{a: b, b: a}`` swaps instead of
    cascading.
    """
    def step(df: DataFrame) -> DataFrame:
        return df.toDF(*[renames.get(c, c) for c in df.columns])
    return step


def prefix_columns(prefix: str, names: Iterable[str]) -> Step:
    """Select ``names`` and prefix each with ``prefix_`` unless it already starts so."""
    def step(df: DataFrame) -> DataFrame:
        head = f"{prefix}_"
        return df.select(*[F.col(c).alias(c if c.startswith(head) else head + c) for c in names])
    return step


def null_markers(marker: str = MISSING_MARKER) -> Step:
    """Turn top-level string cells equal to ``marker`` into NULL.

    Only whole cells match: ``a\\Nb`` and the empty string stay. Non-string
    columns and fields inside structs are left alone, so no cast can fail.
    """
    def step(df: DataFrame) -> DataFrame:
        cols = [marker_to_null(F.col(f.name), marker).alias(f.name)
                if isinstance(f.dataType, StringType) else F.col(f.name)
                for f in df.schema.fields]
        return df.select(*cols)
    return step


def audit_columns(author: str = DEFAULT_AUTHOR, load_time: dt.datetime | None = None) -> Step:
    """Append ``create_date`` (load time, one value per run) and ``created_by``.

    The load time is a literal fixed when the step is built, so a task rerun
    after a lost executor stamps the same value.
    """
    stamp = load_time or dt.datetime.now(dt.timezone.utc)

    def step(df: DataFrame) -> DataFrame:
        return df.withColumns({"create_date": F.lit(stamp).cast("timestamp"),
                               "created_by": F.lit(author)})
    return step


def tag_data_source(source: str = DEFAULT_SOURCE) -> Step:
    """Append ``data_source``, the name of the system the feed came from."""
    return lambda df: df.withColumn("data_source", F.lit(source))


def tag_file_date(file_date: str) -> Step:
    """Append ``file_date``, the delivery the rows were read from."""
    return lambda df: df.withColumn("file_date", F.lit(file_date).cast("date"))
