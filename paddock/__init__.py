"""paddock: batch and streaming analytics for motor-racing timing feeds on Spark.

The library loads the eight raw feeds (circuits, races, constructors, drivers,
results, pit stops, lap times and qualifying), cleans them into processed
Parquet tables with lineage columns, joins them into a wide race results table
and ranks teams and drivers per season. On top of that it offers data-quality
reports, dimension history, lap and pit-stop analytics, graph scores and
Structured Streaming jobs over the same feeds.

Every job is a function of DataFrames or paths; all work runs as Spark plans.
"""

__all__ = ["session"]
