"""Jobs: ingestion, presentation tables, reports and analytics over the feeds."""
