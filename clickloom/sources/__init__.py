"""Data sources and sinks: Parquet tables, CSV deliveries, SQL databases and views."""
