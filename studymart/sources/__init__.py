"""Data sources and sinks: Parquet folders on any Hadoop file system, and JDBC databases."""
