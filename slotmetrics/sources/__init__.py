"""Data sources and sinks: Parquet tables, exports, backups, databases and the upstream service."""
