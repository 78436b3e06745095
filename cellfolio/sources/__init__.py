"""Source schemas and readers for CSV exports, probe files and Parquet tables."""
