"""Scans and sinks: Parquet tables of lines and stages, and tab-separated text files."""
