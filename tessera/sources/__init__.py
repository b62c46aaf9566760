"""Scans and sinks: Parquet table folders, mapping sheets and CSV export."""
