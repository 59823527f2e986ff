"""Readers and writers for CSV exports, the camera feed, Parquet tables and the violation store."""
