"""Readers: parquet tables, text lines, delimited records, compressed text, SequenceFiles and streams."""
