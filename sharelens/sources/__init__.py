"""Readers and writers: Parquet tables, raw export lines, the location cache, reports."""
