"""Readers and writers: Parquet tables, XLSX workbooks, CSV exports and published reports."""
