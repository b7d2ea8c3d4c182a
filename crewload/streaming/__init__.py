"""Structured Streaming jobs that incrementally update the staffing tables and reports."""
