"""Analyses implemented as DataFrame transformations.

Each takes raw tables and handles its own cleaning and deduplication. A matching ``run_``
function applies it to a directory of Parquet tables.
"""
