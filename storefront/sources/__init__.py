"""Data sources and sinks: raw tables, CSV files, stored tables and exports."""
