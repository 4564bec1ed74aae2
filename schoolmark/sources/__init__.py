"""Data sources and sinks: Parquet inputs, XLSX workbooks, stored tables and CSV exports."""
