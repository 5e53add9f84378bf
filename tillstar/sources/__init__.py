"""Readers and writers: Parquet tables, workbooks, CSV files, databases and warehouses."""
