"""Ingestion of uploaded workbooks and sheet cells into staging tables."""
