"""Readers for Parquet and CSV files, JDBC databases, object stores and catalog tables."""
