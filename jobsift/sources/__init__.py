"""Readers and writers: Parquet inputs, landed CSV, catalog tables and JDBC."""
