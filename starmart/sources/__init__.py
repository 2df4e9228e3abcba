"""Inputs and outputs: Parquet tables with versioned publishing, CSV records and files, JDBC."""
