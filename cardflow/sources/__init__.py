"""Inputs and outputs: landed line tables, CSV files, stored Parquet tables, versioned tables."""
