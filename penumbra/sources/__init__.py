"""Data sources for points and centers: Parquet tables, delimited text, and synthetic data."""
