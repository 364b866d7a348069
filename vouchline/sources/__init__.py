"""Readers for the exports, and writers for CSV files and Parquet tables."""
