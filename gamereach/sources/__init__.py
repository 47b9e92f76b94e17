"""Readers and writers for Parquet tables, CSV input, feature files and versioned outputs."""
