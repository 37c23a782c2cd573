"""I/O for Parquet tables, raw CSV and JSON Lines inputs, and versioned output directories."""
