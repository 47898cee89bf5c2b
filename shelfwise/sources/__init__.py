"""Readers for the Parquet dumps, semicolon export files and raw feed lines."""
