"""Readers and writers for Parquet tables, CSV histories and landing directories of raw responses."""
