"""Inputs: declared Parquet sources and CSV seeds."""
