"""Readers for the raw inputs: JSON trees, delimited text, label files, SAS datasets, Parquet."""

__all__ = [
           ]
