"""Readers and writers: input tables, text files, Parquet and text-format indexes."""
