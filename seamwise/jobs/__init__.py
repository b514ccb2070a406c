"""Batch jobs that take DataFrames and write tables or documents to an output folder."""
