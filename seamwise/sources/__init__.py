"""Readers for input tables and download folders, and parsers for their file formats."""
