"""Readers and writers for source tables, drop folders, delimited text, databases and outputs."""
