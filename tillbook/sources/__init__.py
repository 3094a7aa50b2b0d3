"""Readers and writers for stored collections, delimited text, JSON arrays and result files from previous runs."""
