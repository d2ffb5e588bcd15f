"""Readers and writers for XML exports, delimited files, intermediate CSVs, tables and stores."""
