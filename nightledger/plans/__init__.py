"""Batch jobs. Each reads from input paths, writes to an output folder and returns its result."""
