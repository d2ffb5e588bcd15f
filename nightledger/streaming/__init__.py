"""Structured Streaming jobs. Each returns its running query and can be stopped at any point."""
