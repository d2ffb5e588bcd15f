"""Lazy ``DataFrame -> DataFrame`` transformations that do not trigger jobs or access storage."""
