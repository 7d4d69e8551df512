"""Reusable table operators: deduplication, integrity, profiling, geometry, sketches and more."""
