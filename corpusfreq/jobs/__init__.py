"""Batch jobs: each reads its input, writes its result to a path, and raises on failure."""
