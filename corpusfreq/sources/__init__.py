"""Readers and writers for text files, count files, static tables and versioned tables."""
