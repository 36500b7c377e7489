"""Readers and writers: raw landed tables, landed CSV/JSON files and versioned tables."""
