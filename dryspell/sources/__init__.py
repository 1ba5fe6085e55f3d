"""Readers, writers, schema contracts and job storage."""
