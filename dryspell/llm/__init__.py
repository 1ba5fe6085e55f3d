"""Preparing text corpora for language-model training: cleaning, deduplication, mixing and packing as Spark jobs.

Nothing else in the library imports this subpackage.
"""
