"""Corpus operators for training-data pipelines: filtering, deduplication, mixing and packing."""
