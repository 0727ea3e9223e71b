"""Preparation of text corpora for training: search, scoring, filtering, deduplication and packing."""
