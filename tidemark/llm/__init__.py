"""Operators for preparing text corpora: cleaning, deduplication, filtering, fingerprints and mixing."""
