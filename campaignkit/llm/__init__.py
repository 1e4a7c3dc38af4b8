"""Operators for preparing text corpora: scanning, filtering, deduplicating, packing and sharding."""
