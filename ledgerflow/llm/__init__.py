"""Operators that prepare a text corpus for training: scanning, filtering, deduplication, mixing, packing, search."""
