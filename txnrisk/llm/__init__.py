"""Operators for preparing text corpora: tokens, quality, safety, duplicates, packing."""
