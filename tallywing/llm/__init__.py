"""Preparing text for language model training: extraction, filtering, deduplication, scoring and packing."""
