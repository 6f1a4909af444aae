"""Preparing text corpora for language-model training: counting, formatting, cleaning, deduplicating and packing."""
