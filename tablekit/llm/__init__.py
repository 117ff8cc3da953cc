"""Preparing text corpora for language-model training: filters, deduplication, scoring, mixing and packing."""
