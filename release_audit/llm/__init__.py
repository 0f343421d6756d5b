"""Preparing text corpora for training: extraction, filtering, deduplication, mixing, tokenizing, archiving."""
