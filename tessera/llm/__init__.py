"""Operators for preparing text corpora: cleaning, deduplication, scoring, tokenizing, packing."""
