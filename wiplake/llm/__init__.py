"""Operators that prepare text corpora for training: deduplication, scoring, mixing, tokens and archives."""
