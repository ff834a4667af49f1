"""Operators for preparing text corpora: cleaning, de-duplication, scoring, encoding and placement."""
