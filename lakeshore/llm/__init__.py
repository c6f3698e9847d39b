"""Operators for preparing text corpora: cleaning, matching, mixing and formatting at scale."""
