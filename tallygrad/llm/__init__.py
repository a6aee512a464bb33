"""Corpus preparation for language model training: cleaning, deduplication, scoring, mixing and archiving.

Operators select only the columns they need, so extra input columns cannot collide with their internal ones.
"""
