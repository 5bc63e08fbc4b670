"""Operators that clean, score, search and pack text corpora for language-model training."""
