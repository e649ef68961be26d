"""Preparing text corpora for language-model training: duplicates, quality, language, mixing, tokens."""
