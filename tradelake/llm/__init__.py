"""Preparing text corpora for language-model training: tokenising, quality
scoring, language identification, near-duplicate detection, redaction,
chat formatting and packing. Nothing else in the library imports it."""
