"""Preparation of text corpora for language-model training: scans, filters, joins, mixing and scoring."""
