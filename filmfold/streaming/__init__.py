"""Structured Streaming jobs that keep the quarantine and silver tables current."""
