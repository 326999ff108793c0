"""Readers of the landing tables and the written layers."""
