"""Readers for source databases, landing tables and raw delimited zones."""
