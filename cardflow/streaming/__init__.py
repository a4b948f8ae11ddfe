"""Structured Streaming loads of landing feed files."""
